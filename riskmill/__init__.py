"""Credit-risk data preparation, model training and monitoring on Apache Spark."""

__version__ = "0.1.0"
