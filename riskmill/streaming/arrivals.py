"""Streaming file sources for feeds, with checkpoint and trigger configuration."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskmill.feeds import Feed
from riskmill.operators.cleaning import clean
from riskmill.sources.csv_files import CSV_DIALECT


def read_feed_stream(
    spark: SparkSession,
    path: str,
    feed: Feed,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet or CSV files from a directory or glob using the feed's schema and cleaning rules.

    CSV fields are read as strings, as in bronze, so that cleaning receives the raw values.
    """
    reader = spark.readStream.format(file_format).schema(feed.schema)
    if file_format == "csv":
        string_schema = replace(
            feed, columns=dict.fromkeys(feed.columns, "string")
        ).schema
        reader = reader.schema(string_schema).options(
            **CSV_DIALECT, enforceSchema=False, multiLine=True
        )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return clean(reader.load(path), feed.cleaning)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    ``checkpoint`` is a directory on shared storage dedicated to one stream and its tables. Without an ``interval``
    such as "5 minutes", the stream processes all available data and stops. Files of static tables are listed at
    startup, so a long-running stream must be restarted after a batch job overwrites them.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.checkpoint}/progress")
            .trigger(**trigger)
            .start()
        )
