"""The loan default model: preprocessing, decision trees, training and storage."""
