"""Source file readers and table I/O."""
