"""Data sources: Parquet extracts, server databases, log files and payload files."""
