"""Sinks: Parquet, JSON Lines and CSV files, and partitioned or versioned tables."""
