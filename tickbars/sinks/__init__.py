"""Sinks: Parquet tables with idempotent writes, the time-series export and MongoDB."""
