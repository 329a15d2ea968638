"""Sources: Parquet tables, CSV candle files and the message topic."""
