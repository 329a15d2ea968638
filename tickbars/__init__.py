"""Spark pipelines that turn CSV candles and JSON messages into ticks, bars, dashboards and analytics."""

__version__ = "0.1.0"
