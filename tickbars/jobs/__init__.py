"""Batch jobs that read sources and write tables. Each is safe to rerun after a failure."""
