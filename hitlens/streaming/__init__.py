"""Structured Streaming jobs: continuous ingestion, live visitors, visits,
the hourly rollup and current visitor properties."""
