"""Structured Streaming jobs: the micro-batch runner and the feed's ingest jobs."""
