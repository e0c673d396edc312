"""Structured Streaming jobs: the topic fan-out, stateful totals and file ingest."""
