"""Structured Streaming jobs that ingest files from a landing directory."""
