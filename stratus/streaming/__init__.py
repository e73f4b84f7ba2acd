"""Structured Streaming jobs: the ingest into the lake and the streaming views."""
