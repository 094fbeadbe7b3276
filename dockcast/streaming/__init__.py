"""Incremental ingestion with Structured Streaming, and its batch replay."""
