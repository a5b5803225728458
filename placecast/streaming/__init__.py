"""Structured Streaming ingest of upload batches and continuous visit detection."""
