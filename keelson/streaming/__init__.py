"""Structured Streaming ingest of captured chat webhook deliveries."""
