"""Structured Streaming ingest of landed documents into silver."""
