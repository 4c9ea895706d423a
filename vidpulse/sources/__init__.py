"""Readers and writers: input tables, JSON envelopes, Parquet history, CSV exports, catalog tables."""
