"""Structured Streaming versions of ingestion, corrections and running totals."""
