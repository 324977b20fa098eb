"""Structured Streaming jobs for ingestion, cleaning, serving and monitoring."""
