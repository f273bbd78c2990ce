"""Continuous ingestion of newly arrived archive files."""
