"""Structured Streaming jobs: incremental curated table and workbook upload ingest."""
