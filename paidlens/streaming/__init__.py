"""Structured Streaming jobs: validated and de-duplicated ingest, incremental reports, corrections merge."""
