"""Structured Streaming jobs: filing counts, latest filings, first-seen holdings and the incremental load."""
