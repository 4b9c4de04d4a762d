"""Incremental (bookmarked) ETL on Structured Streaming."""
