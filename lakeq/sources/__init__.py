"""Readers, writers, the table catalog and the crawler."""
