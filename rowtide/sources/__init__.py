"""Readers for external sources: table dumps, topics and the source database."""
