"""Persisted silver and gold tables, maintained by both scheduled and streaming jobs."""
