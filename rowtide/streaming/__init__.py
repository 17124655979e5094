"""Structured Streaming jobs. Each can process the available data and stop, or run continuously."""
