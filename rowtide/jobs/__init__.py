"""Batch entry points that read and write the lake. Each is safe to rerun after an interruption."""
