"""Storage layer: Parquet directories with atomic commits."""
