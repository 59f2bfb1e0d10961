"""Storage layer: Parquet tables with atomic commits, and CSV exports."""
