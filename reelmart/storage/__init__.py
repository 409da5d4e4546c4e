"""Parquet storage: basic writers, restart-safe tables, merges and compaction."""
