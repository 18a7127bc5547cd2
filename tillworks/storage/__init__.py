"""Storage layer: Parquet tables, scratch space, exports and relational databases."""
