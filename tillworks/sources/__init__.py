"""Readers for the shop's six sources, from exported files or the Parquet archive."""
