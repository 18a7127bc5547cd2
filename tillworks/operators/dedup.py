"""Duplicate key detection and deduplication.

These operators use aggregations rather than window functions. Partial aggregation reduces each key
to one row per task before the shuffle, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the first row per key, ordered by `order_cols`. Null keys are treated as equal."""
    return _one_per_key(df, key_cols, order_cols, "min_by")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the last row per key, ordered by `order_cols`. Null keys are treated as equal."""
    return _one_per_key(df, key_cols, order_cols, "max_by")


def _one_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    values_sql = ", ".join(f"`{name}`" for name in df.columns if name not in key_cols)
    order_sql = ", ".join(f"`{name}`" for name in order_cols)
    deduplicated = df.groupBy(*key_cols).agg(
        F.expr(f"{agg_func}(struct({values_sql}), ({order_sql})) AS _kept")
    )
    return deduplicated.select(
        *[name if name in key_cols else f"_kept.{name}" for name in df.columns]
    )


def first_positions(
    df: DataFrame, key_cols: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Return each key with its minimum `order_col` value. Null keys are treated as equal."""
    return df.groupBy(*key_cols).agg(F.min(order_col).alias(order_col))


def duplicate_groups(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return every row whose key occurs more than once, with its `group_size`."""
    group_sizes = df.groupBy(*key_cols).agg(F.count("*").alias("group_size"))
    return lookup(df, group_sizes.filter("group_size > 1"), key_cols, "inner")
