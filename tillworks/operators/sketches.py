"""Approximate aggregations using mergeable sketches, which shuffle kilobytes instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14

# Frequency sketches are pre-aggregated into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _DISTINCT_PRECISION
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Merge a group's sketches and estimate its distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def frequent_values(df: DataFrame, share: float, error: float) -> DataFrame:
    """Find the values that make up at least `share` of each column's non-null values, in one pass.

    There are no false negatives, no value below `share - error` is reported, and `estimated_count`
    is off by at most `error` times the column's non-null count.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A sketch of m items overcounts by less than 3.5 / m of its input and never undercounts.
    max_tracked = math.ceil(4 / error)
    k = math.ceil(1 / (share - error))
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    unpivoted = unpivoted.withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {k})) AS (value, estimated_count)"
    )
    estimates = merged.selectExpr("column_name", top_k_expr, "total")
    is_frequent = F.col("estimated_count") >= F.col("total") * (share - error / 8)
    return estimates.filter(is_frequent).drop("total")
