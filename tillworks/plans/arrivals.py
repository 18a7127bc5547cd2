"""Ingestion latency: the delay between a row's event time and its arrival at the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.ordering import with_running_min
from tillworks.operators.rows import union_all


def lateness_distribution(df: DataFrame, arrival_log: DataFrame) -> DataFrame:
    """Return the row count and cumulative share for each whole number of `hours_late`.

    `df` has `seq` and `own_time` (event time). Each `arrival_log` entry records that all rows up to
    `last_seq` had arrived by `received_at`, so a row's arrival time is the earliest among entries
    covering it. Rows missing either time form the null group, which is excluded from the shares.
    """
    entries = arrival_log.groupBy(F.col("last_seq").alias("seq")).agg(
        F.min("received_at").alias("at")
    )
    combined = union_all([entries, df.selectExpr("seq", "own_time", "true AS is_row")])
    newest_first = [F.desc("seq"), F.asc_nulls_first("is_row")]
    arrivals = with_running_min(combined, newest_first, "at", "arrival").filter(
        "is_row"
    )
    delay_us = "bigint((arrival - own_time) div INTERVAL 1 MICROSECOND)"
    hours_late = F.expr(
        f"({delay_us} - pmod({delay_us}, 3600000000)) div 3600000000 AS hours_late"
    )
    counts = arrivals.groupBy(hours_late).agg(F.count("*").alias("row_count"))

    # These unpartitioned windows stay small, with only one row per hour of lateness.
    timed_count = F.sum(F.when(F.isnotnull("hours_late"), F.col("row_count")))
    cumulative_share = timed_count.over(
        Window.orderBy("hours_late")
    ) / timed_count.over(Window.partitionBy())
    return counts.withColumn("covered_share", cumulative_share)
