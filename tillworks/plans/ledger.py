"""Quarantine and reconciliation of rejected rows, with source row numbers and reject reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ordering import range_partition_like, number_rows_by_block
from tillworks.operators.rows import union_all
from tillworks.operators.rules import REASON, rejected_rows
from tillworks.sources.schemas import COLUMNS

LEDGER_COLUMNS = ("table_name", "row_number", REASON)

_IDS = ("order_id", "customer_id", "product_id")


def has_row_numbers(source: DataFrame) -> bool:
    """Check whether `seq` is already a contiguous, zero-based row number, as in file sources."""
    return bool(
        source.selectExpr("min(seq) = 0 AND max(seq) = count(*) - 1").first()[0]
    )


def number_rejects(
    table_name: str, validated: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the rejected rows with their zero-based `row_number` in the source."""
    # Null out the payload of accepted rows to reduce the data being sorted.
    payload = F.when(F.isnotnull(REASON), F.struct(*COLUMNS[table_name], REASON)).alias(
        "fields"
    )
    partitioned = range_partition_like(validated.select("seq", payload), "seq", source)
    numbered = number_rows_by_block(partitioned, "row_number")
    return rejected_rows(numbered.select("seq", "fields.*", "row_number"))


def quarantine(table_name: str, numbered_rejects: DataFrame) -> DataFrame:
    """Build a source's quarantine table: `seq`, its cleaned columns, then `LEDGER_COLUMNS`."""
    tagged = numbered_rejects.withColumn("table_name", F.lit(table_name))
    return tagged.select("seq", *COLUMNS[table_name], *LEDGER_COLUMNS)


def as_json(*columns: str) -> Column:
    """Serialise columns to a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def combine_quarantines(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Union quarantine tables into a common schema with ID columns and the `record` as JSON."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        id_cols = [
            c if c in df.columns else F.lit(None).cast("string").alias(c) for c in _IDS
        ]
        return df.select(
            *LEDGER_COLUMNS, *id_cols, as_json(*COLUMNS[name]).alias("record")
        )

    return union_all(align_schema(name, df) for name, df in quarantines.items())


def reconcile_row_counts(validated_sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count input, accepted and rejected rows per source."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("input_rows"),
            F.count_if(F.isnull(REASON)).alias("accepted_rows"),
            F.count(REASON).alias("rejected_rows"),
        )
        for name, df in validated_sources.items()
    )


def summarise_reject_reasons(
    table_name: str, validated: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the row count, share of source rows and first row number for each reject reason.

    The number of reasons is bounded by the rule set, so the few row numbers needed are computed
    with conditional counts in a single pass over `seq`, avoiding a sort.
    """
    stats = (
        rejected_rows(validated)
        .groupBy(REASON)
        .agg(F.count("*"), F.min("seq"))
        .collect()
    )
    reason_structs = [
        F.struct(
            F.lit(reason),
            F.lit(n),
            n / F.count("*"),
            F.count_if(F.col("seq") < min_seq),
        )
        for reason, n, min_seq in stats
    ]
    schema = f"{REASON} string, rejected_rows long, source_share double, first_row_number long"
    summary = source.agg(
        F.array(*reason_structs).cast(f"array<struct<{schema}>>").alias("lines")
    )
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("lines"))
