"""Flatten raw source fields into columns. Shared by file, archive table and streaming readers."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.parsing import null_if_nan
from tillworks.functions.text import field_value, null_if_missing
from tillworks.sources.schemas import COLUMNS, FIELDS


def extract(source: str, raw_df: DataFrame) -> DataFrame:
    """Select any metadata columns, such as the row number, followed by the flattened columns.

    Values are not trimmed or case-normalised yet. Exchange rates use only the latest snapshot.
    """
    if source == "exchange_rates":
        return explode_rates(raw_df.orderBy(F.desc("as_of")).limit(1))
    metadata_cols = [name for name in raw_df.columns if name not in FIELDS[source]]
    return raw_df.select(*metadata_cols, *_flat_columns(source))


def explode_rates(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per rate snapshot and currency, with null for missing rates."""
    rates_df = snapshots_df.select(
        "as_of", F.explode("rates").alias("currency", "rate"), "base"
    )
    return rates_df.select(
        "as_of", "currency", "base", null_if_nan(F.col("rate")).alias("rate")
    )


@cache
def _flat_columns(source: str) -> tuple[Column, ...]:
    if source == "customers":
        address_fields = ("city", "country")
        exprs = [
            F.col(f"address.{c}" if c in address_fields else c) for c in COLUMNS[source]
        ]
    elif source == "web_events":
        logged_at, *key_value_cols = map(F.col, FIELDS[source])
        exprs = [null_if_missing(logged_at), *map(field_value, key_value_cols)]
    else:
        null_handlers = {"string": null_if_missing, "double": null_if_nan}
        exprs = [
            null_handlers[dtype](F.col(name)) for name, dtype in FIELDS[source].items()
        ]
    return tuple(
        expr.alias(name) for expr, name in zip(exprs, COLUMNS[source], strict=True)
    )
