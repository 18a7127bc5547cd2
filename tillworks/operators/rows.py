"""Common DataFrame transformations. Null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.parsing import strict_cast


def null_as_false(condition: Column) -> Column:
    """Coalesce a condition to false, so that negating it keeps the rows where it was null."""
    return F.coalesce(condition, F.lit(False))


def in_list(column: str, values: Iterable) -> Column:
    """Check whether the column's value is in `values`, returning false for null."""
    return null_as_false(F.col(column).isin(*values))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns without recomputing them.

    Spark pushes a plain filter down to the scan, inlining the expression of every column it
    references. Exploding an array that is null for non-matching rows filters without pushdown.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.expr("array(0)")))
    ).drop("_kept")


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows that match the condition."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows that match the condition."""
    return df.filter(~null_as_false(condition))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rename_and_cast(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select `columns`, given as {new name: (old name, type)}. An invalid cast fails the job."""
    return df.select(
        *[
            strict_cast(F.col(old), dtype).alias(new)
            for new, (old, dtype) in columns.items()
        ]
    )
