"""Helpers for building document keys and assigning connected component ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup


def document_key() -> Column:
    """Return a non-null join key that sorts by `doc_id` and distinguishes texts sharing an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def digest(data: Column | str) -> Column:
    """Return the SHA-256 digest of `data`, truncated to 16 bytes."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the root of each row's node, from the output of `connected_components`."""
    return lookup(df, roots.toDF(node_col, root_col), [node_col]).withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def with_component(df: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id`, the minimum id per `root`, and `kept`, true if it equals the row's id.

    A row with a null root is its own component. Null ids are ignored unless every id in the
    component is null.
    """
    min_ids = (
        df.filter(F.isnotnull("root")).groupBy("root").agg(F.min(id_col).alias("least"))
    )
    component_id = F.coalesce("least", id_col)
    new_cols = {
        "component_id": component_id,
        "kept": F.equal_null(id_col, component_id),
    }
    return lookup(df, min_ids, ["root"]).withColumns(new_cols).drop("least")
