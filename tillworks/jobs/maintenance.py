"""Atomic corrections to stored tables. Readers never see a partially applied change."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.rows import delete_where, update_where
from tillworks.storage.tables import Table


class Update(NamedTuple):
    """Update matching rows, preserving column types. SQL expressions use the pre-update values."""

    where: str
    values: Mapping[str, str]

    def apply(self, df: DataFrame) -> DataFrame:
        if unknown_columns := [name for name in self.values if name not in df.columns]:
            raise ValueError(f"the table has no columns {unknown_columns}")
        dtypes = dict(df.dtypes)
        values = {
            name: F.expr(sql).cast(dtypes[name]) for name, sql in self.values.items()
        }
        return update_where(df, F.expr(self.where), values)


class Delete(NamedTuple):
    """Delete the rows that match a SQL condition."""

    where: str

    def apply(self, df: DataFrame) -> DataFrame:
        return delete_where(df, F.expr(self.where))


class Drop(NamedTuple):
    """Drop a column if it exists."""

    column: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.drop(self.column)


Statement = Update | Delete | Drop


def insert_by_name(table: Table, df: DataFrame) -> Table:
    """Append rows, matching columns by name and filling missing columns with null."""
    target_df = table.read()
    if unknown_columns := [
        name for name in df.columns if name not in target_df.columns
    ]:
        raise ValueError(f"{table.path} has no columns {unknown_columns}")
    missing_columns = {
        name: F.lit(None) for name in target_df.columns if name not in df.columns
    }
    return table.append(df.withColumns(missing_columns).to(target_df.schema))


def apply_statements(table: Table, statements: Sequence[Statement]) -> Table:
    """Apply the statements in order as one atomic write; if any fails, the table is unchanged.

    After a `Delete` or `Drop`, earlier versions are immediately marked for expiry.
    """
    result_df = reduce(
        lambda df, statement: statement.apply(df), statements, table.read()
    )
    removes_data = any(not isinstance(statement, Update) for statement in statements)
    return table.purge(result_df) if removes_data else table.replace(result_df)


def read_statements(path: str) -> list[Statement]:
    """Read a JSON list of `{"where": ..., "set": {...}}`, `{"delete": ...}` and `{"drop": ...}`."""
    statements: list[Statement] = []
    for entry in json.loads(Path(path).read_text(encoding="utf-8")):
        match entry:
            case {"where": str(where), "set": dict(values)} if len(entry) == 2:
                statements.append(Update(where, values))
            case {"delete": str(where)} if len(entry) == 1:
                statements.append(Delete(where))
            case {"drop": str(column)} if len(entry) == 1:
                statements.append(Drop(column))
            case _:
                raise ValueError(f"{entry} is not a statement")
    return statements


def mark_unpriced_products(products: Table) -> Table:
    """Set the tier to Unpriced where the price is null or <= 0, and uppercase all categories."""
    tier_update = Update(
        "unit_price IS NULL OR unit_price <= 0", {"price_tier": "'Unpriced'"}
    )
    return apply_statements(
        products, [tier_update, Update("true", {"category": "upper(category)"})]
    )


def purge_sales(sales: Table) -> Table:
    """Delete zero-quantity sales and returned non-USD sales, and drop `customer_id`."""
    delete_statement = Delete("quantity = 0 OR (is_returned AND currency != 'USD')")
    return apply_statements(sales, [delete_statement, Drop("customer_id")])
