"""Parquet archive of the raw, unmodified source data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.extraction import extract
from tillworks.sources.schemas import (
    CUSTOMER_EDIT_FIELDS,
    SOURCES,
    archived_schema,
    ddl,
)

TABLES = {
    "orders": "raw_orders",
    "products": "raw_products",
    "customers": "raw_customers",
    "returns": "raw_returns",
    "web_events": "raw_web_events",
    "exchange_rates": "rate_sheets",
}
COLLECTOR_LOGS = {"orders": "order_deliveries", "web_events": "web_deliveries"}
COLLECTOR_LOG_SCHEMA = "last_seq bigint, received_at timestamp_ntz"


class Archive(Mapping[str, DataFrame]):
    """Mapping of the six source names to extracted DataFrames. Tables are opened lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, source: str) -> DataFrame:
        return extract(source, self.delivered(source))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCES)

    def __len__(self) -> int:
        return len(SOURCES)

    def delivered(self, source: str) -> DataFrame:
        """Read a source's raw data. For exchange rates, this includes every historical sheet."""
        return self._open(TABLES[source], archived_schema(source))

    def under_sheet(self, sheet_date: date | None = None) -> dict[str, DataFrame]:
        """Return all sources with rates pinned to `sheet_date`, or the oldest sheet if omitted."""
        sheets = self.delivered("exchange_rates")
        as_of = (
            sheet_date.isoformat()
            if sheet_date
            else sheets.selectExpr("min(as_of)").first()[0]
        )
        return {
            **self,
            "exchange_rates": extract("exchange_rates", sheets[sheets.as_of == as_of]),
        }

    def customer_edits(self) -> DataFrame:
        """Read the customer CDC feed, using the same extraction as the customers source."""
        return extract(
            "customers", self._open("customer_edits", ddl(CUSTOMER_EDIT_FIELDS))
        )

    def collector_log(self, source: str) -> DataFrame:
        """Read the collector's arrival times for orders or web events up to each `last_seq`."""
        return self._open(COLLECTOR_LOGS[source], COLLECTOR_LOG_SCHEMA)

    def _open(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
