"""Factories for small test inputs. All names, addresses and figures are synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks import Settings, Shop
from tillworks.settings import DEFAULTS
from tillworks.sources.archive import COLLECTOR_LOG_SCHEMA, COLLECTOR_LOGS, TABLES
from tillworks.sources.extraction import extract
from tillworks.sources.files import DELIMITED, FILE_NAMES
from tillworks.sources.schemas import (
    CUSTOMER_EDIT_FIELDS,
    FIELDS,
    SOURCES,
    archived_schema,
    ddl,
)

Records = Mapping[str, Sequence[dict]]


def make_order(order_id: str | None = "O1", **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": "1",
        "amount": "100",
        "currency": "USD",
        "order_date": "2024-03-04",
    } | overrides


def make_customer(
    customer_id: str | None = "C1", country: str | None = "uk", **overrides
) -> dict:
    return {
        "customer_id": customer_id,
        "name": "ada vex",
        "email": "ada@shop.example",
        "signup_date": "2023-01-01",
        "address": {"city": "lum", "country": country},
        "is_premium": False,
    } | overrides


def make_product(product_id: str | None = "P1", **overrides) -> dict:
    return {
        "product_id": product_id,
        "product_name": "kettle",
        "category": "kitchen",
        "unit_price": 50.0,
        "currency": "USD",
    } | overrides


def make_return(order_id: str | None = "O1", **overrides) -> dict:
    defaults = {
        "return_id": "R1",
        "order_id": order_id,
        "reason": "late",
        "return_date": "2024-03-10",
    }
    return defaults | overrides


def make_event(
    kind: str | None = "product_view",
    session: str | None = "s1",
    customer_id: str | None = "C1",
    product_id: str | None = "P1",
    at: str | None = "2024-03-04T10:00:00",
) -> dict:
    values = {
        "session": session,
        "customer": customer_id,
        "event": kind,
        "product": product_id,
    }
    fields = {
        f"{key}_field": f"{key}={value}"
        for key, value in values.items()
        if value is not None
    }
    return {"logged_at": at} | fields


def make_rate_sheet(as_of: str = "2024-01-01", **rates: float | None) -> dict:
    return {"as_of": as_of, "base": "USD", "rates": rates}


def make_customer_edit(
    edit_id: int,
    kind: str | None,
    customer_id: str | None,
    day: int | None,
    **overrides,
) -> dict:
    edit_metadata = {
        "edit_id": edit_id,
        "edited_at": day and datetime(2024, 1, day),
        "edit_kind": kind,
    }
    return edit_metadata | make_customer(customer_id, **overrides)


def with_defaults(records: Records) -> Records:
    """Add a default customer, product and rate sheet unless the test supplies those sources."""
    rates = [make_rate_sheet(USD=1.0, EUR=1.08, INR=0.012)]
    defaults = {
        "customers": [make_customer()],
        "products": [make_product()],
        "exchange_rates": rates,
    }
    return {source: [] for source in SOURCES} | defaults | dict(records)


def with_seq(records: Iterable[dict]) -> list[dict]:
    """Add increasing, non-consecutive `seq` values to records that do not have one."""
    return [{"seq": 10 * index + 10} | record for index, record in enumerate(records)]


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_extracted_df(
    spark: SparkSession, source: str, records: Iterable[dict]
) -> DataFrame:
    return extract(source, make_df(spark, archived_schema(source), with_seq(records)))


def make_customer_edits_df(spark: SparkSession, edits: Iterable[dict]) -> DataFrame:
    return extract("customers", make_df(spark, ddl(CUSTOMER_EDIT_FIELDS), edits))


def shop(
    spark: SparkSession, settings: Settings = DEFAULTS, **records: Sequence[dict]
) -> Shop:
    sources = with_defaults(records)
    return Shop(
        {name: make_extracted_df(spark, name, rows) for name, rows in sources.items()},
        settings,
    )


def write_archive(
    directory: Path, edits: Sequence[dict] = (), **records: Sequence[dict]
) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for source, rows in with_defaults(records).items():
        table = make_arrow_table(archived_schema(source), with_seq(rows))
        pq.write_table(table, directory / f"{TABLES[source]}.parquet")
    pq.write_table(
        make_arrow_table(ddl(CUSTOMER_EDIT_FIELDS), edits),
        directory / "customer_edits.parquet",
    )
    for log in COLLECTOR_LOGS.values():
        pq.write_table(
            make_arrow_table(COLLECTOR_LOG_SCHEMA, []), directory / f"{log}.parquet"
        )
    return str(directory)


def write_source_file(
    path: Path, source: str, records: Sequence[dict], line_terminator: str = "\n"
) -> str:
    """Write a source file using the standard library's csv and json modules."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        if source in DELIMITED:
            delimiter, has_header = DELIMITED[source]
            dialect = {"delimiter": delimiter, "lineterminator": line_terminator}
            writer = csv.DictWriter(file, FIELDS[source], **dialect)
            if has_header:
                writer.writeheader()
            writer.writerows(records)
        else:
            json.dump(
                records[0] if source == "exchange_rates" else records, file, indent=2
            )
    return str(path)


def write_source_folder(directory: Path, **records: Sequence[dict]) -> str:
    for source, rows in with_defaults(records).items():
        write_source_file(directory / FILE_NAMES[source], source, rows)
    return str(directory)
