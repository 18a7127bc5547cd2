"""Write rejected rows to queryable quarantine tables and a searchable text log."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.rows import union_all
from tillworks.plans import ledger
from tillworks.plans.shop import Shop
from tillworks.session import run_concurrently
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.files import read_sources
from tillworks.sources.schemas import COLUMNS, RECORD_SOURCES
from tillworks.storage.tables import Warehouse

_SEPARATOR = " | "


def get_rejected_rows(shop: Shop, source: str) -> DataFrame:
    """Return a source's rejected rows with their row numbers."""
    if ledger.has_row_numbers(shop.sources[source]):
        numbered_df = shop.rejects(source).withColumn("row_number", F.col("seq"))
    else:
        numbered_df = ledger.number_rejects(
            source, shop.judged(source), shop.sources[source]
        )
    return ledger.quarantine(source, numbered_df)


def write_quarantine_tables(shop: Shop, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite `quarantine/<source>` for every record source and return the stored rows."""

    def write_table(source: str) -> DataFrame:
        return warehouse.store(f"quarantine/{source}", get_rejected_rows(shop, source))

    return run_concurrently(warehouse.spark, write_table, RECORD_SOURCES)


def run_reject_audit(
    spark: SparkSession, source_dir: str, log_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the source files without loading anything, and log every rejected row."""
    return log_rejects(spark, Shop(read_sources(spark, source_dir), settings), log_dir)


def log_rejects(spark: SparkSession, shop: Shop, log_dir: str) -> DataFrame:
    """Append a line `time | INFO | {JSON}` per rejected row, and return this run's entries.

    Each run writes to its own subdirectory, so existing entries are never modified.
    """
    now = datetime.now(UTC)
    prefix = F.lit(
        _SEPARATOR.join([now.isoformat(timespec="milliseconds"), "INFO", ""])
    )

    def format_lines(source: str) -> DataFrame:
        message = ledger.as_json(*COLUMNS[source], *ledger.LEDGER_COLUMNS)
        return get_rejected_rows(shop, source).select(
            F.concat(prefix, message).alias("line")
        )

    run_dir = f"{log_dir}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    union_all(
        run_concurrently(spark, format_lines, RECORD_SOURCES).values()
    ).write.text(run_dir)
    return read_reject_log(spark, run_dir)


def read_reject_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries from the whole reject log or from a single run's directory."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    parts = F.split("value", re.escape(_SEPARATOR), 3)
    entry = F.from_json(
        F.get(parts, 2), "table_name string, row_number long, reject_reason string"
    )
    parsed_df = lines_df.select(F.get(parts, 0), F.get(parts, 1), entry)
    return parsed_df.toDF("logged_at", "level", "entry").select(
        "logged_at", "level", "entry.*"
    )
