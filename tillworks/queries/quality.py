"""Data quality queries: cleaned sources, row-level validation results and rejection reports."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.jobs.audit import write_quarantine_tables
from tillworks.jobs.transform import run_transform, run_trial_load
from tillworks.operators.rows import union_all
from tillworks.operators.rules import REASON, accepted
from tillworks.plans import arrivals, diagnostics, ledger
from tillworks.plans.cleaning import (
    PARSED_COLUMNS,
    replace_with_parsed,
    with_parsed_values,
)
from tillworks.plans.shop import Shop
from tillworks.queries import REPORT_DATE
from tillworks.session import run_concurrently
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.archive import Archive
from tillworks.sources.schemas import RECORD_SOURCES
from tillworks.storage.tables import Warehouse

TRIAL_SETTINGS = str(Path(__file__).with_name("trial_settings.json"))

_EVENT_VALUES = ("session", "customer_id", "event", "product_id")


def clean_orders(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all orders with null markers set to null, strings trimmed and IDs upper-cased."""
    return Shop.from_archive(spark, archive, settings).cleaned("orders")


def type_orders(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each order's quantity, amount and date. Unparseable values become null."""
    parsed = with_parsed_values(clean_orders(spark, archive, settings), settings)
    return replace_with_parsed(parsed).select("seq", *PARSED_COLUMNS)


def validate_orders(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write accepted and rejected orders separately and return each row's first failed rule."""
    validated = _write_validation_results(spark, archive, "orders", target, settings)
    return validated.select("seq", "order_id", REASON)


def clean_returns(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardise all returns and set a reject reason on those with no order ID."""
    return Shop.from_archive(spark, archive, settings).judged("returns")


def clean_web_events(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one standardised event per log line, with the timestamp parsed where possible."""
    events = Shop.from_archive(spark, archive, settings).cleaned("web_events")
    return events.select("seq", "timestamp", "event_time", *_EVENT_VALUES)


def validate_web_events(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check customer and product foreign keys and write accepted and rejected events separately."""
    validated = _write_validation_results(
        spark, archive, "web_events", target, settings
    )
    return validated.select("seq", *_EVENT_VALUES, REASON)


def current_rates(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exchange rates from the latest rate sheet, in USD per currency unit."""
    rates = Shop.from_archive(spark, archive, settings).rates
    return rates.select("currency", "rate", "base", "as_of")


def transform_sources(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all validated sources and warehouse tables, and count accepted and rejected rows."""
    return run_transform(
        Archive(spark, archive), Warehouse(spark, target), as_of, settings
    )


def settings_impact(
    spark: SparkSession,
    archive: str,
    as_of: date = REPORT_DATE,
    settings: Settings | None = None,
) -> DataFrame:
    """Compare load metrics under the defaults and under `settings` (the trial file if omitted)."""
    scenarios = {
        "default": DEFAULTS,
        "configured": settings or Settings.from_file(TRIAL_SETTINGS),
    }

    def compute_metrics(name: str) -> DataFrame:
        report = run_trial_load(
            Archive(spark, archive), Warehouse(spark), as_of, scenarios[name]
        )
        return report.withColumnRenamed("value", f"{name}_value")

    default, configured = run_concurrently(spark, compute_metrics, scenarios).values()
    return default.join(configured, ["section", "label"], "full")


def reject_ledger(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine each source's rejected rows and return them all with position and reason."""
    shop = Shop.from_archive(spark, archive, settings)
    return ledger.combine_quarantines(
        write_quarantine_tables(shop, Warehouse(spark, target))
    )


def reject_reason_summary(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rejected rows per source and rule, with the position of the first occurrence."""
    shop = Shop.from_archive(spark, archive, settings)

    def summarise_source(source: str) -> DataFrame:
        return ledger.summarise_reject_reasons(
            source, shop.judged(source), shop.sources[source]
        )

    return union_all(run_concurrently(spark, summarise_source, RECORD_SOURCES).values())


def lost_order_corrections(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders whose valid correction is dropped as a duplicate of an invalid record."""
    shop = Shop.from_archive(spark, archive, settings)
    return diagnostics.lost_corrections(shop.cleaned("orders"), shop.master, settings)


def repeated_dimension_keys(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate customer and product keys and the revenue double-counted as a result."""
    shop = Shop.from_archive(spark, archive, settings)
    return diagnostics.double_counted_revenue(shop.orders, shop.master, settings)


def mispriced_orders(
    spark: SparkSession,
    archive: str,
    tolerance: float = 0.05,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find accepted orders whose amount is not within `tolerance` of quantity * catalogue price."""
    shop = Shop.from_archive(spark, archive, settings)
    return diagnostics.find_mispriced_orders(shop.orders, shop.master, tolerance)


def unmapped_countries(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List unrecognised country spellings as candidates for the country mapping in the settings."""
    customers = Shop.from_archive(spark, archive, settings).judged("customers")
    return diagnostics.unmapped_countries(accepted(customers), settings)


def late_arrivals(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report order and web event lateness in hours, to help tune streaming state retention."""
    sources = Archive(spark, archive)
    event_time_sources = {
        "orders": (type_orders(spark, archive, settings), "order_date"),
        "web_events": (clean_web_events(spark, archive, settings), "event_time"),
    }

    def compute_lateness(source: str) -> DataFrame:
        df, time_column = event_time_sources[source]
        df = df.selectExpr("seq", f"CAST({time_column} AS timestamp_ntz) AS own_time")
        distribution = arrivals.lateness_distribution(df, sources.collector_log(source))
        return distribution.select(F.lit(source).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, compute_lateness, event_time_sources).values()
    )


def _write_validation_results(
    spark: SparkSession,
    archive: str,
    source: str,
    target: str | None,
    settings: Settings,
) -> DataFrame:
    table = Warehouse(spark, target).verdict_table(f"judged/{source}")
    return table.replace(
        Shop.from_archive(spark, archive, settings).judged(source)
    ).read()
