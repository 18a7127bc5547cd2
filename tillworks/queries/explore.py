"""Exploratory queries: profiling, previews, lookups and simple transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.parsing import parse_date, parse_date_leniently
from tillworks.operators import dedup, profiling
from tillworks.operators.ordering import head_and_tail, rows_at, with_asc_desc_indices
from tillworks.operators.rows import in_list, rename_and_cast, union_all
from tillworks.plans.cleaning import clean, replace_with_parsed, with_parsed_values
from tillworks.plans.shop import Shop
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.archive import Archive
from tillworks.sources.schemas import COLUMNS, RECORD_SOURCES
from tillworks.storage.scratch import materialise


def null_profile(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls in each column of the five record sources, before any settings are applied."""
    sources = Archive(spark, archive)
    profile = profiling.column_profile(
        {name: sources[name].drop("seq") for name in RECORD_SOURCES}
    )
    return profile.selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "null_count",
        "row_count - null_count AS non_null_count",
        "null_count > 0 AS any_null",
    )


def describe_numeric(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean, stddev, min, max and exact quartiles of the numeric sales columns."""
    sales = Shop.from_archive(spark, archive, settings).sales
    return profiling.describe(
        sales.select("quantity", "amount", "amount_usd", "net_revenue")
    )


def value_counts(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per currency, return reason and event type, most frequent first."""
    shop = Shop.from_archive(spark, archive, settings)
    columns = {"orders": "currency", "returns": "reason", "web_events": "event"}
    return profiling.value_counts(
        [shop.cleaned(name).select(columns[name]) for name in columns]
    )


def distinct_counts(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct and duplicate values in each order column."""
    return profiling.distinct_counts(
        _load_cleaned_orders(spark, archive, settings).drop("seq")
    )


def column_max(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the maximum order ID, product ID and order date across accepted orders."""
    aggs = [
        F.max(name).alias(f"max_{name}")
        for name in ("order_id", "product_id", "order_date")
    ]
    return Shop.from_archive(spark, archive, settings).orders.agg(*aggs)


def duplicate_groups(
    spark: SparkSession,
    archive: str,
    key: str = "customer_id",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all accepted orders with a duplicate `key` value, sorted by that key."""
    orders = Shop.from_archive(spark, archive, settings).orders.select(
        "seq", "order_id", key
    )
    return dedup.duplicate_groups(materialise(orders, "orders"), [key]).orderBy(
        key, "seq"
    )


def head_tail(
    spark: SparkSession, archive: str, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last `count` rows of the orders source, with zero-based row numbers."""
    orders = _load_cleaned_orders(spark, archive, settings)
    window = Window.partitionBy("side")
    head_index = F.row_number().over(window.orderBy("seq")) - 1
    tail_index = orders.agg(F.count("*")).scalar() - F.row_number().over(
        window.orderBy(F.desc("seq"))
    )
    index = (
        F.when(F.col("side") == "head", head_index)
        .otherwise(tail_index)
        .alias("row_number")
    )
    preview = head_and_tail(orders, ["seq"], count, ("head", "tail"))
    return preview.select("side", index, *COLUMNS["orders"])


def earliest_latest_orders(
    spark: SparkSession, archive: str, count: int = 1, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest and latest accepted orders, to check the date range of a load."""
    orders = Shop.from_archive(spark, archive, settings).orders
    boundary_orders = head_and_tail(
        orders, ["order_date", "seq"], count, ("earliest", "latest")
    )
    return boundary_orders.select("side", "seq", "order_id", "order_date")


def row_at(
    spark: SparkSession,
    archive: str,
    wanted: Sequence[int] = (0, 2, 500),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Look up accepted orders by index in the source (label) or among accepted rows (position)."""
    shop = Shop.from_archive(spark, archive, settings)
    orders = shop.orders.select("seq", "order_id", "customer_id")
    labels = rows_at(shop.sources["orders"].select("seq"), ["seq"], wanted, "wanted")
    matches_by_lookup = {
        "label": orders.join(F.broadcast(labels), "seq"),
        "position": rows_at(orders, ["seq"], wanted, "wanted"),
    }
    return union_all(
        df.select(F.lit(lookup_type).alias("lookup"), "wanted", *orders.columns)
        for lookup_type, df in matches_by_lookup.items()
    )


def parse_date_mixed(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare lenient, month-first parsing of order dates with strict parsing."""
    raw_date = F.col("order_date")
    parsed_dates = _load_cleaned_orders(spark, archive, settings).select(
        "seq",
        parse_date_leniently(raw_date).alias("lenient_date"),
        parse_date(raw_date, settings.date_layouts).alias("strict_date"),
    )
    return parsed_dates.withColumn(
        "differs", ~F.equal_null("lenient_date", "strict_date")
    )


def filter_in_list(
    spark: SparkSession,
    archive: str,
    currencies: Sequence[str] = ("EUR", "GBP"),
    unwanted_quantities: Sequence[str] = ("0", "1"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return orders in `currencies` whose quantity string is not in `unwanted_quantities`."""
    predicate = in_list("currency", currencies) & ~in_list(
        "quantity", unwanted_quantities
    )
    return _load_cleaned_orders(spark, archive, settings).filter(predicate)


def filter_prefix(
    spark: SparkSession, archive: str, prefix: str = "A", settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers whose cleaned name starts with `prefix`."""
    customers = Shop.from_archive(spark, archive, settings).customers
    matches = customers.filter(F.col("name").startswith(prefix))
    return matches.select("customer_id", "name", "country")


def drop_null_rows(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cleaned orders with no nulls in any column."""
    # Cleaning never introduces or fills nulls, so filter first and clean only the remaining rows.
    return clean(Archive(spark, archive)["orders"].dropna(), settings)


def fill_nulls(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing or unparseable order quantities with 0 and missing currencies with UNKNOWN."""
    orders = replace_with_parsed(
        with_parsed_values(_load_cleaned_orders(spark, archive, settings), settings)
    )
    filled = orders.fillna({"quantity": 0, "currency": "UNKNOWN"})
    return filled.select("seq", "order_id", "quantity", "amount", "currency")


def sort_rows(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each web event's ascending and descending position by customer ID, nulls last."""
    events = Shop.from_archive(spark, archive, settings).cleaned("web_events")
    events = events.select("seq", "session", "customer_id")
    position_columns = ("ascending_position", "descending_position")
    return with_asc_desc_indices(events, "customer_id", "seq", position_columns)


def cast_columns(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rename and cast sales columns. An invalid cast fails the job."""
    columns = {
        "order_id": ("order_id", "string"),
        "units": ("quantity", "double"),
        "order_day": ("order_date", "string"),
        "returned": ("is_returned", "int"),
    }
    return rename_and_cast(Shop.from_archive(spark, archive, settings).sales, columns)


def _load_cleaned_orders(
    spark: SparkSession, archive: str, settings: Settings
) -> DataFrame:
    return Shop.from_archive(spark, archive, settings).cleaned("orders")
