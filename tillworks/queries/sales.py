"""Reports on revenue, returns and buyers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import customers, products, reports, returns, revenue
from tillworks.plans.cleaning import with_return_dates
from tillworks.plans.shop import Shop
from tillworks.queries import REPORT_DATE
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.archive import Archive


def total_revenue(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total revenue after discounts, rounded to the cent."""
    return reports.total_revenue(_load_sales_metrics(spark, archive, settings))


def return_rate(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage of sales that were returned."""
    return reports.return_rate(_load_sales_metrics(spark, archive, settings))


def revenue_by_tier(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue per price tier, lowest first."""
    return reports.revenue_by_tier(_load_sales_metrics(spark, archive, settings))


def revenue_by_country(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue per customer country, highest first."""
    shop = Shop.from_archive(spark, archive, settings)
    return reports.revenue_by_country(
        reports.metrics_with_country(shop.sales, shop.customers)
    )


def revenue_over_time(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue per order date, earliest first."""
    return reports.revenue_over_time(_load_sales_metrics(spark, archive, settings))


def revenue_trend(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled daily revenue with a weekly moving average and a running total."""
    return revenue.trend(revenue_over_time(spark, archive, settings))


def revenue_drilldown(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate orders, returns and revenue by month, country and tier, with all cube subtotals."""
    shop = Shop.from_archive(spark, archive, settings)
    return revenue.revenue_cube(shop.sales, shop.customers)


def revenue_in_usd(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate revenue and price tiers in USD, alongside the standard mixed-currency values."""
    return revenue.restate_in_dollars(
        Shop.from_archive(spark, archive, settings).sales, settings
    )


def orders_at_dated_rates(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each accepted order at the exchange rate as of its date and at the current rate."""
    sources = Archive(spark, archive)
    orders = Shop(sources, settings).orders
    return revenue.convert_at_historical_rates(
        orders, sources.delivered("exchange_rates")
    )


def group_aggregate(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute order counts, spend and averages per country and membership level."""
    shop = Shop.from_archive(spark, archive, settings)
    return revenue.spend_by(shop.sales, shop.customers, "country", "is_premium")


def approx_order_value_quantiles(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 USD order values per month and price tier."""
    sales = Shop.from_archive(spark, archive, settings).sales
    return revenue.order_value_quantiles(sales, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def top_products_by_category(
    spark: SparkSession, archive: str, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top products in each category by USD sales."""
    shop = Shop.from_archive(spark, archive, settings)
    return products.best_sellers(shop.sales, shop.products, count)


def returns_audit(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match returns to orders and label each as unknown, rejected, duplicate, misdated or valid."""
    shop = Shop.from_archive(spark, archive, settings)
    return returns.audit_returns(
        with_return_dates(shop.returns, settings), shop.order_verdicts
    )


def return_reasons_by_category(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise returns and their USD value by product category and return reason."""
    shop = Shop.from_archive(spark, archive, settings)
    return returns.reasons_by_category(shop.orders, shop.returns, shop.products)


def customer_churn(
    spark: SparkSession,
    archive: str,
    as_of: date = REPORT_DATE,
    idle_days: int = 90,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the churn rate among buyers in each country."""
    shop = Shop.from_archive(spark, archive, settings)
    return customers.churn_by_country(shop.orders, shop.customers, as_of, idle_days)


def cohort_retention(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(
        Shop.from_archive(spark, archive, settings).orders
    )


def _load_sales_metrics(
    spark: SparkSession, archive: str, settings: Settings
) -> DataFrame:
    return reports.to_metrics(Shop.from_archive(spark, archive, settings).sales)
