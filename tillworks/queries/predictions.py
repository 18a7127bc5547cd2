"""Model training and scoring queries. Fitted models are saved under `models/` in the target."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.churn import predict_churn
from tillworks.models.forecast import forecast_sales
from tillworks.models.recommendations import recommend
from tillworks.models.return_risk import predict_returns
from tillworks.models.segments import segment_customers
from tillworks.plans.cleaning import with_return_dates
from tillworks.plans.shop import Shop
from tillworks.queries import REPORT_DATE
from tillworks.settings import DEFAULTS, Settings
from tillworks.storage.tables import Warehouse

# Training cutoffs. Data from the cutoff up to the report date is held out for evaluation.
LAST_QUARTER = date(2025, 4, 1)
LAST_FOUR_WEEKS = date(2025, 6, 3)


def churn_model(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    cutoff: date = LAST_QUARTER,
    horizon_days: int = 91,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each buyer's churn probability (no order within the horizon) and actual outcome."""
    shop = Shop.from_archive(spark, archive, settings)
    model_table = Warehouse(spark, target).table("models/churn")
    returns = with_return_dates(shop.returns, settings)
    return predict_churn(
        shop.sales, returns, shop.product_events, cutoff, horizon_days, model_table
    )


def return_risk_model(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    cutoff: date = LAST_QUARTER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each new order's return probability and include the actual outcome."""
    shop = Shop.from_archive(spark, archive, settings)
    model_table = Warehouse(spark, target).table("models/return_risk")
    return predict_returns(
        shop.orders, shop.returns, shop.products, cutoff, model_table
    )


def customer_segments(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
    count: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each buyer's behavioural segment and the standardised features used to assign it."""
    features = Shop.from_archive(spark, archive, settings).feature_customers(as_of)
    return segment_customers(
        features, count, Warehouse(spark, target).table("models/segments")
    )


def product_recommendations(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    cutoff: date = LAST_QUARTER,
    count: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each buyer's top product recommendations, excluding products already ordered."""
    shop = Shop.from_archive(spark, archive, settings)
    top_products = recommend(
        shop.orders.filter(F.col("order_date") < cutoff), shop.products, count
    )
    return Warehouse(spark, target).store("product_recommendations", top_products)


def revenue_forecast(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    start: date = LAST_FOUR_WEEKS,
    days: int = 28,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast daily USD sales per price tier and include actuals for comparison."""
    model_table = Warehouse(spark, target).table("models/daily_orders")
    return forecast_sales(
        Shop.from_archive(spark, archive, settings).sales, start, days, model_table
    )
