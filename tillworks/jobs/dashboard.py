"""Sales dashboard metrics, aggregated from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.labels import dollar_label, percent_label
from tillworks.plans.reports import report_lines
from tillworks.storage.tables import Warehouse


def serve_dashboard(warehouse: Warehouse) -> DataFrame:
    """Return the cached dashboard metrics, recomputing them when an input table changes."""
    sales = warehouse.table("fact_sales")
    customers = warehouse.table("dim_customers")
    # Versions increase monotonically, so their sum changes exactly when either table does.
    cache_version = sales.latest_version() + customers.latest_version()
    cache_table = warehouse.table("cache/dashboard")
    if not cache_table.has_version(cache_version):
        cache_table.replace(
            build_dashboard_metrics(sales.read(), customers.read()), cache_version
        )
    return cache_table.written_in(cache_version)


def build_dashboard_metrics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the rows for two KPIs with `display` text, two bar charts and a daily line chart."""
    report, value = F.col("report"), F.col("value")
    display = F.when(report == "total_revenue", dollar_label(value)).when(
        report == "return_rate", percent_label(value, " %")
    )
    # Sort bars by ascending value and the line by date. The number of days bounds the window size.
    bar_value = F.when(report != "revenue_over_time", value)
    sort_window = Window.partitionBy("report").orderBy(bar_value, "label")
    report_df = report_lines(sales, customers)
    return report_df.select(
        report,
        "label",
        F.when(report == "revenue_by_country", F.col("unrounded")).otherwise(value),
        display,
        F.row_number().over(sort_window),
    ).toDF("visual", "label", "value", "display", "sort_order")
