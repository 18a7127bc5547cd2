"""Incrementally update the sales table from deliveries of orders and returns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.jobs.master_data import snapshot_master_data
from tillworks.operators.dedup import first_positions
from tillworks.operators.joins import drop_seen_keys, lookup, near
from tillworks.operators.rules import accepted
from tillworks.plans import star, validation
from tillworks.plans.cleaning import clean
from tillworks.session import run_concurrently
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.deliveries import Feed, split_into_deliveries
from tillworks.storage.tables import Warehouse


class IncrementalSales:
    """Merges numbered deliveries into a stored sales table.

    Each delivery writes one version of each table, using its number as the version and building
    only on earlier versions. The sales table is written last, so its version acts as the commit
    marker, and an interrupted delivery resumes at the first uncommitted table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        master: validation.MasterData,
        settings: Settings = DEFAULTS,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.settings = settings
        self.master = snapshot_master_data(master, warehouse)
        self.orders = warehouse.verdict_table("delivered/orders")
        self.returns = warehouse.verdict_table("delivered/returns")
        self.sales = warehouse.keyed_table("delivered/sales", ["order_id", "listing"])

    def fact_sales(self) -> DataFrame:
        """Return the sales fact table for all deliveries merged so far."""
        return self.sales.read().select(*star.TABLES["fact_sales"])

    def is_done(self, number: int) -> bool:
        return number <= self.sales.latest_version()

    def merge(self, number: int, orders: DataFrame, returns: DataFrame) -> None:
        """Idempotently merge one delivery of extracted rows. Delivery numbers start at 0."""
        if self.is_done(number):
            return
        if number != self.sales.latest_version() + 1:
            raise ValueError(
                f"delivery {self.sales.latest_version() + 1} must come first"
            )
        validated = {
            self.orders: self._judge_orders(number, clean(orders, self.settings)),
            self.returns: validation.validate_required_fields(
                clean(returns, self.settings), "returns", self.settings
            ),
        }
        run_concurrently(
            self.spark, lambda table: table.append(validated[table], number), validated
        )
        self.sales.upsert(self._changed_sales(number), number)

    def backfill(self, sources: Mapping[str, DataFrame], num_deliveries: int) -> None:
        """Merge unprocessed historical orders and returns in resumable batches."""
        feeds = {
            source: Feed(sources[source], "seq") for source in ("orders", "returns")
        }
        state_table = self.warehouse.table("backfill/sales")
        for number, delivery in enumerate(
            split_into_deliveries(feeds, num_deliveries, state_table)
        ):
            self.merge(number, **delivery)

    def _judge_orders(self, number: int, orders: DataFrame) -> DataFrame:
        first_seen_df = first_positions(orders, ["order_id"])
        if number:
            first_seen_df = drop_seen_keys(
                first_seen_df, self.orders.read(before=number), ["order_id"]
            )
        deduplicated_df = validation.reject_duplicates(orders, first_seen_df)
        return validation.validate_deduplicated_orders(
            deduplicated_df, self.master, self.settings
        )

    def _changed_sales(self, number: int) -> DataFrame:
        """Return this delivery's new sales and the existing sales it newly marks as returned."""
        orders = validation.accepted_orders(self.orders.written_in(number))
        candidate_returns_df = self.returns.accepted().filter(near(orders, "order_id"))
        returns = lookup(candidate_returns_df, orders, ["order_id"], "left_semi")
        flagged_df = star.flag_returned(orders, returns)
        new_sales_df = star.price_orders(
            flagged_df, self.master.products, self.settings
        )
        new_sales_df = new_sales_df.select(*star.TABLES["fact_sales"], "listing")
        if not number:
            return new_sales_df
        returned_ids_df = (
            accepted(self.returns.written_in(number)).select("order_id").distinct()
        )
        existing_df = self.sales.rows_for(returned_ids_df, before=number).filter(
            "NOT is_returned"
        )
        return new_sales_df.unionByName(
            existing_df.withColumn("is_returned", F.lit(True))
        )
