"""Streaming jobs for orders and their returns.

Orders are deduplicated by tracking the lowest `seq` per order id in Spark's state store. This uses
a streaming aggregation rather than `dropDuplicates`, which would keep an arbitrary record and
shuffle all duplicates of an id to one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import to_exact_amount, exact_sum, round_to_cents
from tillworks.operators.dedup import first_positions
from tillworks.operators.joins import lookup
from tillworks.operators.rows import union_all
from tillworks.plans import star, validation
from tillworks.plans.cleaning import replace_with_parsed, with_return_dates
from tillworks.plans.returns import refund_claims
from tillworks.plans.shop import Shop
from tillworks.session import run_concurrently
from tillworks.storage.tables import KeyedTable, Table, ValidatedTable
from tillworks.streaming.job import ValidatingJob


def order_states(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the first order record for each order id in a batch's orders or returns.

    An id is emitted only once its order has arrived. `first_return` is the `seq` of its earliest
    return so far. A late return is thus matched in the state store, without scanning past orders.
    """
    order_events = union_all(
        [
            orders.select("order_id", F.struct("*").alias("copy")),
            returns.selectExpr("order_id", "seq AS return_seq"),
        ]
    )
    states = order_events.groupBy("order_id").agg(
        F.min_by("copy", "copy.seq").alias("copy"),
        F.min("return_seq").alias("first_return"),
    )
    return states.filter(F.isnotnull("copy")).select("copy.*", "first_return")


def _orders_with_first_positions(shop: Shop) -> dict[str, DataFrame]:
    orders = shop.cleaned("orders")
    return {
        "orders": orders,
        "firsts": first_positions(orders, ["order_id"]).select("seq"),
    }


class OrderIntake(ValidatingJob):
    """Validates incoming orders, storing the accepted ones and quarantining the rest."""

    sources = ("orders",)

    @property
    def orders(self) -> ValidatedTable:
        return self.store.verdict_table("orders")

    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        return _orders_with_first_positions(shop)

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        deduplicated = validation.reject_duplicates(batch["orders"], batch["firsts"])
        validated = validation.validate_deduplicated_orders(
            deduplicated, self.master, self.settings
        )
        self.orders.append(validated, batch_id)

    def result(self) -> DataFrame:
        return replace_with_parsed(self.orders.accepted()).select(
            "order_id",
            "seq",
            "customer_id",
            "product_id",
            "quantity",
            "amount",
            "currency",
            "amount_usd",
            "order_date",
        )


class DailyRevenue(ValidatingJob):
    """Maintains revenue per order date and price tier. Totals are rounded only on read."""

    sources = ("orders",)

    @property
    def totals(self) -> KeyedTable:
        return self.store.keyed_table("daily_revenue", ["order_date", "price_tier"])

    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        return _orders_with_first_positions(shop)

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        deduplicated = batch["orders"].join(batch["firsts"], "seq", "left_semi")
        sales = star.build_sales(deduplicated, self.master, self.settings)
        metrics = {
            "order_count": F.lit(1),
            "revenue": to_exact_amount(F.col("net_revenue")),
        }
        agg_exprs = [
            F.sum("order_count").alias("order_count"),
            exact_sum(F.col("revenue")).alias("revenue"),
        ]
        self.accumulate(self.totals, batch_id, sales.withColumns(metrics), agg_exprs)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "revenue", round_to_cents(F.col("revenue"))
        )


class ReturnMatches(ValidatingJob):
    """Emits returns made within `claim_days` of their order, regardless of which arrives first.

    Unmatched returns are buffered in a table until their order arrives. A stream-stream join would
    instead keep every return indefinitely, with all returns for an id in a single state partition.
    """

    sources = ("orders", "returns")
    claim_days = 30

    @property
    def matches(self) -> Table:
        return self.store.table("matches")

    @property
    def waiting(self) -> KeyedTable:
        return self.store.keyed_table(
            "waiting_returns", ["order_id", "seq"], tombstone="answered"
        )

    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        returns = with_return_dates(shop.returns, self.settings)
        returns = returns.select("seq", "order_id", "return_date")
        states = order_states(shop.cleaned("orders"), returns)
        return {
            "returns": returns,
            "orders": states.filter(F.isnotnull("first_return")),
        }

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        returns = batch["returns"].filter(F.isnotnull("return_date"))
        order_ids = batch["orders"].select("order_id")
        changes = lookup(returns, order_ids, ["order_id"], "left_anti")
        changes = changes.withColumn("answered", F.lit(False))
        if self.waiting.exists(before=batch_id):
            matched = self.waiting.rows_for(order_ids, before=batch_id).drop("answered")
            returns = returns.unionByName(matched)
            changes = changes.unionByName(matched.withColumn("answered", F.lit(True)))
        validated = validation.validate_deduplicated_orders(
            batch["orders"], self.master, self.settings
        )
        claims = refund_claims(
            returns, validation.accepted_orders(validated), self.claim_days
        )
        writes = {self.matches.append: claims, self.waiting.upsert: changes}
        run_concurrently(
            self.spark, lambda write: write(writes[write], batch_id), writes
        )

    def result(self) -> DataFrame:
        return self.matches.read()
