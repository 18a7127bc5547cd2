"""Streaming jobs for web events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.plans.sessions import (
    ADD_TO_CART,
    PURCHASE,
    VISIT,
    filter_visit_events,
    is_event,
)
from tillworks.plans.shop import Shop
from tillworks.plans.traffic import hourly_counts
from tillworks.plans.validation import validate_events
from tillworks.storage.tables import KeyedTable, ValidatedTable
from tillworks.streaming.job import StreamJob, ValidatingJob


class WebLogIntake(ValidatingJob):
    """Validates and stores incoming web events, and maintains hourly event counts."""

    sources = ("web_events",)
    stateful = False

    @property
    def events(self) -> ValidatedTable:
        return self.store.verdict_table("web_events")

    @property
    def hours(self) -> KeyedTable:
        return self.store.keyed_table("hourly_counts", ["event_hour"])

    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        return {"events": shop.cleaned("web_events")}

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        validated = validate_events(batch["events"], self.master, self.settings)
        counts = hourly_counts(
            self.events.append(validated, batch_id).written_in(batch_id)
        )
        agg_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name != "event_hour"
        ]
        self.accumulate(self.hours, batch_id, counts, agg_exprs)

    def result(self) -> DataFrame:
        return self.hours.read()


class AbandonedCarts(StreamJob):
    """Tracks visits with an add-to-cart but no purchase, deleting a visit if a purchase arrives."""

    sources = ("web_events",)

    @property
    def carts(self) -> KeyedTable:
        return self.store.keyed_table("carts", VISIT, tombstone="withdrawn")

    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        is_cart_add = is_event(ADD_TO_CART)
        visits = filter_visit_events(shop.cleaned("web_events")).groupBy(*VISIT)
        visit_metrics = visits.agg(
            F.count_if(is_cart_add).alias("cart_adds"),
            F.min(F.when(is_cart_add, F.col("event_time"))).alias("first_cart_time"),
            F.max("event_time").alias("last_event_time"),
            F.bool_or(is_event(PURCHASE)).alias("withdrawn"),
        )
        return {"carts": visit_metrics.filter("cart_adds > 0")}

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        self.carts.upsert(batch["carts"], batch_id)

    def result(self) -> DataFrame:
        return self.carts.read().drop("withdrawn")
