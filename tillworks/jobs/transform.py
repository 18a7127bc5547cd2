"""Validate each source once and persist accepted and rejected rows with the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.jobs.load import load_report, load_warehouse
from tillworks.operators.rows import delete_where
from tillworks.operators.rules import REASON, rejected_rows
from tillworks.plans import ledger, star
from tillworks.plans.shop import Shop
from tillworks.plans.validation import DUPLICATE_ORDER
from tillworks.session import run_concurrently
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.schemas import RECORD_SOURCES
from tillworks.storage.tables import Warehouse

# Orders and web events are validated against the stored customers and products.
_STAGES = (("customers", "products"), ("orders", "web_events", "returns"))


class MaterialisedShop(Shop):
    """A shop that persists each validated source to `judged/<source>` for downstream steps."""

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(sources, settings)
        self._warehouse = warehouse
        self._judged: dict[str, DataFrame] = {}
        for stage in _STAGES:
            self._judged |= run_concurrently(
                warehouse.spark, self._judge_and_store, stage
            )

    def _judge_and_store(self, source: str) -> DataFrame:
        table = self._warehouse.verdict_table(f"judged/{source}")
        return table.replace(super().judged(source)).read()

    def judged(self, source: str) -> DataFrame:
        return self._judged[source]

    def rejects(self, source: str) -> DataFrame:
        return rejected_rows(self.judged(source))

    @cached_property
    def web_events(self) -> DataFrame:
        return self._warehouse.verdict_table("judged/web_events").accepted()

    @cached_property
    def product_events(self) -> DataFrame:
        return self.web_events

    @cached_property
    def order_verdicts(self) -> DataFrame:
        return delete_where(self.judged("orders"), F.col(REASON) == DUPLICATE_ORDER)

    @cached_property
    def sales(self) -> DataFrame:
        flagged_orders = star.flag_returned(self.orders, self.returns)
        return star.price_orders(flagged_orders, self.products, self.settings)


def run_transform(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the validated sources and the four warehouse tables, then reconcile row counts."""
    shop = MaterialisedShop(sources, warehouse, settings)
    load_warehouse(shop, warehouse, as_of)
    return ledger.reconcile_row_counts(
        {source: shop.judged(source) for source in RECORD_SOURCES}
    )


def run_trial_load(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: date,
    settings: Settings,
) -> DataFrame:
    """Run a load with `settings` and return its report, plus reject counts and total sessions."""
    reconciliation = run_transform(sources, warehouse, as_of, settings)
    tables = {name: warehouse.read(name) for name in star.TABLES}
    reject_counts = reconciliation.selectExpr(
        "'rejected'", "table_name", "rejected_rows"
    )
    total_sessions_expr = "coalesce(sum(sessions_count), 0)"
    total_sessions = tables["feature_customers"].selectExpr(
        "'sessions'", "'all'", total_sessions_expr
    )
    return load_report(tables).union(reject_counts).union(total_sessions)
