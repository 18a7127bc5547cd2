"""A stored snapshot of customers, products and rates, for jobs that look them up in every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.plans.validation import MasterData
from tillworks.session import run_concurrently
from tillworks.storage.tables import Warehouse


def snapshot_master_data(
    master: MasterData, warehouse: Warehouse, reuse_existing: bool = False
) -> MasterData:
    """Snapshot the master data for validation and pricing, to avoid cleaning it in every batch.

    With `reuse_existing`, a snapshot already in the warehouse is used instead.
    """
    master_dfs = {
        "customers": master.customers.select("customer_id"),
        "products": master.products.select(
            "product_id", "seq", "price_tier", "unit_price_usd"
        ),
        "rates": master.rates.select("currency", "rate"),
    }

    def write_snapshot(name: str) -> DataFrame:
        table = warehouse.table(f"master/{name}")
        return table.replace(master_dfs[name], 0 if reuse_existing else None).read()

    return MasterData(**run_concurrently(warehouse.spark, write_snapshot, master_dfs))
