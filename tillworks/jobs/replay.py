"""Revalidate quarantined orders against late-arriving customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.rules import REASON, rejected_rows
from tillworks.plans.validation import (
    UNKNOWN_CUSTOMER,
    MasterData,
    accepted_orders,
    validate_deduplicated_orders,
)
from tillworks.settings import DEFAULTS, Settings
from tillworks.storage.scratch import materialise
from tillworks.storage.tables import KeyedTable, Warehouse

QUARANTINE_TABLE = "quarantine/orders"
RECOVERED_TABLE = "recovered/orders"


def quarantine_new_rejects(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    """Quarantine the rejected orders that are not already quarantined or recovered."""
    quarantine = warehouse.table(QUARANTINE_TABLE)
    recovered = warehouse.keyed_table(RECOVERED_TABLE, ["seq"])
    for table in (quarantine, recovered):
        if table.exists():
            rejected_df = rejected_df.join(table.read(), "seq", "left_anti")
    quarantine.append(rejected_df)


def get_outcomes_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores the latest outcome of every replayed order."""
    return warehouse.keyed_table("recovered/outcomes", ["seq"])


def replay_orders(
    warehouse: Warehouse, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalidate orders quarantined for an unknown customer and return each order's outcome.

    Recovered orders move to `recovered/orders`; the rest stay quarantined with their latest reject
    reason. The recovered table is keyed by source position and written first, so a failure between
    writes loses no data and no order is recovered twice.
    """
    quarantine = warehouse.table(QUARANTINE_TABLE)
    quarantined_df = quarantine.read()
    is_retryable = F.col(REASON) == UNKNOWN_CUSTOMER
    retried_df = validate_deduplicated_orders(
        quarantined_df.filter(is_retryable).drop(REASON), master, settings
    )
    retried_df = materialise(retried_df, "replay")
    is_recovered = F.isnull(REASON).alias("recovered")
    outcomes_df = retried_df.select(
        "seq", "order_id", "customer_id", REASON, is_recovered
    )

    warehouse.keyed_table(RECOVERED_TABLE, ["seq"]).upsert(accepted_orders(retried_df))
    get_outcomes_table(warehouse).upsert(outcomes_df)
    quarantine.replace(
        quarantined_df.filter(~is_retryable).unionByName(
            rejected_rows(retried_df).select(*quarantined_df.columns)
        )
    )
    return outcomes_df
