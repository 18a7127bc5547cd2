"""Apply CDC inserts, updates and deletes to customers, handling late and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.operators.dedup import last_per_key
from tillworks.operators.rows import union_all
from tillworks.operators.rules import accepted
from tillworks.plans.edits import CUSTOMER_COLUMNS, validate_edits
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.deliveries import Feed, split_into_deliveries
from tillworks.storage.tables import Warehouse


class CustomerCdcTable:
    """A stored table with one row per customer, reflecting that customer's latest edit.

    Each row tracks the edit that produced it, and deleted customers are retained as tombstones,
    so stale and duplicate edits have no effect.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self.warehouse = warehouse
        self.settings = settings
        self.table = warehouse.keyed_table("edited/customers", ["customer_id"])
        self.edits = warehouse.verdict_table("edited/edits")

    def current(self) -> DataFrame:
        """Return the non-deleted customers with their `last_edit_id`."""
        return (
            self.table.read()
            .filter("NOT deleted")
            .select(*CUSTOMER_COLUMNS, "last_edit_id")
        )

    def start_from(self, customers: DataFrame) -> None:
        """Write each customer's latest record as the initial snapshot, unless one exists."""
        self.table.replace(
            last_per_key(_with_default_edit_metadata(customers), ["customer_id"]),
            version=0,
        )

    def merge(
        self, number: int, edits: DataFrame, customers: DataFrame | None = None
    ) -> None:
        """Merge one delivery of extracted edits and any customer records added since the snapshot.

        Delivery numbers start at 1. Repeating a delivery is a no-op.
        """
        if number <= self.table.latest_version():
            return
        if not self.table.has_version(number - 1):
            raise ValueError(f"delivery {number} follows no stored state")
        validated_df = validate_edits(edits, self.settings)
        changes_df = accepted(
            self.edits.append(validated_df, number).written_in(number)
        ).selectExpr(
            *CUSTOMER_COLUMNS,
            "edit_id AS last_edit_id",
            "edited_at",
            "edit_kind = 'delete' AS deleted",
        )
        if customers is not None:
            changes_df = union_all([changes_df, _with_default_edit_metadata(customers)])
        existing_df = self.table.rows_for(
            changes_df.select("customer_id").distinct(), before=number
        )
        order_by = ["edited_at", "last_edit_id", "seq"]
        latest_df = last_per_key(
            union_all([existing_df, changes_df]), ["customer_id"], order_by
        )
        self.table.upsert(latest_df, number)

    def backfill(
        self, customers: DataFrame, edits: DataFrame, num_deliveries: int
    ) -> None:
        """Merge unprocessed customer records and edits in resumable batches."""
        feeds = {"customers": Feed(customers, "seq"), "edits": Feed(edits, "edit_id")}
        deliveries = split_into_deliveries(
            feeds, num_deliveries, self.warehouse.table("backfill/customers")
        )
        was_initialised = self.table.exists()
        if not was_initialised:
            self.start_from(customers)
        for number, delivery in enumerate(deliveries, 1):
            new_customers_df = delivery["customers"] if was_initialised else None
            self.merge(number, delivery["edits"], new_customers_df)


def _with_default_edit_metadata(customers: DataFrame) -> DataFrame:
    null_edit_exprs = [
        "bigint(NULL) last_edit_id",
        "CAST(NULL AS timestamp_ntz) edited_at",
    ]
    return customers.selectExpr(
        *CUSTOMER_COLUMNS, "seq", *null_edit_exprs, "false deleted"
    )
