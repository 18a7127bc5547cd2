"""The customer change data capture (CDC) feed and the SCD Type 2 history built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.dedup import last_per_key
from tillworks.operators.ordering import with_lead
from tillworks.operators.rows import in_list, union_all
from tillworks.operators.rules import apply_rules, missing_values
from tillworks.plans import star
from tillworks.plans.cleaning import clean
from tillworks.settings import DEFAULTS, Settings

EDIT_KINDS = ("insert", "update", "delete")
UNKNOWN_KIND = "invalid edit_kind"

CUSTOMER_COLUMNS = star.TABLES["dim_customers"]


def clean_edits(edits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean extracted edits and conform them to the customer dimension."""
    cleaned = clean(edits, settings).withColumn("edit_kind", F.lower("edit_kind"))
    return star.enrich_customers(cleaned, settings)


def validate_edits(edits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean extracted edits and reject those lacking a customer id, timestamp or valid kind."""
    return apply_rules(
        clean_edits(edits, settings),
        missing_values("customer_id", "edited_at"),
        F.when(~in_list("edit_kind", EDIT_KINDS), UNKNOWN_KIND),
    )


def initial_snapshot(customers: DataFrame) -> DataFrame:
    """Return the latest source record for each customer, before any edits are applied."""
    return last_per_key(
        customers.select("seq", *CUSTOMER_COLUMNS), ["customer_id"]
    ).drop("seq")


def deleted_customers(valid_edits: DataFrame) -> DataFrame:
    """Return the `customer_id` of each customer whose latest edit is a delete."""
    edits = valid_edits.select("customer_id", "edited_at", "edit_id", "edit_kind")
    latest = last_per_key(edits, ["customer_id"], ["edited_at", "edit_id"])
    return latest.filter("edit_kind = 'delete'").select("customer_id")


def build_scd2_history(customers: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with versions valid over [`valid_from`, `valid_to`).

    A null bound is open-ended, and a delete closes a version without opening a new one. If several
    edits to a customer share a timestamp, the last to arrive takes precedence.
    """
    edits = valid_edits.select(*CUSTOMER_COLUMNS, "edit_id", "edited_at", "edit_kind")
    changes = last_per_key(edits, ["customer_id", "edited_at"], ["edit_id"])
    changes = changes.withColumn("valid_from", F.col("edited_at"))
    versions = with_lead(
        changes, ["customer_id"], ["edited_at"], "valid_from", "valid_to"
    )

    first_edits = versions.groupBy("customer_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    initial_versions = initial_snapshot(customers).join(
        first_edits, "customer_id", "left"
    )
    history = union_all([initial_versions, versions.filter("edit_kind != 'delete'")])
    return history.select(*CUSTOMER_COLUMNS, "edit_id", "valid_from", "valid_to")
