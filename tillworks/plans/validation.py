"""Validation rules for each cleaned source, applied in order of precedence.

The `validate_*` functions and `apply_order_rules` return every input row with a `reject_reason`:
null if the row is accepted, otherwise the reason for the first rule it fails.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import convert_to_usd
from tillworks.operators.dedup import first_positions
from tillworks.operators.joins import lookup, bloom_prefilter, unmatched_keys
from tillworks.operators.rules import (
    REASON,
    accepted,
    apply_rules,
    missing_values,
    require_match,
)
from tillworks.plans.cleaning import (
    PARSED_COLUMNS,
    replace_with_parsed,
    with_parsed_values,
)
from tillworks.settings import DEFAULTS, Settings

# Reject reasons. Downstream consumers of the reject log match on these exact strings.
DUPLICATE_ORDER = "duplicate order_id"
UNKNOWN_CUSTOMER = "customer_id not present in the customer table"
UNREADABLE_QUANTITY = "quantity is invalid"
NEGATIVE_QUANTITY = "Quantity less than Zero"
BAD_AMOUNT = "amount is invalid"
BAD_DATE = "invalid date"
UNKNOWN_CURRENCY = "invalid currency"
UNKNOWN_PRODUCT = "invalid product_id"


class MasterData(NamedTuple):
    """Reference data for validating orders and events: accepted customers, products and rates."""

    customers: DataFrame
    products: DataFrame
    rates: DataFrame


def validate_required_fields(
    df: DataFrame, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reject rows missing a required field. This is the only rule for customers and returns."""
    return apply_rules(df, missing_values(*settings.required_columns.get(source, ())))


def validate_products(
    products: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reject products missing a required field or an exchange rate, and add `unit_price_usd`."""
    validated = validate_required_fields(products, "products", settings)
    return _convert_to_usd(validated, rates, "unit_price", "unit_price_usd")


def require_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Reject rows whose `customer_id` is not in `customers`."""
    return require_match(df, customers, "customer_id", UNKNOWN_CUSTOMER)


def require_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Reject rows whose `product_id` is not in `products`."""
    return require_match(df, products, "product_id", UNKNOWN_PRODUCT)


def validate_events(
    events: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check events for required fields, a known customer and, by default, an accepted product."""
    validated = require_customer(
        validate_required_fields(events, "web_events", settings), master.customers
    )
    return (
        require_product(validated, master.products)
        if settings.check_event_products
        else validated
    )


def prefilter_suspect_events(
    events: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the events that `validate_events` may reject, shuffling only distinct keys."""
    suspect_keys = {
        "customer_id": unmatched_keys(events, master.customers, "customer_id")
    }
    if settings.check_event_products:
        suspect_keys["product_id"] = unmatched_keys(
            events, master.products, "product_id"
        )
    prechecked = validate_required_fields(events, "web_events", settings)
    return bloom_prefilter(prechecked, suspect_keys, F.isnotnull(REASON)).select(
        *events.columns
    )


def prefilter_suspect_orders(
    orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the orders that `apply_order_rules` may reject, and all rows with a duplicated ID.

    Validating this subset gives each row the same result as validating the full dataset.
    Only distinct keys are shuffled.
    """
    suspect_keys = {
        "order_id": orders.groupBy("order_id").count().filter("count > 1"),
        "customer_id": unmatched_keys(orders, master.customers, "customer_id"),
        "currency": unmatched_keys(
            orders, master.rates.dropna(subset="rate"), "currency"
        ),
        "product_id": unmatched_keys(orders, master.products, "product_id"),
    }
    null_checked = validate_required_fields(orders, "orders", settings)
    prechecked = apply_rules(
        with_parsed_values(null_checked, settings), *_value_rules()
    )
    return bloom_prefilter(prechecked, suspect_keys, F.isnotnull(REASON)).select(
        *orders.columns
    )


def apply_order_rules(
    orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply all order rules. Duplicates are rejected even if the first occurrence is invalid."""
    flagged = reject_duplicates(orders, first_positions(orders, ["order_id"]))
    return validate_deduplicated_orders(flagged, master, settings)


def reject_duplicates(orders: DataFrame, first_seqs: DataFrame) -> DataFrame:
    """Reject every order whose `seq` is not in `first_seqs` as a duplicate.

    `seq` is unique, so the join is not skewed however often an order ID repeats. Nearly every
    order is a first occurrence, so `first_seqs` is never worth broadcasting.
    """
    joined = orders.join(
        first_seqs.selectExpr("seq", "true AS _first").hint("merge"), "seq", "left"
    )
    return apply_rules(joined, F.when(F.isnull("_first"), DUPLICATE_ORDER)).drop(
        "_first"
    )


def validate_deduplicated_orders(
    orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the order rules that follow the duplicate check."""
    return require_product(
        prevalidate_orders(orders, master, settings), master.products
    )


def prevalidate_orders(
    orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the rules of `validate_deduplicated_orders` except the final product check.

    An inner join to products enforces that check. Adds the parsed columns and `amount_usd`.
    """
    validated = require_customer(
        validate_required_fields(orders, "orders", settings), master.customers
    )
    validated = apply_rules(with_parsed_values(validated, settings), *_value_rules())
    return _convert_to_usd(
        validated, master.rates, PARSED_COLUMNS["amount"], "amount_usd"
    )


def revalue_orders(
    validated: DataFrame, rates: DataFrame, products: DataFrame
) -> DataFrame:
    """Recompute `amount_usd` and rerun the currency and product checks, which depend on rates."""
    retained_reason = F.when(
        ~F.col(REASON).isin(UNKNOWN_CURRENCY, UNKNOWN_PRODUCT), F.col(REASON)
    )
    converted = _convert_to_usd(
        validated.withColumn(REASON, retained_reason),
        rates,
        PARSED_COLUMNS["amount"],
        "amount_usd",
    )
    return require_product(converted, products)


@cache
def _value_rules() -> tuple[Column, ...]:
    quantity, amount, date = map(F.col, PARSED_COLUMNS.values())
    return (
        F.when(F.isnotnull("quantity") & F.isnull(quantity), UNREADABLE_QUANTITY),
        F.when(quantity < 0, NEGATIVE_QUANTITY),
        F.when(F.isnull(amount) | (amount < 0), BAD_AMOUNT),
        F.when(F.isnull(date), BAD_DATE),
    )


def accepted_orders(validated: DataFrame) -> DataFrame:
    """Return the accepted orders, with raw strings replaced by parsed numbers and dates."""
    return replace_with_parsed(accepted(validated))


def _convert_to_usd(
    df: DataFrame, rates: DataFrame, amount_col: str, usd_col: str
) -> DataFrame:
    with_rates = lookup(df, rates.select("currency", "rate"), ["currency"])
    converted = with_rates.withColumn(
        usd_col, convert_to_usd(F.col(amount_col), F.col("rate"))
    )
    return apply_rules(converted, F.when(F.isnull("rate"), UNKNOWN_CURRENCY)).drop(
        "rate"
    )
