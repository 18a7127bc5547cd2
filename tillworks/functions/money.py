"""Prices, discounts and deterministic totals that are independent of row order.

A sum of doubles varies with partitioning, and discounted totals often fall on a half-cent boundary,
so the rounded result would differ between runs. Totals therefore use *exact amounts*: structs with
a six-decimal `fixed` field and a double `excess` field for values that overflow the decimal type.
Exact amounts can be stored and re-aggregated later, which incremental totals rely on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_VALUE_TYPE = "decimal(26,6)"
_DECIMAL_LIMIT = 1e20
_DECIMAL_TOTAL_TYPE = "decimal(38,6)"


def round_half_even(value: Column) -> Column:
    """Round half to even at two decimals in double arithmetic, as array libraries do."""
    return F.rint(value * 100) / 100


def convert_to_usd(amount: Column, rate: Column) -> Column:
    """Convert an amount to USD, rounded to cents. `rate` is in dollars per currency unit."""
    return round_half_even(amount * rate)


def apply_discount(amount: Column, percent: float) -> Column:
    """Apply a percentage discount without rounding."""
    return amount - (amount * percent) / 100


def price_tier(price: Column, medium_min: float, high_min: float) -> Column:
    """Bucket a price into Low, Medium or High. A null price maps to High."""
    return (
        F.when(price < medium_min, "Low")
        .when(price < high_min, "Medium")
        .otherwise("High")
    )


def _make_exact_amount(fixed: Column, excess: Column) -> Column:
    return F.struct(
        fixed.cast(_DECIMAL_TOTAL_TYPE).alias("fixed"), excess.alias("excess")
    )


def to_exact_amount(value: Column) -> Column:
    """Convert a double to an exact amount."""
    return _make_exact_amount(
        value.try_cast(_DECIMAL_VALUE_TYPE),
        F.when(F.abs(value) >= _DECIMAL_LIMIT, value),
    )


def exact_multiply(amount: Column, multiplier: Column) -> Column:
    """Multiply an exact amount by an integer."""
    return _make_exact_amount(
        amount["fixed"] * multiplier, amount["excess"] * multiplier
    )


def exact_sum(amount: Column) -> Column:
    """Sum the exact amounts in a group."""
    return _make_exact_amount(F.sum(amount["fixed"]), F.sum(amount["excess"]))


def _as_double(fixed: Column, excess: Column) -> Column:
    fixed = fixed.cast("double")
    return F.coalesce(fixed + excess, fixed, excess)


def round_to_cents(amount: Column) -> Column:
    """Convert an exact amount to a double with two decimals, rounding half away from zero."""
    return _as_double(F.round(amount["fixed"], 2), amount["excess"])


def exact_to_double(amount: Column) -> Column:
    """Convert an exact amount to a double."""
    return _as_double(amount["fixed"], amount["excess"])


def sum_money(value: Column) -> Column:
    """Sum the doubles in a group and round to cents, independently of row order."""
    return round_to_cents(exact_sum(to_exact_amount(value)))


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half away from zero to two decimals."""
    return F.round(F.try_divide(count.cast("decimal(20,0)") * 100, total), 2).cast(
        "double"
    )
