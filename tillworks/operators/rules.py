"""Validation that marks rows instead of dropping them.

A rule is a column holding the reason where a row fails and null where it passes. Judged rows carry
one `reject_reason`, so accepted and rejected rows are two filters of one plan, and the order of
the rules is fixed in an expression, where the optimiser cannot change it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import with_matched_key

REASON = "reject_reason"


def apply_rules(df: DataFrame, *rules: Column) -> DataFrame:
    """Set each row's rejection reason from the first failing rule, keeping any existing reason."""
    existing_reason = [REASON] if REASON in df.columns else []
    return df.withColumn(REASON, F.coalesce(*existing_reason, *rules))


@cache
def missing_values(*columns: str) -> Column:
    """Build a not-null rule whose rejection reason lists the null columns."""
    null_columns = F.concat_ws(
        " , ", *[F.when(F.isnull(name), name) for name in columns]
    )
    return F.when(
        null_columns != "", F.concat(F.lit(" Missing values in : "), null_columns)
    )


def require_match(
    df: DataFrame, reference: DataFrame, key: str, reason: str
) -> DataFrame:
    """Reject rows whose key is null or missing from `reference`."""
    matched = with_matched_key(df, reference, key, "_match")
    return apply_rules(matched, F.when(F.isnull("_match"), reason)).drop("_match")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return validated.filter(F.isnull(REASON)).drop(REASON)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, with their rejection reason."""
    return validated.filter(F.isnotnull(REASON))
