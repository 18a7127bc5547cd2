"""Standardisation of extracted source data before validation."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_time,
)
from tillworks.functions.text import capitalize, strip, text_where, title_case
from tillworks.settings import DEFAULTS, Settings

_CASE_FUNCTIONS = {
    "upper": F.upper,
    "title": title_case,
    "lower": F.lower,
    "capitalize": capitalize,
}

# Validated orders keep these fields' original strings, so rejected rows show the invalid value.
PARSED_COLUMNS = {
    "quantity": "parsed_quantity",
    "amount": "parsed_amount",
    "order_date": "parsed_order_date",
}


def clean(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trim every string column and normalise letter case as configured in the settings."""
    case_styles = {
        name: style for style, names in settings.letter_case.items() for name in names
    }
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: _clean_column(name, case_styles.get(name)) for name in string_cols}
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time` to cleaned web events. Unparseable timestamps become null."""
    return events.withColumn("event_time", parse_time(F.col("timestamp")))


def with_parsed_values(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the `PARSED_COLUMNS` to cleaned orders. Unparseable values become null."""
    return orders.withColumns(
        {
            PARSED_COLUMNS["quantity"]: parse_integer(F.col("quantity")),
            PARSED_COLUMNS["amount"]: parse_number(F.col("amount")),
            PARSED_COLUMNS["order_date"]: _parse_date_column(
                "order_date", tuple(settings.date_layouts)
            ),
        }
    )


def replace_with_parsed(orders: DataFrame) -> DataFrame:
    """Replace the original string columns with their `PARSED_COLUMNS` counterparts."""
    replacements = {
        name: F.col(parsed_name) for name, parsed_name in PARSED_COLUMNS.items()
    }
    return orders.withColumns(replacements).drop(*PARSED_COLUMNS.values())


def with_return_dates(returns: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the cleaned `return_date` as a date. Unparseable values become null."""
    return returns.withColumn(
        "return_date", _parse_date_column("return_date", tuple(settings.date_layouts))
    )


@cache
def _clean_column(name: str, style: str | None) -> Column:
    stripped = strip(F.col(name))
    return text_where(
        F.isnotnull(name), _CASE_FUNCTIONS[style](stripped) if style else stripped
    )


@cache
def _parse_date_column(name: str, layouts: tuple[str, ...]) -> Column:
    return parse_date(F.col(name), layouts)
