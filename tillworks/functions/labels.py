"""Format numbers and time periods as display labels.

Period labels are substrings of the value cast to a string. `date_format` would convert a
`timestamp_ntz` through the session time zone, shifting it by an hour in a daylight saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "all"
UNKNOWN = "unknown"


def dollar_label(amount: Column) -> Column:
    """Format an amount as dollars, e.g. $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def percent_label(percent: Column, sign: str = "%") -> Column:
    """Format an already rounded percentage, e.g. 33.33% or 50.0%."""
    return F.concat(percent.cast("string"), F.lit(sign))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.substring(timestamp.cast("string"), 1, 7)


def format_day(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return timestamp.cast("date").cast("string")


def format_hour(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH."""
    return F.replace(
        F.substring(timestamp.cast("string"), 1, 13), F.lit(" "), F.lit("T")
    )


def fill_unknown(label: Column) -> Column:
    """Replace null labels with `UNKNOWN`."""
    return F.coalesce(label, F.lit(UNKNOWN))
