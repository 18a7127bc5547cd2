"""Parse strings into numbers, dates and timestamps.

Spark's casts are permissive: they accept "18d", "0x1p4", "NaN", the year 0000 and dates with
trailing text. Each parser therefore matches the whole string against its allowed pattern first,
and returns null for invalid input regardless of ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats for lenient parsing, in priority order: year first, then month first, then day first.
LENIENT_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%m-%d-%Y",
    "%d/%m/%Y",
    "%d-%m-%Y",
    "%Y%m%d",
)

_YEAR = "(?!0000)[0-9]{4}"
_TIME_OF_DAY = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(_matches_pattern(text, "[+-]?[0-9]++"), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    number = text.try_cast("double")
    is_decimal = _matches_pattern(
        text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    )
    return F.when(is_decimal & (F.abs(number) < float("inf")), number)


def parse_date(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a date using the first format in `layouts` that yields a valid date.

    Each format must contain %Y, %m and %d. Leading zeros are optional for months and days, unless
    the format has adjacent fields with no separator.
    """
    return F.coalesce(
        *[_parse_date_format(text, date_format) for date_format in layouts]
    )


def _parse_date_format(text: Column, date_format: str) -> Column:
    if sorted(re.findall("%.", date_format)) != ["%Y", "%d", "%m"]:
        raise ValueError(f"a date layout needs exactly %Y, %m and %d: {date_format!r}")
    digits = "[0-9]{2}" if re.search("%.%", date_format) else "[0-9]{1,2}"
    pattern = (
        re.escape(date_format)
        .replace("%Y", f"(?<year>{_YEAR})")
        .replace("%m", f"(?<month>{digits})")
        .replace("%d", f"(?<day>{digits})")
    )
    reordered = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    iso_text = text if date_format == "%Y-%m-%d" else reordered
    return F.when(_matches_pattern(text, pattern), iso_text.try_cast("date"))


def parse_date_leniently(
    text: Column, layouts: Sequence[str] = LENIENT_DATE_FORMATS
) -> Column:
    """Like `parse_date`, but try more formats and ignore a trailing time of day."""
    return parse_date(F.regexp_replace(text, rf" {_TIME_OF_DAY}\z", ""), layouts)


def parse_time(text: Column) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm:ss string as a timestamp without a time zone."""
    pattern = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_OF_DAY}"
    return F.when(_matches_pattern(text, pattern), text.try_cast("timestamp_ntz"))


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a value and raise an error on failure, even when ANSI mode is off."""
    message = F.concat(F.lit(f"cannot convert to {data_type}: "), value.cast("string"))
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(data_type), F.raise_error(message))
    )
