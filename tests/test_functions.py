"""Test column expressions against plain Python equivalents. Malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.build import make_df
from tillworks.functions import labels, money, parsing, text
from tillworks.settings import COUNTRIES, DATE_LAYOUTS


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize(
    ("function", "method"),
    [
        (text.strip, str.strip),
        (text.title_case, str.title),
        (text.capitalize, str.capitalize),
    ],
)
@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aZ3'-~ßÉñǆŉİзЖ日😀\u200b", max_size=9), min_size=150
    )
)
def test_text_functions_match_python_str_methods(spark, function, method, texts):
    assert evaluate(spark, function, [*texts, None]) == [*map(method, texts), None]


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    cases = {
        "o'vex mc-TAV 3rd": "O'Vex Mc-Tav 3Rd",
        "a  b": "A  B",
        "ΟΔΟΣ α": "Οδος Α",
        "": "",
    }
    assert_cases(spark, text.title_case, cases)


def test_only_exact_missing_value_markers_become_null(spark):
    unchanged = {value: value for value in (" NA ", "na", " ", "Null", "0")}
    assert_cases(
        spark, text.null_if_missing, dict.fromkeys(text.MISSING_MARKERS) | unchanged
    )


def test_field_value_splits_on_equals_and_returns_second_element(spark):
    cases = {
        "a=b": "b",
        " a= b=c": " b",
        "a=b \xa0": "b",
        "a=b =c": "b ",
        "a=": "",
        "==": "",
    }
    cases |= {"a=null": "null", "b": None, "": None, None: None}
    assert_cases(spark, lambda field: text.field_value(text.strip(field)), cases)


def test_unmapped_values_become_null(spark):
    cases = {"u.s.a": "USA", "u.s.a.": None, "in": "India", None: None}
    assert_cases(spark, lambda value: text.map_values(value, COUNTRIES), cases)
    assert_cases(spark, lambda value: text.map_values(value, {}), {"uk": None})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_requires_full_match(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    integers = {"+2": 2, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    unparseable = ["2.0", "2.5", "1e2", "two", "", " 1", "1\n", "٣", str(2**63), None]
    assert_cases(spark, parsing.parse_integer, integers | dict.fromkeys(unparseable))

    numbers = {"5.": 5.0, ".5": 0.5, "-1E+2": -100.0, "1e-999": 0.0}
    unparseable = [
        "NaN",
        "Infinity",
        "1e999",
        "18d",
        "0x1p4",
        "$4",
        "1,250.00",
        ".",
        "e5",
        "",
        None,
    ]
    assert_cases(spark, parsing.parse_number, numbers | dict.fromkeys(unparseable))


def test_separator_determines_date_format(spark):
    valid = dict.fromkeys(
        ["2024-03-04", "2024-3-4", "04/03/2024", "3-04-2024"], date(2024, 3, 4)
    )
    out_of_range = ["31/02/2024", "13-01-2024", "2023-02-29", "0000-01-01", "1/1/0000"]
    malformed = [
        "2024/03/04",
        "24-03-04",
        "2024-003-04",
        "2024-03-04 10:00:00",
        "2024-03",
        "",
    ]
    boundaries = {"0001-01-01": date.min, "31/12/9999": date.max}
    cases = valid | boundaries | dict.fromkeys([*out_of_range, *malformed, None])
    assert_cases(spark, lambda value: parsing.parse_date(value, DATE_LAYOUTS), cases)


def test_lenient_date_parsing_prefers_month_first(spark):
    cases = {
        "04/03/2024": date(2024, 4, 3),
        "13/03/2024": date(2024, 3, 13),
        "13-3-2024 99:99:99": date(2024, 3, 13),
        "20240304": date(2024, 3, 4),
        "2024034": None,
        "2024/3/4 10:00": None,
    }
    assert_cases(spark, parsing.parse_date_leniently, cases)


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="date layout"):
        parsing.parse_date(F.lit(""), ["%Y-%m"])


def test_invalid_timestamps_parse_to_null(spark):
    out_of_range = ["2024-03-04T24:00:00", "2024-03-04T23:59:60", "2024-02-30T00:00:00"]
    malformed = ["0000-01-01T00:00:00", "2024-03-04T20", "2024-03-04 10:00:00", None]
    valid = {"2024-03-04T23:59:59": datetime(2024, 3, 4, 23, 59, 59)}
    assert_cases(
        spark, parsing.parse_time, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_hour_label_is_preserved_in_session_timezone_dst_gap(spark):
    cases = {"2024-03-10T02:30:00": "2024-03-10T02"}
    assert_cases(
        spark, lambda value: labels.format_hour(parsing.parse_time(value)), cases
    )


def test_strict_cast_raises_even_without_ansi_mode(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    assert_cases(
        spark, lambda value: parsing.strict_cast(value, "int"), {"7": 7, None: None}
    )
    with pytest.raises(SparkRuntimeException, match="cannot convert to int: seven"):
        evaluate(spark, lambda value: parsing.strict_cast(value, "int"), ["seven"])


def test_currency_conversion_rounds_like_numpy(spark):
    amounts = np.arange(20_000) / 100
    converted = evaluate(
        spark, lambda v: money.convert_to_usd(v, F.lit(1.27)), amounts, "double"
    )
    assert converted == np.round(amounts * 1.27, 2).tolist()


def test_price_tier_boundaries(spark):
    cases = {
        -1.0: "Low",
        9.99: "Low",
        10.0: "Medium",
        99.99: "Medium",
        100.0: "High",
        None: "High",
    }
    assert_cases(spark, lambda price: money.price_tier(price, 10, 100), cases, "double")


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_money_rounds_half_up_regardless_of_partitioning(spark, partitions):
    mills = random.Random(1).choices(range(10**8), k=2_000)
    mills.append(1005 - sum(mills) % 10)
    expected = (Decimal(sum(mills)) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP)
    df = make_df(spark, "value double", [(mill / 1000,) for mill in mills]).repartition(
        partitions
    )
    assert df.agg(money.sum_money(F.col("value"))).first()[0] == float(expected)


def test_sum_money_handles_very_large_amounts_without_overflow(spark):
    df = make_df(
        spark, "k int, value double", [(1, 1e300), (1, 5.0), (2, 1e20), (3, None)]
    )
    totals = dict(df.groupBy("k").agg(money.sum_money(F.col("value"))).collect())
    assert totals == {1: 1e300, 2: 1e20, 3: None}


def test_percentages_round_half_away_from_zero(spark):
    cases = {800: 0.13, 3: 33.33, 1: 100.0, 0: None}
    assert_cases(
        spark,
        lambda denominator: money.percentage(F.lit(1), denominator),
        cases,
        "long",
    )


def test_dollar_and_percent_label_formatting(spark):
    assert_cases(
        spark,
        labels.dollar_label,
        {1234.5: "$1,234.50", 0.0: "$0.00", None: None},
        "double",
    )
    assert_cases(
        spark,
        labels.percent_label,
        {12.5: "12.5%", 50.0: "50.0%", 0.01: "0.01%"},
        "double",
    )
