"""Compare block-wise ordering with Python's sort, using a skewed key that spans many blocks."""

from __future__ import annotations

import random
from itertools import accumulate, batched, groupby

import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_same_rows
from tillworks.operators import ordering

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "seq long, key string, value string"


def _make_rows() -> list[tuple]:
    rng = random.Random(7)
    seq_values = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 398)]
    keys = ["hot"] * 6 + ["", "a", "é", "😀", None]
    return [
        (seq, rng.choice(keys), rng.choice(["x", "y", "z", None])) for seq in seq_values
    ]


ROWS = _make_rows()


def group_rows_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (repr(row[1]), row[0]))
    return {
        key: list(group) for key, group in groupby(sorted_rows, key=lambda row: row[1])
    }


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, ROWS)


def test_skewed_key_is_split_across_blocks(rows):
    hot_key_df = ordering.sort_into_blocks(rows, ["key", "seq"]).filter("key = 'hot'")
    assert hot_key_df.select("_block").distinct().count() >= 4


def test_row_index_follows_descending_order_with_nulls_last(rows):
    indexed_df = ordering.with_row_index(
        rows, [F.desc_nulls_last("key"), "seq"], "place"
    )
    expected = sorted(
        sorted(ROWS), key=lambda row: (row[1] is not None, row[1]), reverse=True
    )
    assert_same_rows(indexed_df, [(*row, i) for i, row in enumerate(expected)])


def test_asc_desc_indices_break_ties_ascending_with_nulls_last(rows):
    ascending = sorted(sorted(ROWS), key=lambda row: (row[1] is None, row[1]))
    descending = sorted(
        sorted(ROWS), key=lambda row: (row[1] is not None, row[1]), reverse=True
    )
    indexed_df = ordering.with_asc_desc_indices(
        rows, "key", "seq", ("rising", "falling")
    )
    assert_same_rows(
        indexed_df,
        [(*row, ascending.index(row), descending.index(row)) for row in ROWS],
    )


def test_row_index_restarts_in_each_group(rows):
    indexed_df = ordering.with_row_index(rows, ["seq"], "place", within=["key"])
    groups = group_rows_by_key(ROWS).values()
    assert_same_rows(
        indexed_df, [(*row, i) for group in groups for i, row in enumerate(group)]
    )


def test_row_index_handles_empty_input(rows):
    assert ordering.with_row_index(rows.limit(0), ["seq"], "place").count() == 0


def test_exclusive_prefix_sum(rows):
    weighted_df = rows.select("seq", F.pmod("seq", F.lit(5)).alias("weight"))
    expected = sorted((seq, seq % 5) for seq, _, _ in ROWS)
    prefix_sums = accumulate((weight for _, weight in expected), initial=0)
    result_df = ordering.with_exclusive_prefix_sum(
        weighted_df, ["seq"], "weight", "before"
    )
    assert_same_rows(
        result_df, [(*row, total) for row, total in zip(expected, prefix_sums)]
    )


@pytest.mark.parametrize("beyond_the_end", [400, 10**12])
def test_rows_at_selects_by_index_and_ignores_out_of_range(rows, beyond_the_end):
    result_df = ordering.rows_at(rows, ["seq"], [0, 399, beyond_the_end], "place")
    assert_same_rows(result_df, [(*min(ROWS), 0), (*max(ROWS), 399)])


def test_single_row_appears_in_both_head_and_tail(spark):
    result_df = ordering.head_and_tail(
        make_df(spark, "seq long", [(1,)]), ["seq"], 5, ("head", "tail")
    )
    assert_same_rows(result_df, [(1, "head"), (1, "tail")])


def test_lead_crosses_block_boundaries_but_not_groups(rows):
    expected = []
    for key, group in group_rows_by_key(
        [row for row in ROWS if None not in row]
    ).items():
        values = [value for _, _, value in group]
        expected += [(key, *pair) for pair in zip(values, [*values[1:], None])]
    assert_same_rows(
        ordering.with_lead(rows, ["key"], ["seq"], "value", "next"), expected
    )


def test_collect_in_order_preserves_order_and_nulls(rows):
    expected = [
        (key, [row[2] for row in group])
        for key, group in group_rows_by_key(ROWS).items()
    ]
    assert_same_rows(
        ordering.collect_in_order(rows, "key", "seq", "value", "values"), expected
    )


def test_pages_are_full_except_the_last(rows):
    expected = [
        (key, page_number, [row[2] for row in page])
        for key, group in group_rows_by_key(ROWS).items()
        for page_number, page in enumerate(batched(group, 16))
    ]
    assert_same_rows(
        ordering.paginate(rows, "key", "seq", "value", "values", 16), expected
    )
