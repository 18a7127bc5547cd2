"""Pairs, components and PageRank against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.build import make_event, make_df, make_product, shop
from tests.compare import assert_same_rows
from tests.shuffles import count_shuffled_rows
from tillworks.operators.graph import connected_components, page_rank
from tillworks.operators.pairs import frequent_pairs
from tillworks.plans.products import browse_rank


@pytest.mark.parametrize("at_least", [2, 3])
def test_repeated_pairs_equal_counting_all_pairs(spark, at_least):
    draw = random.Random(at_least)
    sizes = [40, 25, 25, *(draw.randint(1, 5) for _ in range(60))]
    baskets = [sorted(draw.sample(range(45), size)) for size in sizes]
    baskets.append(baskets[1])
    members = [
        (number, item) for number, basket in enumerate(baskets) for item in basket
    ]
    holding = Counter(item for _, item in members)
    shared = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [
        (a, b, count, holding[a], holding[b], len(baskets))
        for (a, b), count in shared.items()
        if count >= at_least
    ]
    rows = make_df(spark, "basket int, item int", members + members[:30])
    assert_same_rows(frequent_pairs(rows, at_least, tile_size=4), expected)


def test_a_huge_basket_is_counted_without_being_paired(spark):
    size = 100_000
    huge = spark.range(size).selectExpr("-1L AS basket", "id AS item")
    singles = spark.range(size).selectExpr("id AS basket", "id AS item")
    members = huge.union(singles).union(
        make_df(spark, "basket long, item long", [(5, 9)])
    )
    assert_same_rows(frequent_pairs(members), [(5, 9, 2, 2, 3, size + 1)])


def test_components_follow_long_chains_and_hubs(spark):
    nodes = random.Random(2).sample(range(1_000), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    ring = nodes[190:199]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise(ring + ring),
    ]
    edges.append((nodes[199], nodes[199]))
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def exact_page_rank(
    size: int, links: list[tuple[int, int, int]], damping: float
) -> np.ndarray:
    weights = np.zeros((size, size))
    for source, target, weight in links:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    moves = (
        damping * weights / weights.sum(axis=1, keepdims=True) + (1 - damping) / size
    )
    return np.linalg.matrix_power(moves, 1_024)[0]


@pytest.mark.parametrize(
    "links", [[], [(0, 1, 3), (0, 2, 1), (1, 0, 1), (3, 4, 2), (4, 3, 5)]]
)
def test_page_rank_with_dead_ends_cycles_and_loners(spark, links):
    nodes = spark.range(6).toDF("node")
    ranked = page_rank(
        nodes, make_df(spark, "source long, target long, weight long", links), 0.5
    )
    scores = [row.score for row in ranked.orderBy("node").collect()]
    assert scores == pytest.approx(exact_page_rank(6, links, 0.5), rel=1e-6)


def test_page_rank_does_not_shuffle_the_links_again_for_further_passes(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    size, draw = 300, random.Random(5)
    links = [(a, b, draw.randint(1, 9)) for a, b in combinations(range(size), 2)]
    nodes = spark.range(size).toDF("node")
    table = make_df(spark, "source long, target long, weight long", links)
    _, in_one_pass = count_shuffled_rows(
        spark, lambda: page_rank(nodes, table, 0.5, tolerance=1e9)
    )
    ranked, in_all = count_shuffled_rows(spark, lambda: page_rank(nodes, table, 0.5))
    assert 0 < in_all - in_one_pass < len(links)
    scores = [row.score for row in ranked.orderBy("node").collect()]
    assert scores == pytest.approx(exact_page_rank(size, links, 0.5), rel=1e-6)


def test_browse_rank_links_consecutive_products_by_time(spark):
    def view(number: int, second: int, session: str = "s1") -> dict:
        return make_event(
            session=session, product_id=f"P{number}", at=f"2024-03-04T10:00:0{second}"
        )

    views = [
        view(2, 5),
        view(0, 1),
        view(1, 2),
        view(1, 3),
        view(9, 4),
        view(0, 1, "s2"),
    ]
    views += [view(1, 1, "s2"), make_event(product_id="P3", at=None)]
    small = shop(
        spark,
        products=[make_product(f"P{n}") for n in (0, 1, 2, 3, 3)],
        web_events=views,
    )
    ranked = (
        browse_rank(small.web_events, small.products, 0.85)
        .orderBy("product_id")
        .collect()
    )
    assert [row.inbound_weight for row in ranked] == [0, 2, 1, 0]
    expected = exact_page_rank(4, [(0, 1, 2), (1, 2, 1)], 0.85)
    assert [row.score for row in ranked] == pytest.approx(expected, rel=1e-6)
