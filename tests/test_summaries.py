"""Test exact profiles and sketches against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.build import make_event, make_df, shop
from tests.compare import run_sql
from tillworks.operators.sketches import frequent_values
from tillworks.plans.traffic import audience
from tillworks.queries.sales import approx_order_value_quantiles
from tillworks.queries.statements import inline_dependencies
from tillworks.queries.web import approx_frequent_keys

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_frequent_values_within_error_bounds_on_sketch_overflow(spark):
    counts = Counter({"hot": 9_000, "": 1_500, "rare": 1_199})
    counts.update(f"v{i}" for i in range(30_000 - counts.total()))
    values = [*counts.elements(), *[None] * 20_000]
    random.Random(3).shuffle(values)
    df = make_df(spark, "key string, none string", [(value, None) for value in values])

    result = frequent_values(df.repartition(8), share=0.05, error=0.01).collect()
    assert {(row.column_name, row.value) for row in result} == {
        ("key", "hot"),
        ("key", ""),
    }
    assert all(abs(row.estimated_count - counts[row.value]) <= 300 for row in result)


def test_approx_frequent_keys_within_default_error_bounds(spark, data_dir):
    archive = str(data_dir / "sf0.1")
    result = approx_frequent_keys(spark, archive).collect()
    for column in ("customer_id", "session", "product_id"):
        sql = f"SELECT {column}, count({column}) FROM clean_web_events GROUP BY 1"
        counts = Counter(dict(run_sql(archive, inline_dependencies(sql)).fetchall()))
        total = counts.total()
        estimates = {
            row.value: row.estimated_count
            for row in result
            if row.column_name == column
        }
        assert {
            value for value in counts if counts[value] >= 0.005 * total
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                counts[value] >= 0.004 * total
                and abs(estimate - counts[value]) <= 0.001 * total
            )


def test_audience_counts_distinct_visitors_per_period(spark):
    rng = random.Random(5)
    days = ["2024-01-31", "2024-02-01", "2024-02-02"]
    visits = [
        (rng.choice(days), f"C{rng.randrange(3_000)}", f"s{n // 2}")
        for n in range(9_000)
    ]
    visits += [("2024-03-01", "", None)]
    events = [
        make_event(None, session, customer, at=f"{day}T10:00:00")
        for day, customer, session in visits
    ]
    cleaned_df = shop(spark, web_events=[*events, make_event(at="soon")]).cleaned(
        "web_events"
    )

    visits_by_period = defaultdict(list)
    for visit in visits:
        for period in [("day", visit[0]), ("month", visit[0][:7]), ("all", "all")]:
            visits_by_period[period].append(visit)
    estimates = {(row.grain, row.period): row for row in audience(cleaned_df).collect()}
    assert estimates.keys() == visits_by_period.keys()
    for period, period_visits in visits_by_period.items():
        _, customers, sessions = (
            set(column) - {None} for column in zip(*period_visits)
        )
        assert estimates[period].event_count == len(period_visits)
        assert estimates[period].customers == pytest.approx(len(customers), rel=0.05)
        assert estimates[period].sessions == pytest.approx(len(sessions), rel=0.05)
