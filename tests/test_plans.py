"""Tests for physical plan properties that only affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tillworks import Shop
from tillworks.operators.joins import drop_seen_keys, with_matched_key
from tillworks.operators.rows import filter_without_pushdown
from tillworks.queries import REPORT_DATE, quality, sales, web


@pytest.fixture
def archive(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Lower the thresholds so only exchange rates are broadcast and skew handling starts at 10 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "200",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_skew_join_is_applied_between_two_aggregations(
    spark, nothing_is_small, plan_of
):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(0, 90_000, 2).toDF("key")
    result_df = (
        with_matched_key(skewed_df, lookup_df, "key", "known")
        .groupBy("key", "known")
        .agg(F.max("payload"))
    )
    assert sum(row.known is not None for row in result_df.collect()) == 30_001
    assert "SortMergeJoin(skew=true)" in plan_of(result_df)


def test_orders_are_shuffled_once_per_large_table_join(
    spark, archive, nothing_is_small, plan_of
):
    plan = plan_of(Shop.from_archive(spark, archive).fact_sales)
    orders_branch = plan[: plan.index("FileScan")]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", orders_branch
    )
    assert shuffle_keys == ["product_id", "customer_id", "order_id"]
    assert "partial_min_by" in orders_branch
    assert set(re.findall(r"BroadcastHashJoin \[coalesce\((\w+)", plan)) == {"currency"}


def test_sales_are_aggregated_before_customer_join(
    spark, archive, nothing_is_small, plan_of
):
    plan = plan_of(sales.revenue_by_country(spark, archive))
    orders_branch = plan[: plan.index("FileScan")]
    assert (
        orders_branch[orders_branch.rindex("partial_sum") :].count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_feature_plan_has_no_python_udf_window_cross_join_or_single_partition(
    spark, archive, plan_of
):
    plan = plan_of(Shop.from_archive(spark, archive).feature_customers(REPORT_DATE))
    assert not re.search("Python|Window|Cartesian|NestedLoop|SinglePartition", plan)


def test_reports_scan_only_required_columns(spark, archive, plan_of):
    def get_scanned_columns(df) -> set[tuple[str, ...]]:
        scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(df))
        return {tuple(re.findall(r"(\w+)#", scan)) for scan in scans}

    revenue_scans = get_scanned_columns(sales.total_revenue(spark, archive))
    assert {
        ("customer_id",),
        ("product_id", "currency"),
        ("as_of", "rates"),
    } < revenue_scans
    assert len(revenue_scans) == 4
    assert get_scanned_columns(web.shared_sessions(spark, archive)) == {
        ("session_field", "customer_field")
    }


def test_null_filter_does_not_duplicate_cleaning_expressions(spark, archive, plan_of):
    (condition,) = re.findall(
        r"- Filter (.*)", plan_of(web.session_funnel(spark, archive))
    )
    assert "substring" not in condition


def test_top_n_ranking_applies_partial_window_group_limit(spark, archive, plan_of):
    plan = plan_of(sales.top_products_by_category(spark, archive))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        quality.clean_web_events,
        quality.lost_order_corrections,
        sales.revenue_drilldown,
        web.purchases_without_orders,
    ],
)
def test_generated_methods_stay_within_jit_size_limit(spark, archive, capsys, query):
    """The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is much slower."""
    result_df = query(spark, archive)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


def test_filter_without_pushdown_computes_derived_column_once(spark, plan_of):
    derived_df = spark.range(9).selectExpr(
        "nullif(id % 3, 0) AS rest", "md5(string(id)) AS digest"
    )
    filtered_df = filter_without_pushdown(
        derived_df, F.expr("rest < 2 AND digest != ''")
    )
    assert [row.rest for row in filtered_df.collect()] == [1, 1, 1]
    assert plan_of(filtered_df).count("md5(") == 1


def test_drop_seen_keys_filters_large_history_with_broadcast_semi_join(spark, plan_of):
    history_df = spark.range(5_000_000).selectExpr("nullif(id, 7) AS key")
    batch_df = make_df(spark, "key long", [(3,), (7,), (7,), (None,), (-1,)])
    unseen_df = drop_seen_keys(batch_df, history_df, ["key"])
    assert sorted(row.key for row in unseen_df.collect()) == [-1, 7, 7]
    assert re.search("BroadcastHashJoin .*LeftSemi", plan_of(unseen_df))
