"""Tests for table storage, scratch space and the embedded database."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.build import make_df
from tests.compare import assert_same_rows
from tests.stops import stop_before_committing
from tillworks.storage import database as jdbc
from tillworks.storage import scratch
from tillworks.storage.database import Database
from tillworks.storage.tables import KeyedTable

# Synthetic values covering edge cases in quoting, encodings and number formats.
EDGE_CASE_SCHEMA = "id string, count long, amount double, day date, flag boolean"
EDGE_CASE_ROWS = [
    ("", 2**63 - 1, 0.1 + 0.2, date(2024, 3, 10), True),
    (None, None, None, None, None),
    (' a,"b"\\\n\tc\r\nd\r7', -1, 1e300, date(9999, 12, 31), False),
    ("é日😀" * 20_000, 0, 1e-300, date(1, 1, 1), False),
    ("O1", 1, 1.0, date(2024, 1, 1), True),
    ("O1", 1, 1.0, date(2024, 1, 1), True),
]


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def count_scanned_rows(spark, action) -> int:
    """Run an action and return the number of input rows read by its tasks."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    # Long-running sessions evict skipped stages immediately. They ran no tasks, so ignore them.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_interrupted_replace_preserves_previous_version(spark, warehouse):
    table = warehouse.table("t").replace(make_key_value_df(spark, ("a", 1)))
    with stop_before_committing("t", 1):
        table.replace(make_key_value_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1)])
    assert_same_rows(
        table.replace(make_key_value_df(spark, ("c", 3))).read(), [("c", 3)]
    )


def test_versioned_append_is_idempotent(spark, warehouse):
    table = warehouse.table("t")
    for version, value in [(0, 1), (10, 2), (10, 3)]:
        table.append(make_key_value_df(spark, ("a", value)), version)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    assert_same_rows(table.read(before=10), [("a", 1)])
    assert_same_rows(table.written_in(10), [("a", 2)])


def test_reading_missing_table_raises(warehouse):
    assert warehouse.names() == []
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.read("absent")


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    expected = {}
    for changes in [{"a": 1, None: 1}, {"a": 2, "b": 2}, {"a": None}, {None: 4}, {}]:
        expected |= changes
        assert_same_rows(
            table.upsert(make_key_value_df(spark, *changes.items())).read(),
            expected.items(),
        )
    assert len(table.current_folders()) == 2
    assert_same_rows(
        table.rows_for(make_key_value_df(spark, ("a", 0), ("z", 0)).select("key")),
        [("a", None)],
    )


def test_tombstone_deletes_key_until_reinserted(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], "gone", compact_after=3),
        {},
    )
    for changes in [
        {"a": False, "b": True},
        {"a": True, "c": False},
        {"b": False},
        {"c": True},
    ]:
        expected = {
            key: deleted for key, deleted in (expected | changes).items() if not deleted
        }
        table.upsert(make_df(spark, "key string, gone boolean", changes.items()))
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(
            table.rows_for(make_df(spark, "key string", "abc")), expected.items()
        )
    assert table.written_in(3).count() == 1


def test_superseded_folders_exclude_those_needed_by_readers(spark, warehouse):
    table = warehouse.table("nested/t")
    df = make_key_value_df(spark, ("a", 1))
    replaced_dirs = table.replace(df).append(df).current_folders()
    with stop_before_committing("t", 2):
        table.replace(df)
    assert warehouse.superseded_folders() == []
    (uncommitted_dir,) = table.replace(df).superseded_folders()
    assert (
        "version=2" in uncommitted_dir
        and uncommitted_dir not in table.current_folders()
    )
    table.append(df)
    assert warehouse.superseded_folders() == [*replaced_dirs, uncommitted_dir]


def test_accepted_and_rejected_rows_are_stored_separately(spark, warehouse):
    validated_df = make_df(
        spark, "id int, reject_reason string", [(1, None), (2, "bad")]
    )
    table = warehouse.verdict_table("t").append(validated_df.limit(0))
    assert table.quarantine().count() == 0
    table.append(validated_df)
    assert_same_rows(table.accepted(), [(1,)])
    assert_same_rows(table.quarantine(), [(2, "bad")])
    assert_same_rows(table.read(), validated_df)


def test_csv_export_round_trips_and_replaces_previous_export(spark, warehouse):
    rows = [*EDGE_CASE_ROWS, ("\uffff", 0, 0.0, None, None)]
    df = make_df(spark, EDGE_CASE_SCHEMA, rows)
    export = warehouse.export("t").replace(df).replace(df)
    assert_same_rows(export.read(df.schema), rows)

    records = []
    for path in Path(warehouse.path, "export/t").rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file)
        assert header == df.columns
        records += body
    assert sorted(record[0] for record in records) == sorted(
        row[0] or "" for row in rows
    )
    assert len(warehouse.superseded_folders()) == 1


def test_failed_publish_preserves_previous_output(spark, warehouse):
    publication = warehouse.publication("t").replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publication.replace(spark.range(9).selectExpr("1 / (id - 8) AS other"))
    assert pq.read_table(f"{warehouse.path}/published/t").to_pydict() == {"id": [0, 1]}
    publication.replace(spark.range(1).toDF("other"))
    assert pq.read_table(f"{warehouse.path}/published/t").to_pydict() == {"other": [0]}


def test_attempt_id_is_not_parsed_as_scientific_notation(spark, warehouse, monkeypatch):
    fake_uuid = SimpleNamespace(uuid4=lambda: SimpleNamespace(hex="123e45678901"))
    monkeypatch.setattr("tillworks.storage.tables.uuid", fake_uuid)
    table = warehouse.table("t").replace(make_key_value_df(spark, ("a", 1)))
    assert table.current_folders()[0].endswith("attempt=w123e45678901")
    assert_same_rows(table.read(), [("a", 1)])


def test_small_upserts_do_not_rewrite_large_base_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "gone", compact_after=3)
    table.upsert(spark.range(100_000).selectExpr("id AS key", "false AS gone"))
    (base_dir,) = table.current_folders()
    for key in range(5):
        table.upsert(make_df(spark, "key long, gone boolean", [(key, True)]))
    assert table.current_folders()[0] == base_dir and len(table.current_folders()) <= 3
    assert_same_rows(table.read().selectExpr("min(key)", "count(*)"), [(5, 99_995)])


def test_key_lookup_avoids_full_table_scan(spark, warehouse):
    history_df = spark.range(1_000_000).selectExpr(
        "printf('O%09d', id) AS key", "1 AS value"
    )
    table = warehouse.keyed_table("t", ["key"]).upsert(history_df)
    matched_df = table.rows_for(
        make_df(spark, "key string", [("O000999001",), ("",), (None,), ("junk",)])
    )
    assert_same_rows(matched_df, [("O000999001", 1)])
    assert 0 < count_scanned_rows(spark, matched_df.count) < 100_000


def test_materialised_files_are_deleted_on_context_exit(spark):
    with scratch.briefly_materialised(spark, spark.range(3), "test") as df:
        assert df.count() == 3
        paths = [Path(urlparse(file).path) for file in df.inputFiles()]
    assert paths and not any(path.exists() for path in paths)


def test_iterate_retains_only_final_iteration_files(spark):
    files = []

    def has_converged(_, current_df) -> bool:
        files.append(Path(urlparse(current_df.inputFiles()[0]).path))
        return current_df.first().id == 2

    scratch.iterate(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), has_converged, "test"
    )
    assert [path.exists() for path in files] == [False, False, True]


def test_scratch_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(cluster_session, "test")


def test_database_round_trips_values_and_overwrites_on_reload(spark):
    database = Database.from_settings(spark)
    database.store_all({"awkward": make_key_value_df(spark, ("a", 1))})
    stored = database.store_all(
        {"awkward": make_df(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)}
    )
    assert_same_rows(stored["awkward"], EDGE_CASE_ROWS)


def test_table_is_reloaded_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if retry_modes:
            original_jdbc(writer, url, table, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    stored = Database.from_settings(spark).store_all(
        {"retried": make_key_value_df(spark, ("a", 1))}
    )
    assert not retry_modes
    assert_same_rows(stored["retried"], [("a", 1)])


def test_jdbc_read_uses_configured_number_of_range_partitions(spark, configure):
    configure({"spark.tillworks.jdbc.slices": "5"})
    ids = [f"O{i:03}" for i in range(500)] + [None, "", "it's", "O250 ", "é" * 200]
    df = make_key_value_df(spark, *((key, 1) for key in ids))
    database = Database.from_settings(spark)
    stored_df = database.store_all({"sliced": df})["sliced"]
    assert_same_rows(stored_df, df)
    partition_sizes = [
        row["count"]
        for row in stored_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < 130
    assert not any(
        "LIKE" in predicate for predicate in database.key_ranges("sliced", df)
    )


@pytest.mark.parametrize(("statements_done", "value"), [(1, 1), (2, 2)])
def test_interrupted_swap_leaves_table_readable(
    spark, monkeypatch, statements_done, value
):
    database = Database.from_settings(spark)
    original_execute = jdbc._execute
    executed = []
    old_df = make_key_value_df(spark, ("a", 1))
    new_df = make_key_value_df(spark, ("a", 2))
    database.store_all({"swapped": old_df})

    def commit_each_then_fail(connection, statement):
        original_execute(connection, statement)
        connection.commit()
        executed.append(statement)
        if len(executed) == statements_done:
            raise OSError("stopped for the test")

    monkeypatch.setattr(jdbc, "_execute", commit_each_then_fail)
    with pytest.raises(OSError, match="stopped"):
        database.store_all({"swapped": new_df})
    assert_same_rows(database.read("swapped", old_df), [("a", value)])
    assert_same_rows(database.store_all({"swapped": new_df})["swapped"], [("a", 2)])


def test_connection_settings_are_read_from_spark_conf(spark, configure):
    url = "jdbc:derby:memory:elsewhere;create=true"
    configure(
        {"spark.tillworks.jdbc.url": url, "spark.tillworks.jdbc.connections": "2"}
    )
    database = Database.from_settings(spark)
    assert (database.url, database.connections) == (url, 2)
