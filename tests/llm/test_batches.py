"""Tests for Arrow batch size limits and memory release in Python workers."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tillworks.llm.batches import apply_kernel, map_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_rss_megabytes() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_map_batches_limits_batches_to_two_megabytes(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    row_counts = [
        row.rows
        for row in map_batches(texts_df, count_batch_rows, "rows long").collect()
    ]
    assert sum(row_counts) == 200 and max(row_counts) <= 22


@pytest.mark.parametrize("chosen", [None, "12345678"])
def test_apply_kernel_sets_batch_limit_unless_already_configured(
    spark, configure, chosen
):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    configure({MAX_BATCH_BYTES_KEY: chosen} if chosen else {})
    apply_kernel(lambda: pa.array, spark.range(1).id, "long")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == (chosen or str(2 << 20))


def test_finished_task_releases_memory(spark):
    def allocate_blocks(_):
        blocks = [bytearray(b"x" * 50_000) for _ in range(4_000)]
        yield get_rss_megabytes(), blocks[::100]

    stub_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda func, _: list(func([]))
    )
    [(peak_rss_mb, retained_blocks)] = map_batches(stub_df, allocate_blocks, "")
    assert len(retained_blocks) == 40 and get_rss_megabytes() < peak_rss_mb - 150
