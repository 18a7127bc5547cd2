"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import configured
from tillworks.storage import folders

Store = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not needed once a table is written. By default they would stay on the executors
# until the application's garbage collection triggers a cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process and therefore share its disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    path = f"{_shared_root(spark).rstrip('/')}/tillworks-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = folders.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def brief_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty scratch directory that is deleted when the `with` block exits."""
    path = scratch_folder(spark, purpose)
    try:
        yield path
    finally:
        _delete_scratch_folder(spark, path)


def _delete_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = folders.resolve_path(spark, scratch_path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives the optimiser accurate size
    statistics, so a downstream join broadcasts the table only if it really is small.
    """
    spark = rows.sparkSession
    return _write_and_reopen(spark, rows, scratch_folder(spark, purpose))


@contextmanager
def briefly_materialised(
    spark: SparkSession, rows: DataFrame, purpose: str
) -> Iterator[DataFrame]:
    """Materialise `rows` for one `with` block, so long-running jobs do not leak scratch files."""
    with brief_folder(spark, purpose) as path:
        yield _write_and_reopen(spark, rows, path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises tables, all deleted when the `with` block exits."""
    with brief_folder(spark, purpose) as path:
        yield lambda rows: _write_and_reopen(spark, rows, f"{path}/{uuid.uuid4().hex}")


def iterate(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame | None, DataFrame], bool],
    purpose: str,
) -> DataFrame:
    """Apply `step` until `has_converged(previous_df, current_df)` is true.

    Only the last two iterations are kept on disk. `previous_df` is None for the initial check.
    """
    spark = initial_df.sparkSession
    path = scratch_folder(spark, purpose)
    current_df = _write_and_reopen(spark, initial_df, path)
    converged = has_converged(None, current_df)
    while not converged:
        previous_df = current_df
        previous_path = path
        path = scratch_folder(spark, purpose)
        current_df = _write_and_reopen(spark, step(previous_df), path)
        converged = has_converged(previous_df, current_df)
        _delete_scratch_folder(spark, previous_path)
    return current_df


def _write_and_reopen(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{path}/rows")
