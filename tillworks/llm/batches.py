"""Run vectorised code over text in Arrow batches of a few megabytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.llm.arrays import sizes_to_bounds

# Limits task memory, since intermediate arrays are tens of times larger than the input text.
_SLICE_BYTES = 2 << 20
_BATCH_ROWS = 10_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]


def to_valid_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences in the text, treating null as an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def to_utf8_bytes(column: Column | str = "text") -> Column:
    """Cast the text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column, F.lit("")).cast("binary")


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _row_bytes(values.field(0))
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    return pc.binary_length(values).fill_null(0).to_numpy()


def slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about 2 MB. Structs are sized by their first field."""
    byte_offsets = sizes_to_bounds(_row_bytes(values))
    start = 0
    while start < len(values):
        stop = max(
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + _SLICE_BYTES, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds about 2 MB per batch."""
    for batch in batches:
        for row_slice in slices(batch[column]):
            yield batch[row_slice]


def to_batches(
    rows: Iterable[tuple | dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group a stream of rows into record batches of at most `_BATCH_ROWS` rows."""
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def _limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `_SLICE_BYTES`, unless the caller has configured a size.

    Both the executor and its Python worker hold a batch off-heap. Spark reads the setting at
    execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with small batches, releasing worker memory after each task."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def apply_kernel(
    kernel_factory: Callable[[], Kernel], column: Column, result_type: str
) -> Column:
    """Apply a kernel to a column as an Arrow UDF, calling `kernel_factory` once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for row_slice in slices(batch):
                yield kernel(batch[row_slice])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        _release_memory()

    _limit_batch_size(SparkSession.active())
    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark from
    # re-evaluating it for every filter on its result.
    return F.arrow_udf(run, result_type).asNondeterministic()(column)


def to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert one or more NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        sizes_to_bounds([len(row) for row in rows]), np.concatenate(rows)
    )
