"""Merge, filter and remove spans: byte ranges of a text, `start` inclusive and `stop` exclusive."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import to_utf8_bytes, apply_kernel
from tillworks.llm.identity import unique_column_name
from tillworks.operators.joins import lookup


def merge_ranges(ranges: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted `spans` array for each `key`.

    Spans shorter than `min_bytes` are dropped. Each key is a single text, so group size is bounded.
    """
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    with_span_id = ranges.withColumn("span", F.count_if(is_new_span).over(window))
    merged = with_span_id.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "spans"
    )
    return (
        merged.filter(F.expr("stop - start") >= min_bytes)
        .groupBy("key")
        .agg(sorted_spans)
    )


def attach_spans(
    docs: DataFrame, key: Column, spans: DataFrame, *span_cols: str
) -> DataFrame:
    """Left-join span arrays to the documents on `key` as `span_cols`, defaulting to empty."""
    key_col = unique_column_name(docs, "_".join([*span_cols, "key"]))
    keyed = docs.drop(*span_cols).withColumn(key_col, key)
    joined = lookup(keyed, spans.toDF(key_col, *span_cols), [key_col])
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in span_cols}
    ).drop(key_col)


def spanned_bytes(spans: str = "spans") -> Column:
    """Return the total number of bytes covered by the spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def _iter_uncovered_parts(rows: pa.StructArray) -> Iterator[list[bytes]]:
    for row in rows.to_pylist():
        starts = [0, *(span["stop"] for span in row["spans"])]
        stops = [*(span["start"] for span in row["spans"]), None]
        yield [row["data"][start:stop] for start, stop in zip(starts, stops)]


def _join_bytes(rows: pa.StructArray) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_uncovered_parts(rows)], pa.binary()
    )


def _join_text(rows: pa.StructArray) -> pa.Array:
    texts = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_uncovered_parts(rows)
    ]
    return pa.array(texts, pa.string())


def _filter_long_spans(
    min_words: int, min_bytes: int, rows: pa.StructArray
) -> pa.Array:
    def is_long(data: bytes, start: int, stop: int) -> bool:
        return stop - start >= min_bytes or len(data[start:stop].split()) >= min_words

    filtered_spans = [
        [span for span in row["spans"] if is_long(row["data"], **span)]
        for row in rows.to_pylist()
    ]
    return pa.array(filtered_spans, rows.field("spans").type)


def _text_spans_struct(text_col: str, spans: str) -> Column:
    return F.struct(to_utf8_bytes(text_col).alias("data"), F.col(spans).alias("spans"))


def long_spans(
    min_words: int, min_bytes: int, text_col: str = "text", spans: str = "spans"
) -> Column:
    """Return spans with at least `min_words` words or, e.g. for unspaced scripts, `min_bytes`."""
    kernel = partial(_filter_long_spans, min_words, min_bytes)
    return apply_kernel(
        lambda: kernel,
        _text_spans_struct(text_col, spans),
        "array<struct<start:int,stop:int>>",
    )


def remove_spans_from_bytes(text_col: str = "text", spans: str = "spans") -> Column:
    """Concatenate exactly the bytes that are not covered by any span."""
    return apply_kernel(
        lambda: _join_bytes, _text_spans_struct(text_col, spans), "binary"
    )


def remove_spans_from_text(text_col: str = "text", spans: str = "spans") -> Column:
    """Remove the spans and any partially covered characters from the text. Nulls are preserved."""
    cleaned_text = apply_kernel(
        lambda: _join_text, _text_spans_struct(text_col, spans), "string"
    )
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col(text_col))
