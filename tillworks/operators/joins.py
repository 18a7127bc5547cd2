"""Skew-tolerant equi-joins."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.rows import filter_without_pushdown, union_all

_KEY_RANGES = 32
_RUNNING_DIGITS = 4
_SALT_BUCKETS = 8

# Bloom filter size in 64-bit words. The false positive rate is about 3% at four million keys.
_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` onto `rows` with null-safe equality, tolerating skew in the join key.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain join breaks these conditions if one side is
    aggregated or the result is grouped by the same key. Null-safe equality shuffles on an
    expression that no adjacent operator shares, so both conditions always hold.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    condition = [
        F.equal_null(left_key, right_key) for left_key, right_key in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_matched_key(
    rows: DataFrame, table: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column `name` with the row's key if it exists in `table`, else null, without fan-out.

    See `lookup` for why the join is null-safe.
    """
    distinct_keys = table.selectExpr(f"{key} AS {name}").distinct()
    return rows.join(distinct_keys, F.expr(f"{key} <=> {name}"), "left")


def semi_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `table`, without fan-out. Null keys never match."""
    # Spark would push a native semi join below the key's cleaning step, cleaning every key twice.
    return filter_without_pushdown(
        with_matched_key(rows, table, key, "_match"), F.isnotnull("_match")
    ).drop("_match")


def unmatched_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in `rows` that are missing from `table`. Null keys never match."""
    return rows.select(key).distinct().join(table.select(key), key, "left_anti")


def bloom_prefilter(
    rows: DataFrame, key_tables: Mapping[str, DataFrame], always_keep: Column
) -> DataFrame:
    """Keep rows that match any of `key_tables` or satisfy `always_keep`, plus some false positives.

    The key values, which may include null, go into a fixed-size Bloom filter, so `rows` is not
    shuffled. Adding more values only raises the false positive rate.
    """

    def get_word_and_mask(key: str) -> tuple[Column, Column]:
        hashed = f"xxhash64('{key}', {key})"
        bits = (
            f"shiftleft(1L, int(shiftright({hashed}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return F.expr(f"pmod({hashed}, {_FILTER_WORDS})"), F.expr(" | ".join(bits))

    masks = union_all(
        key_tables[key].select(*get_word_and_mask(key)).toDF("_word", "b")
        for key in key_tables
    )
    bloom_filter = F.broadcast(masks.groupBy("_word").agg(F.bit_or("b").alias("_bits")))
    flagged = rows.withColumn("_listed", always_keep)
    for word, mask in map(get_word_and_mask, key_tables):
        flagged = flagged.withColumn("_word", word).join(bloom_filter, "_word", "left")
        is_candidate = F.col("_listed") | (F.col("_bits").bitwiseAND(mask) == mask)
        flagged = flagged.withColumn("_listed", is_candidate).drop("_word", "_bits")
    return filter_without_pushdown(flagged, F.col("_listed")).drop("_listed")


def salted_semi_join(
    rows: DataFrame, table: DataFrame, key: str, spread: str
) -> DataFrame:
    """Like `semi_join`, but salted for stateful streams, where Spark does not handle skew.

    The keys of `table` are replicated for every salt, and each row's salt is a hash of `spread`.
    """
    salts = F.explode(F.lit(list(range(_SALT_BUCKETS)))).alias("_salt")
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread), F.lit(_SALT_BUCKETS)))
    return salted.join(table.select(key, salts), [key, "_salt"], "left_semi").drop(
        "_salt"
    )


def near(batch: DataFrame, key: str) -> Column:
    """Build a range predicate covering every key in `batch`, for Parquet data skipping.

    Keys that differ only in their trailing digits form a range. Adjacent ranges are merged down to
    a fixed number, so a few outliers do not widen a single range to cover the entire history.
    """
    key_str = F.col(key).cast("string")
    prefix = F.left(key_str, F.greatest(F.length(key_str) - _RUNNING_DIGITS, F.lit(1)))
    ranges = batch.groupBy(prefix).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    merged = ranges.repartitionByRange(_KEY_RANGES, "low").groupBy(
        F.spark_partition_id()
    )
    bounds = merged.agg(F.min("low"), F.max("high")).collect()
    predicates = (
        F.col(key).between(low, high) for _, low, high in bounds if low is not None
    )
    return reduce(operator.or_, predicates, F.isnull(key))


def drop_seen_keys(
    batch: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join `batch` against a much larger `history`, using null-safe equality.

    Only the part of `history` within the batch's key ranges is read and joined.
    """
    pruned_history = history.filter(near(batch, key[0])).select(*key)
    seen_keys = lookup(pruned_history, batch, key, "left_semi").distinct()
    flagged = lookup(batch, seen_keys.withColumn("_seen", F.lit(True)), key)
    return flagged.filter(F.isnull("_seen")).drop("_seen")
