"""Row numbers, lead values and ordered lists without moving a whole table or group to one task.

Rows are range-partitioned on the full sort key, which includes a unique tie-breaker. This splits
even a skewed group into *blocks* of similar size. Each block is processed independently, and
results are combined across block boundaries using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.storage.scratch import materialise

Order = Sequence[Column | str]

# Maximum number of leading rows to fetch with a top-k scan instead of a full sort.
_TOP_K_ROWS = 10_000

# Hash partitioning only distributes blocks evenly if there are several per partition.
_BLOCKS_PER_PARTITION = 4

# A row id has the partition id in its upper bits and the row's offset in its lower 33 bits.
_IS_BLOCK_START = "_id = shiftleft(bigint(_block), 33)"


def sort_into_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the ascending partition id as `_block`.

    Spark resamples range boundaries on each execution, so use the result once or materialise it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_block", F.spark_partition_id())


def range_partition_like(df: DataFrame, key: str, reference: DataFrame) -> DataFrame:
    """Like `sort_into_blocks` on a unique numeric key, with boundaries taken from `reference`.

    Spark evaluates its input twice to sample boundaries. This avoids that when `df` is expensive.
    """
    num_blocks = _BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_blocks}D' for i in range(1, num_blocks))})"
    )
    bounds = reference.agg(
        F.percentile_approx(key, quantiles, 10 * num_blocks)
    ).first()[0] or [0]
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(num_blocks.bit_length()))
    )
    bound_reached = f"get(array({', '.join(map(str, bounds))}), n + step - 1) <= {key}"
    block_id = F.expr(
        f"aggregate(array({search_steps}), 0, (n, step) -> if({bound_reached}, n + step, n))"
    )
    return (
        df.withColumn("_block", block_id)
        .repartition("_block")
        .sortWithinPartitions(key)
    )


def materialise_blocks(blocks: DataFrame) -> DataFrame:
    """Materialise the rows with an `_id` that is consecutive within each `_block`."""
    return materialise(
        blocks.withColumn("_id", F.monotonically_increasing_id()), "blocks"
    )


def _exclusive_prefix_sum(value_col: Column | str, window: Window) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding), F.lit(0))


def number_rows_by_block(blocks: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index, ordered by `_block` and then by read order within the block."""
    materialised = materialise_blocks(blocks)
    stats = materialised.groupBy("_block").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first")
    )
    offset = _exclusive_prefix_sum("rows", Window.orderBy("_block")) - F.col("first")
    joined = _join_block_stats(
        materialised, stats.select("_block", offset.alias("_shift"))
    )
    return joined.withColumn(output_col, F.expr("_id + _shift")).drop(
        "_block", "_id", "_shift"
    )


def _join_block_stats(blocks: DataFrame, stats: DataFrame) -> DataFrame:
    """Broadcast-join one row per block, which is no larger than the task list Spark already holds.

    Spark eliminates a left join whose columns are unused, so unused row numbers cost nothing.
    """
    return blocks.join(F.broadcast(stats), "_block", "left")


def with_row_index(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index, globally or per `within` group. The order must have no ties."""
    indexed = number_rows_by_block(
        sort_into_blocks(df, [*within, *order_by]), output_col
    )
    if not within:
        return indexed
    group_offsets = indexed.groupBy(*within).agg(F.min(output_col).alias("_start"))
    indexed = lookup(indexed, group_offsets, within, "inner")
    return indexed.withColumn(output_col, F.col(output_col) - F.col("_start")).drop(
        "_start"
    )


def with_asc_desc_indices(
    df: DataFrame, key: str, tie_breaker: str, output_cols: tuple[str, str]
) -> DataFrame:
    """Add row indices for both ascending and descending `key`, using a single sort.

    In both directions nulls come last and ties sort ascending, so equal keys share one offset.
    """
    asc_col, desc_col = output_cols
    indexed = with_row_index(df, [F.asc_nulls_last(key), tie_breaker], asc_col)
    bounds_sum = (F.min(asc_col) + F.max(asc_col)).alias("_ends")
    tie_groups = indexed.filter(F.isnotnull(key)).groupBy(key).agg(bounds_sum)
    offset = indexed.agg(F.count(key) - 1).scalar() - F.col("_ends")
    desc_index = F.coalesce(F.col(asc_col) + offset, asc_col)
    return (
        lookup(indexed, tie_groups, [key])
        .withColumn(desc_col, desc_index)
        .drop("_ends")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows. The order must have no ties."""
    materialised = materialise_blocks(sort_into_blocks(df, order_by))
    totals = materialised.groupBy("_block").agg(F.sum(value_col).alias("total"))
    offset = _exclusive_prefix_sum("total", Window.orderBy("_block"))
    joined = _join_block_stats(
        materialised, totals.select("_block", offset.alias("_shift"))
    )
    local_sum = _exclusive_prefix_sum(
        value_col, Window.partitionBy("_block").orderBy("_id")
    )
    return joined.withColumn(output_col, local_sum + F.col("_shift")).drop(
        "_block", "_id", "_shift"
    )


def with_running_min(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running minimum of `value_col`. The order must have no ties."""
    materialised = materialise_blocks(sort_into_blocks(df, order_by))
    preceding = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_mins = materialised.groupBy("_block").agg(F.min(value_col).alias("low"))
    joined = _join_block_stats(
        materialised, block_mins.withColumn("_low", F.min("low").over(preceding))
    )
    local_min = F.min(value_col).over(Window.partitionBy("_block").orderBy("_id"))
    return joined.select(*df.columns, F.least(local_min, "_low").alias(output_col))


def rows_at(
    df: DataFrame, order_by: Order, positions: Sequence[int], output_col: str
) -> DataFrame:
    """Return the rows at the given zero-based positions, ignoring any that are out of range."""
    limit = max(positions, default=-1) + 1
    if limit <= _TOP_K_ROWS:
        top_rows = df.orderBy(*order_by).limit(max(limit, 0))
        row_index = F.row_number().over(Window.orderBy(*order_by)) - 1
        indexed = top_rows.withColumn(output_col, row_index.cast("long"))
    else:
        indexed = with_row_index(df, order_by, output_col)
    return indexed.filter(F.col(output_col).isin(*positions))


def head_and_tail(
    df: DataFrame, order_by: Sequence[str], n: int, labels: tuple[str, str]
) -> DataFrame:
    """Return the first and last `n` rows, labelled in `side`. A row may appear in both."""
    head = (
        df.orderBy(*map(F.asc, order_by)).limit(n).withColumn("side", F.lit(labels[0]))
    )
    tail = (
        df.orderBy(*map(F.desc, order_by)).limit(n).withColumn("side", F.lit(labels[1]))
    )
    return head.unionByName(tail)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1.

    Spark applies a partial window group limit before the shuffle, so even a skewed group sends
    only `n` rows per task to its reducer.
    """
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return ranked.filter(F.col(output_col) <= n)


def with_lead(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `value_col` from the next row in the group, if any, and drop the `order_by` columns.

    Rows with a null group, order or value column cannot be sequenced and are dropped.
    """
    # Filtering before the sort would make Spark recompute derived columns.
    blocks = sort_into_blocks(df, [*group_by, *order_by]).dropna(
        subset=[*group_by, *order_by, value_col]
    )
    materialised = materialise_blocks(blocks.drop(*order_by))
    heads = materialised.filter(_IS_BLOCK_START).select(
        "_block", F.struct(*group_by, value_col).alias("head")
    )
    next_head = F.lead("head").over(Window.orderBy("_block"))
    next_heads = heads.select("_block", next_head.alias("_next"))

    local_lead = F.lead(value_col).over(
        Window.partitionBy("_block", *group_by).orderBy("_id")
    )
    is_same_group = F.struct(*group_by) == F.struct(
        *[f"_next.{column}" for column in group_by]
    )
    cross_block_lead = F.when(is_same_group, F.col(f"_next.{value_col}"))
    joined = _join_block_stats(
        materialised.withColumn(output_col, local_lead), next_heads
    )
    return joined.withColumn(output_col, F.coalesce(output_col, cross_block_lead)).drop(
        "_block", "_id", "_next"
    )


def ordered_collect_list(value_col: str, order_by: str) -> Column:
    """Aggregate values, including nulls, into a list sorted by ascending `order_by`."""
    return F.sort_array(F.collect_list(F.struct(order_by, value_col)))[value_col]


def collect_in_order(
    df: DataFrame, key: str, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect one list of values per key, sorted by ascending `order_by`.

    Long lists are sorted in chunks across tasks, and the sorted chunks are then concatenated.
    The result must still fit in one row; `paginate` has no such limit.
    """
    blocks = df.select(key, order_by, value_col).repartitionByRange(key, order_by)
    blocks = blocks.withColumn("_block", F.spark_partition_id())
    chunks = blocks.groupBy(key, "_block").agg(
        ordered_collect_list(value_col, order_by).alias("piece")
    )
    return chunks.groupBy(key).agg(
        F.flatten(ordered_collect_list("piece", "_block")).alias(output_col)
    )


def paginate(
    df: DataFrame,
    key: str,
    order_by: str,
    value_col: str,
    output_col: str,
    page_size: int,
) -> DataFrame:
    """Split each key's values, in ascending order of `order_by`, into zero-indexed pages."""
    indexed = with_row_index(
        df.select(key, order_by, value_col), [order_by], "_place", within=[key]
    )
    page = F.call_function("div", F.col("_place"), F.lit(page_size)).alias("page")
    return indexed.groupBy(key, page).agg(
        ordered_collect_list(value_col, order_by).alias(output_col)
    )
