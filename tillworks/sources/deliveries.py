"""Split archived feeds into batches (deliveries) for resumable, incremental backfills."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.session import run_concurrently
from tillworks.storage.tables import Table


class Feed(NamedTuple):
    """A DataFrame and the name of its offset column, which increases in arrival order."""

    rows: DataFrame
    position: str

    def after(self, offset: int | None) -> DataFrame:
        return (
            self.rows
            if offset is None
            else self.rows.filter(F.col(self.position) > offset)
        )

    def between(self, start: int | None, end: int | None) -> DataFrame:
        """Return rows with offsets in (`start`, `end`]. An offset of None precedes all rows."""
        return self.after(start).filter(F.col(self.position) <= F.lit(end))

    def next_ends(self, offset: int | None, num_batches: int) -> list[int | None]:
        """Return end offsets that split the rows after `offset` into similarly sized batches."""
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        aggs = F.percentile_approx(self.position, quantiles), F.max(self.position)
        estimates, max_offset = self.after(offset).agg(*aggs).first()
        if max_offset is None:
            return [offset] * num_batches
        return [*(min(estimate, max_offset) for estimate in estimates[:-1]), max_offset]


def split_into_deliveries(
    feeds: Mapping[str, Feed], num_batches: int, checkpoint: Table
) -> list[dict[str, DataFrame]]:
    """Split the feeds into batches of consecutive, ascending offset ranges covering all rows.

    End offsets are persisted in `checkpoint`, so existing batch boundaries are stable across runs.
    The first run creates `num_batches` batches; each later run adds one if new rows have arrived.
    """
    end_offsets = checkpoint.read().first()["ends"] if checkpoint.exists() else []
    last_offsets, count = (
        (end_offsets[-1], 1) if end_offsets else (dict.fromkeys(feeds), num_batches)
    )
    bounds = run_concurrently(
        checkpoint.spark,
        lambda name: feeds[name].next_ends(last_offsets[name], count),
        feeds,
    )
    new_offsets = [
        dict(zip(bounds, batch_ends)) for batch_ends in zip(*bounds.values())
    ]
    if not end_offsets or new_offsets != [last_offsets]:
        end_offsets += new_offsets
        offsets_col = F.from_json(
            F.lit(json.dumps(end_offsets)), "array<map<string, long>>"
        )
        checkpoint.replace(
            checkpoint.spark.range(1, numPartitions=1).select(offsets_col.alias("ends"))
        )
    return [
        {name: feed.between(start[name], end[name]) for name, feed in feeds.items()}
        for start, end in pairwise([dict.fromkeys(feeds), *end_offsets])
    ]
