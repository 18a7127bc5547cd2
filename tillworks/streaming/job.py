"""Shared streaming components: a landing folder reader and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.jobs.master_data import snapshot_master_data
from tillworks.operators.rows import union_all
from tillworks.plans.shop import Shop
from tillworks.plans.validation import MasterData
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.extraction import extract
from tillworks.sources.schemas import archived_schema
from tillworks.storage.scratch import briefly_materialised
from tillworks.storage.tables import KeyedTable, Warehouse

# State for order ids and sessions never expires, so it would outgrow the JVM heap.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession, folder: str, source: str, files_per_batch: int
) -> DataFrame:
    """Stream extracted rows from the Parquet files landing in `<folder>/<source>`, oldest first."""
    reader = spark.readStream.schema(archived_schema(source))
    raw_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder}/{source}"
    )
    return extract(source, raw_df)


def _multiplex(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, with one struct column each, so that they share micro-batches."""
    return union_all(df.select(F.struct("*").alias(name)) for name, df in feeds.items())


def _demultiplex(df: DataFrame) -> dict[str, DataFrame]:
    return {
        name: df.filter(F.isnotnull(name)).select(f"{name}.*") for name in df.columns
    }


class StreamJob(ABC):
    """A streaming job with a dedicated folder for its checkpoint and tables.

    Each micro-batch writes its tables with the batch id as the version and reads only earlier
    versions. Replays after a restart are therefore idempotent: committed writes are skipped and
    the rest produce the same output.
    """

    sources: ClassVar[tuple[str, ...]]

    # Whether `feeds` aggregates, and so uses Spark's state store.
    stateful: ClassVar[bool] = True

    def __init__(self, store: Warehouse, settings: Settings = DEFAULTS):
        self.store = store
        self.spark = store.spark
        self.settings = settings

    @abstractmethod
    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        """Build the streams passed to `apply`. Aggregations emit the groups each batch updated."""

    @abstractmethod
    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        """Update the stored tables with one micro-batch from every feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, streams: Mapping[str, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on the extracted streams.

        The query triggers every `interval` or, without one, processes all available data and stops.
        State is kept in RocksDB unless the session configures another state store provider.
        """
        for conf_key, value in _STATE_CONF.items():
            self.spark.conf.set(conf_key, self.spark.conf.get(conf_key, value))
        multiplexed = _multiplex(self.feeds(Shop(streams, self.settings)))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = multiplexed.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.store.path}/checkpoint"
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.stateful:
            self.apply(batch_id, _demultiplex(batch_df))
            return
        # Materialising the batch runs its stateful plan exactly once, and moves downstream work out
        # of the stateful stream's session, where Spark disables skew join optimisation.
        with briefly_materialised(self.spark, batch_df, "batch") as staged:
            self.apply(batch_id, _demultiplex(staged))

    def catch_up(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(streams).awaitTermination()
        return self.result()

    def accumulate(
        self,
        totals: KeyedTable,
        batch_id: int,
        increments: DataFrame,
        agg_exprs: Sequence[Column],
    ) -> None:
        """Merge a batch's increments with the stored totals for their keys and upsert the result."""
        increments = increments.groupBy(*totals.key).agg(*agg_exprs)
        if not totals.exists(before=batch_id):
            totals.upsert(increments, batch_id)
            return
        with briefly_materialised(self.spark, increments, "increments") as staged:
            existing = totals.rows_for(staged.select(*totals.key), before=batch_id)
            totals.upsert(
                staged.unionByName(existing).groupBy(*totals.key).agg(*agg_exprs),
                batch_id,
            )


class ValidatingJob(StreamJob):
    """A streaming job that validates rows against a master data snapshot taken at startup."""

    keeps_first_master: ClassVar[bool] = False

    def __init__(
        self, store: Warehouse, master: MasterData, settings: Settings = DEFAULTS
    ):
        super().__init__(store, settings)
        self.master = snapshot_master_data(master, store, self.keeps_first_master)
