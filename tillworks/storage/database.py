"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import os
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import run_concurrently
from tillworks.storage.scratch import is_local_mode

_log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tillworks.jdbc."

_EMBEDDED_URL = "jdbc:derby:memory:tillworks;create=true"
_LOAD_ATTEMPTS = 3
_LONGEST_CUT = 100


class Database:
    """JDBC client for full-table overwrites and reads."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        connections: int = 8,
        slices: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.slices = slices
        # Derby stores Spark strings as CLOBs, which it cannot compare.
        self._text_is_opaque = url.startswith("jdbc:derby")
        self._properties = dict(properties)
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the session's `spark.tillworks.jdbc.*` settings.

        `url` is the JDBC URL. `connections` caps the write partitions per table and `slices` the
        read partitions. Other settings, such as `user` and `password`, are connection properties.
        Without a `url`, a local session uses an embedded in-memory database private to its process.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = properties.pop("url", None) or _embedded_url(spark)
        limits = {
            n: int(properties.pop(n))
            for n in ("connections", "slices")
            if n in properties
        }
        return cls(spark, url, properties, **limits)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the tables with materialised DataFrames and read them back from the database.

        All data is loaded into staging tables that are then renamed, so readers never see a partial
        load. The old tables are renamed as backups and dropped last. On databases that auto-commit
        DDL, such as MySQL, an interruption can leave a mix of old and new tables, with one existing
        only as `<name>_previous`. `read` falls back to it, and the next load restores consistency.
        """
        run_concurrently(
            self.spark, lambda name: self._stage(name, tables[name]), tables
        )
        self._swap_in(tables)
        return run_concurrently(
            self.spark, lambda name: self.read(name, tables[name]), tables
        )

    def read(self, name: str, snapshot_df: DataFrame) -> DataFrame:
        """Read a table in up to `slices` range partitions on its first column, a string ID.

        Partition bounds come from `snapshot_df`, a Parquet copy of the table. The ranges cover
        every ID, so a stale snapshot can skew the partitions but never drops rows.
        """
        with self._connect() as connection:
            if not _has_table(connection, name) and _has_table(
                connection, f"{name}_previous"
            ):
                name = f"{name}_previous"
        predicates = self.key_ranges(name, snapshot_df)
        reader = self.spark.read.option("pushDownPredicate", not self._text_is_opaque)
        return reader.jdbc(
            self.url, name, predicates=predicates, properties=self._properties
        )

    def key_ranges(self, name: str, snapshot_df: DataFrame) -> list[str]:
        """Build SQL partition predicates such that every row matches exactly one."""
        key_col = snapshot_df.columns[0]
        key = self._dialect.quoteIdentifier(key_col)
        if self._text_is_opaque:
            key = f"CAST({key} AS VARCHAR({_LONGEST_CUT}))"
        safe_ids_df = snapshot_df.select(key_col).filter(
            F.col(key_col).rlike(rf"\A[\w-]{{1,{_LONGEST_CUT}}}\z")
        )
        partitions = safe_ids_df.repartitionByRange(self.slices, key_col).groupBy(
            F.spark_partition_id()
        )
        candidate_bounds = sorted(
            min_id for _, min_id in partitions.agg(F.min(key_col)).collect()
        )[1:]
        bounds = (
            self._in_database_order(name, key, candidate_bounds)
            if candidate_bounds
            else []
        )
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} >= '{low}' AND {key} < '{high}'" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} IS NULL OR {key} < '{bounds[0]}'",
            *inner_ranges,
            f"{key} >= '{bounds[-1]}'",
        ]

    def _in_database_order(self, name: str, key: str, ids: Sequence[str]) -> list[str]:
        """Return the `ids` that exist in the table, sorted by the database's collation."""
        id_literals = ", ".join(f"'{value}'" for value in ids)
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT DISTINCT {key} FROM {name} WHERE {key} IN ({id_literals}) ORDER BY 1"
            )
            existing_ids = [
                result_set.getString(1) for _ in iter(result_set.next, False)
            ]
        return [value for value in existing_ids if value in ids]

    def _stage(self, name: str, rows: DataFrame) -> None:
        """Load the staging table and verify its row count, as a task may rerun after committing."""
        expected_count = rows.count()
        count_query = f"(SELECT COUNT(*) AS loaded FROM {name}_staging) counted"
        writer = rows.write.options(numPartitions=self.connections, batchsize=10_000)
        for _ in range(_LOAD_ATTEMPTS):
            writer.jdbc(self.url, f"{name}_staging", "overwrite", self._properties)
            loaded_count = self.spark.read.jdbc(
                self.url, count_query, properties=self._properties
            ).first()[0]
            _log.info(
                "Staged %d rows of %s, and expected %d",
                loaded_count,
                name,
                expected_count,
            )
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"{name}: the database holds {loaded_count} rows instead of {expected_count}"
        )

    @contextmanager
    def _connect(self) -> Iterator:
        """Yield a JDBC connection and roll back any uncommitted work on exit."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self._properties)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _swap_in(self, table_names: Collection[str]) -> None:
        with self._connect() as connection:
            for name in table_names:
                if _has_table(connection, name):
                    self._drop(connection, f"{name}_previous")
                    self._rename(connection, name, f"{name}_previous")
                self._rename(connection, f"{name}_staging", name)
            for name in table_names:
                self._drop(connection, f"{name}_previous")
            connection.commit()

    def _drop(self, connection, name: str) -> None:
        if _has_table(connection, name):
            _execute(
                connection,
                self._dialect.dropTable(_normalise_identifier(connection, name)),
            )

    def _rename(self, connection, old_name: str, new_name: str) -> None:
        jvm = self.spark._jvm
        identifier_cls = getattr(
            jvm, "org.apache.spark.sql.connector.catalog.Identifier"
        )
        empty_namespace = self.spark.sparkContext._gateway.new_array(jvm.String, 0)
        identifiers = [
            identifier_cls.of(empty_namespace, _normalise_identifier(connection, name))
            for name in (old_name, new_name)
        ]
        _execute(connection, self._dialect.renameTable(*identifiers))


def _execute(connection, statement: str) -> None:
    connection.createStatement().executeUpdate(statement)


def _normalise_identifier(connection, name: str) -> str:
    return (
        name.upper() if connection.getMetaData().storesUpperCaseIdentifiers() else name
    )


def _has_table(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    pattern = _normalise_identifier(connection, name).replace(
        "_", f"{metadata.getSearchStringEscape()}_"
    )
    result_set = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), pattern, None
    )
    try:
        return result_set.next()
    finally:
        result_set.close()


def _embedded_url(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors cannot see an embedded database"
        )
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    return _EMBEDDED_URL
