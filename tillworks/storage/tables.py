"""Versioned tables with atomic commits, so an interrupted job never exposes an incomplete write.

Every write goes to a new folder, `version=N/attempt=<id>`, and is committed by adding a marker
file. A table consists of its latest *full* version plus the *partial* versions after it; a partial
version may also be a compaction that supersedes those just before it. Files are never overwritten
or deleted, so a table can be replaced by a query that reads from it.

Writes with an explicit version number, such as a streaming batch id, are idempotent: a version
that is already committed is left unchanged. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.dedup import last_per_key
from tillworks.operators.joins import lookup, near
from tillworks.operators.rows import delete_where
from tillworks.operators.rules import REASON
from tillworks.session import run_concurrently
from tillworks.storage import folders
from tillworks.storage.publishing import CsvExport, ParquetExport
from tillworks.storage.scratch import scratch_folder

_log = logging.getLogger(__name__)

_FULL = "_FULL"
_PURGE = "_FULL_PURGE"
_PARTIAL = "_PARTIAL"
_MERGED_FROM = "_PARTIAL_FROM_"
_MARKERS = f"attempt=*/{{{_FULL},{_PURGE},{_PARTIAL},{_MERGED_FROM}*[0-9]}}"


class Version(NamedTuple):
    number: int
    folder: str
    marker: str

    @property
    def covers_from(self) -> int:
        """The lowest version this one supersedes, or its own number if it supersedes none."""
        if self.marker.startswith(_MERGED_FROM):
            return int(self.marker.removeprefix(_MERGED_FROM))
        return self.number if self.marker == _PARTIAL else 0


def _parse_version(folder: str) -> int:
    return int(re.findall(r"/version=(\d+)", folder)[-1])


class Table:
    """A versioned Parquet table that supports replace and append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace(self, df: DataFrame, version: int | None = None) -> Self:
        """Replace the table's contents with `df`."""
        return self._commit(df, version, _FULL)

    def purge(self, df: DataFrame) -> Self:
        """Replace the table's contents with `df` and let all earlier versions expire immediately."""
        return self._commit(df, None, _PURGE)

    def append(self, df: DataFrame, version: int | None = None) -> Self:
        """Append `df`, which must match the table's schema."""
        return self._commit(df, version, _PARTIAL)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        return self._rows(self._live(before))

    def written_in(self, version: int) -> DataFrame:
        """Read only the rows written in the given version."""
        return self._rows(self._versions(version))

    def exists(self, before: int | None = None) -> bool:
        return any(self._newest_first(before))

    def has_version(self, version: int) -> bool:
        return bool(self._versions(version))

    def latest_version(self) -> int:
        """Return the highest committed version number, or -1 if there is none."""
        return next((version.number for version in self._newest_first()), -1)

    def current_folders(self) -> list[str]:
        """List the current snapshot's data folders, for use by external tools."""
        return [version.folder for version in self._live()]

    def superseded_folders(self) -> list[str]:
        """List the folders a retention job may expire: superseded versions and abandoned attempts.

        The previous snapshot is excluded because readers may still be using it, unless the latest
        write was a purge.
        """
        latest = self.latest_version()
        in_use = self._versions(latest)
        if all(version.marker != _PURGE for version in in_use):
            in_use += self._live(latest)
        retained = {version.folder for version in in_use}
        attempts = folders.glob(self.spark, f"{self.path}/version=*/attempt=*")
        return [
            folder
            for folder in attempts
            if folder not in retained and _parse_version(folder) <= latest
        ]

    def _commit(self, df: DataFrame, version: int | None, marker: str) -> Self:
        if version is None:
            version = self.latest_version() + 1
        elif self.has_version(version):
            _log.info("Version %d of %s is already stored", version, self.path)
            return self
        # The "w" prefix stops partition type inference from parsing the id as a huge number.
        folder = f"{self.path}/version={version}/attempt=w{uuid.uuid4().hex[:12]}"
        self._write_files(df, folder)
        folders.publish_text(self.spark, f"{folder}/{marker}", df.schema.json())
        _log.info("Stored version %d of %s", version, self.path)
        return self

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _versions(self, number: int) -> list[Version]:
        """Return the committed version with this number as a list, empty if there is none."""
        markers = folders.glob(self.spark, f"{self.path}/version={number}/{_MARKERS}")
        return [Version(number, *marker.rsplit("/", 1)) for marker in markers[:1]]

    def _newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield the live versions, newest first.

        Superseded versions are not inspected, because a stream leaves thousands of them.
        """
        numbers = map(
            _parse_version, folders.glob(self.spark, f"{self.path}/version=*")
        )
        for number in sorted(numbers, reverse=True):
            if before is None or number < before:
                for version in self._versions(number):
                    before = version.covers_from
                    yield version

    def _live(self, before: int | None = None) -> list[Version]:
        return list(self._newest_first(before))[::-1]

    def _rows(self, versions: Sequence[Version], **partition_types: str) -> DataFrame:
        """Read the given versions, including any partition columns passed as `name=type`."""
        if not versions:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema_json = folders.read_head(
            self.spark, f"{versions[-1].folder}/{versions[-1].marker}"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        for name, data_type in {**partition_types, "attempt": "string"}.items():
            schema.add(name, data_type)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(version.folder for version in versions))
        return df.drop("attempt", *set(df.columns) - set(schema.names))


class KeyedTable(Table):
    """A merge-on-read table that keeps the latest row for each key.

    An upsert writes only the changed rows. Once `compact_after` versions are live, the newest are
    compacted into one. Compaction is size-tiered: an older version is included only when the newer
    ones add up to its size, so small batches never rewrite a long history. Files are sorted by key,
    so lookups skip data that cannot contain their keys. If a `tombstone` column is given, a row in
    which it is true deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        tombstone: str | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.tombstone = tombstone
        self.compact_after = compact_after

    def upsert(self, changes: DataFrame, version: int | None = None) -> Self:
        """Insert or replace rows. `changes` must contain at most one row per key."""
        live_versions = self._live(version)
        if len(live_versions) < self.compact_after:
            return self.append(changes, version)
        to_compact = self._worth_merging(live_versions)
        if to_compact == live_versions:
            snapshot = self._overlay(self.read(version), changes)
            return self.replace(self._undeleted(snapshot), version)
        merged = self._overlay(
            self._newest(self._rows(to_compact, version="long")), changes
        )
        return self._commit(
            merged, version, f"{_MERGED_FROM}{to_compact[0].covers_from}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        live_versions = self._live(before)
        base = self._rows(live_versions[:1])
        if len(live_versions) == 1:
            return self._undeleted(base)
        changes = self._newest(self._rows(live_versions[1:], version="long"))
        return self._undeleted(self._overlay(base, changes))

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the current rows matching `keys`, by the table's full key or a prefix of it."""
        candidates = self._rows(self._live(before), version="long").filter(
            near(keys, self.key[0])
        )
        return self._undeleted(
            self._newest(lookup(candidates, keys, keys.columns, "left_semi"))
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.sortWithinPartitions(*self.key).write.parquet(folder)

    def _worth_merging(self, live_versions: list[Version]) -> list[Version]:
        """Select the versions to compact, always including at least the last two.

        The selection starts at the oldest version that is no larger than all later ones combined.
        """
        sizes = [folders.size(self.spark, version.folder) for version in live_versions]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live_versions[next(start_indices, -2) :]

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, ["version"]).drop("version")

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = lookup(base, changes.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(changes)

    def _undeleted(self, df: DataFrame) -> DataFrame:
        return delete_where(df, F.col(self.tombstone)) if self.tombstone else df


class ValidatedTable(Table):
    """A table that commits accepted and quarantined rows together, in separate partitions."""

    def accepted(self) -> DataFrame:
        return self._with_verdict("accepted").drop(REASON)

    def quarantine(self) -> DataFrame:
        return self._with_verdict("rejected")

    def _with_verdict(self, status: str) -> DataFrame:
        df = self._rows(self._live(), verdict="string")
        return df.filter(F.col("verdict") == status).drop("verdict")

    def _write_files(self, df: DataFrame, folder: str) -> None:
        status = F.when(F.isnull(REASON), "accepted").otherwise("rejected")
        df.withColumn("verdict", status).write.parquet(folder, partitionBy="verdict")


class Warehouse:
    """A folder of named tables. Defaults to a scratch folder removed when the application ends."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else scratch_folder(spark, "warehouse")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def keyed_table(
        self, name: str, key: Sequence[str], tombstone: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", key, tombstone)

    def verdict_table(self, name: str) -> ValidatedTable:
        return ValidatedTable(self.spark, f"{self.path}/{name}")

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, self.path, f"export/{name}")

    def publication(self, name: str) -> ParquetExport:
        return ParquetExport(self.spark, self.path, f"published/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and return its stored rows."""
        return self.table(name).replace(df).read()

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )

    def names(self, depth: int = 1) -> list[str]:
        """List the tables at the given folder depth, where 1 is the warehouse's top level."""
        versions = folders.glob(self.spark, f"{self.path}/{'*/' * depth}version=*")
        table_names = {
            "/".join(version.split("/")[-1 - depth : -1]) for version in versions
        }
        return sorted(name for name in table_names if self.table(name).exists())

    def superseded_folders(self) -> list[str]:
        """List folders a retention job may expire across all tables, streams and Parquet exports."""
        names = [name for depth in (1, 2, 3) for name in self.names(depth)]
        versions = [
            folder for name in names for folder in self.table(name).superseded_folders()
        ]
        return versions + ParquetExport.superseded_folders(self.spark, self.path)

    def register_views(self) -> None:
        """Register each top-level table as a temporary view of the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
