"""Export tables to fixed paths for tools that do not support the warehouse's versioning."""

from __future__ import annotations

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.storage import folders

_EDITIONS = "editions"
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


class ParquetExport:
    """A plain Parquet directory containing only the most recently published rows.

    Each version is written to a staging directory and moved to the fixed path once complete. The
    previous version is retained under `editions/`, like a table's version history. The path does
    not exist between the two renames; if the job fails at that point, the next run recreates it.
    """

    def __init__(self, spark: SparkSession, warehouse: str, name: str):
        self.spark = spark
        self.path = f"{warehouse}/{name}"
        self._editions = f"{warehouse}/{_EDITIONS}/{name.replace('/', '.')}"

    def replace(self, df: DataFrame) -> Self:
        """Overwrite the export with `df`."""
        version_id = uuid.uuid4().hex
        self._write_files(df, f"{self._editions}/draft-{version_id}")
        if folders.exists(self.spark, self.path):
            folders.move(
                self.spark, self.path, f"{self._editions}/earlier-{version_id}"
            )
        folders.move(self.spark, f"{self._editions}/draft-{version_id}", self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    @staticmethod
    def superseded_folders(spark: SparkSession, warehouse: str) -> list[str]:
        """List the directories of all previous export versions in a warehouse."""
        return folders.glob(spark, f"{warehouse}/{_EDITIONS}/*/earlier-*")

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class CsvExport(ParquetExport):
    """A CSV export with headers. Nulls are written as empty fields and empty strings as `""`."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the export with `schema`, or with all columns as strings if it is omitted."""
        # Spark needs a sentinel to tell nulls from empty strings; a random one won't match data.
        options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
        return self.spark.read.csv(self.path, schema, **_CSV_OPTIONS, **options)

    def _write_files(self, df: DataFrame, path: str) -> None:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(path, **_CSV_OPTIONS, **whitespace_options)
