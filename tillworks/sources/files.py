"""Readers for the files that the shop's systems export.

A path may be a single file or a directory of files, read in name order. Records get a
deterministic, zero-based `row_number`. The text is parsed once and materialised as a scratch table,
so downstream steps read columnar data and row numbers stay stable after an executor loss. A job
that reads a source only once and needs no ordering can skip both numbering and materialisation.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import strip
from tillworks.operators.ordering import number_rows_by_block
from tillworks.operators.profiling import table_shapes
from tillworks.session import run_concurrently
from tillworks.sources import splitting
from tillworks.sources.extraction import extract
from tillworks.sources.schemas import FIELDS, SOURCES, ddl
from tillworks.storage import folders
from tillworks.storage.scratch import materialise

# File name of each source within the source directory.
FILE_NAMES = {
    "orders": "orders.csv",
    "products": "products.csv",
    "customers": "customers.json",
    "returns": "returns.tsv",
    "web_events": "web_events.log",
    "exchange_rates": "exchange_rates.json",
}

# (separator, has_header) for each delimited source.
DELIMITED = {
    "orders": (",", True),
    "products": ("|", True),
    "returns": ("\t", True),
    "web_events": ("|", False),
}

# Matches a leading or trailing array bracket or comma around the objects in a JSON chunk.
_JSON_BOUNDARY_PATTERN = r"\A\s*+[\[,]|[,\]]\s*+\z"


def read_sources(
    spark: SparkSession, source_dir: str, unnumbered: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Read and extract all six sources, keyed by name, with the row number as `seq`.

    Delimited sources listed in `unnumbered` are neither numbered nor materialised.
    """
    paths = {source: f"{source_dir}/{FILE_NAMES[source]}" for source in SOURCES}
    if missing_paths := [
        path for path in paths.values() if not folders.exists(spark, path)
    ]:
        raise FileNotFoundError(f"missing sources: {', '.join(missing_paths)}")

    def read_with_seq(source: str) -> DataFrame:
        df = read_source(
            spark, source, paths[source], numbered=source not in unnumbered
        )
        return df.withColumnRenamed("row_number", "seq")

    return run_concurrently(spark, read_with_seq, SOURCES)


def source_shapes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and columns per source, excluding index columns (`seq`, or a rate's currency)."""
    return table_shapes(
        {
            source: df.drop("currency" if source == "exchange_rates" else "seq")
            for source, df in sources.items()
        }
    )


def read_source(
    spark: SparkSession, source: str, path: str, numbered: bool = True
) -> DataFrame:
    """Read one source in its file format and extract its flattened columns."""
    if source in DELIMITED:
        raw_df = read_delimited(
            spark, path, FIELDS[source], *DELIMITED[source], numbered
        )
    elif source == "exchange_rates":
        raw_df = read_rate_sheets(spark, path)
    else:
        raw_df = read_json_records(spark, path, FIELDS[source])
    if source == "web_events":
        _, *key_value_fields = FIELDS[source]
        raw_df = raw_df.withColumns(
            {name: strip(F.col(name)) for name in key_value_fields}
        )
    return extract(source, raw_df)


def read_delimited(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    separator: str,
    has_header: bool,
    numbered: bool = True,
    line_end: str = "\n",
) -> DataFrame:
    """Read `fields` from delimited files, matched by header name or, without one, by position.

    Quoted fields may contain separators, doubled quotes and line breaks, and an unmatched quote
    affects only its own record. Each line may end in LF or CRLF; pass any other terminator as
    `line_end`. Raises an error if headers differ between files.
    """
    _require_path(spark, path)
    header = _first_line(spark, path, line_end) if has_header else None
    col_names = (
        list(fields)
        if header is None
        else next(csv.reader([header], delimiter=separator))
    )
    if missing_cols := [name for name in fields if name not in col_names]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")

    raw_df = splitting.delimited_records(spark, path, separator, header, line_end)
    schema = ddl({f"`{name}`": "string" for name in col_names})
    record = F.from_csv("text", schema, {"sep": separator, "escape": '"'})
    # Expand the struct in a separate step so Spark does not re-parse the record for every filter.
    parsed_df = raw_df.select("_block", F.inline(F.array(record)))
    cast_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in fields.items()
    )
    records_df = parsed_df.selectExpr("_block", *cast_exprs)
    return _with_row_numbers(records_df) if numbered else records_df.drop("_block")


def read_json_records(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read JSON array or JSON Lines files and add row numbers.

    A JSON `null` becomes an all-null record. A file can be read in parallel where it has line
    breaks between records. Malformed JSON fails the job to prevent silent data loss.
    """
    _require_path(spark, path)
    objects = F.regexp_replace("text", _JSON_BOUNDARY_PATTERN, "")
    document = F.concat(F.lit('{"records": ['), objects, F.lit("]}"))
    parsed = F.from_json(
        document, f"records array<struct<{ddl(fields)}>>", {"mode": "FAILFAST"}
    )
    return _with_row_numbers(
        splitting.json_chunks(spark, path).select("_block", F.inline(parsed.records))
    )


def read_rate_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per exchange-rate document, with its rates as a map."""
    df = spark.read.json(
        path, ddl(FIELDS["exchange_rates"]), multiLine=True, mode="FAILFAST"
    )
    return materialise(df, "sheets")


def _require_path(spark: SparkSession, path: str) -> None:
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"missing source: {path}")


def _first_line(spark: SparkSession, path: str, line_end: str) -> str | None:
    """Return the first line of the first non-empty file."""
    for file in folders.data_files(spark, path):
        if head := folders.read_head(spark, file.path):
            return head.partition(line_end)[0].partition("\r")[0]
    return None


def _with_row_numbers(df: DataFrame) -> DataFrame:
    return number_rows_by_block(df, "row_number").select("row_number", *df.columns[1:])
