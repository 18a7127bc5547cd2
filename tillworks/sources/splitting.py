"""Detect record boundaries so that files with multiline records can be read in parallel.

Spark reads such a file in a single task, and one unmatched quote can consume the rest of the file.
This module reads every file line by line instead. A first pass identifies files with one record per
line, which are never shuffled. Records in the other files are reassembled per input split. In both
cases the result is the `text` of complete records, in source order within each `_block`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.ordering import ordered_collect_list, materialise_blocks

_FILE = "_block.file_name"
_IS_FIRST_BLOCK = "_block.file_block_start = 0"
_BLOCK_WINDOW = "PARTITION BY _block ORDER BY place"
_FILE_WINDOW = f"PARTITION BY {_FILE} ORDER BY _block"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_BLOCKS_WINDOW = f"{_FILE_WINDOW} {_PRECEDING_FRAME}"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def delimited_records(
    spark: SparkSession, path: str, separator: str, header: str | None, line_end: str
) -> DataFrame:
    """Return each record's text without its terminator. Files must start with `header`, if given.

    A quoted field spans multiple lines only if a later line closes it correctly. Otherwise the
    quote is treated as unmatched and its line as an ordinary record. Empty lines are skipped.
    """
    lines_df = _read_lines(spark, path, line_end).withColumn(
        "text", _strip_trailing_cr(F.col("value"))
    )
    text = F.col("text")
    position = F.when(F.expr(_IS_FIRST_BLOCK), F.col("_id"))
    file_stats = _collect_file_stats(
        lines_df.withColumn("_id", F.monotonically_increasing_id()),
        opens=F.bool_or(_opens_quoted_field(text, separator)),
        headers=F.count_if(text == header),
        headed=F.min(position) == F.min(F.when(text == header, position)),
        unbroken=(F.count("*") == 1) & F.bool_or(_has_unquoted_cr(text)),
    )
    for file in file_stats:
        if file.unbroken:
            raise ValueError(
                f"{path}: lines of {file.name} end in a carriage return; set line_end"
            )
        if header is not None and not file.headed:
            raise ValueError(
                f"{path}: in {file.name} the header does not conform to {header!r}"
            )

    def reassemble(df: DataFrame, is_split: bool) -> DataFrame:
        marked_df = df.select(
            "_block", "value", _quote_marker(text, separator).alias("mark")
        )
        records_df = _assemble_quoted_records(
            _realign_blocks(marked_df, _quoted_block_boundaries, is_split), line_end
        )
        return records_df.filter(
            f"NOT ({header is not None} AND {_IS_FIRST_BLOCK} AND record = 1)"
        )

    single_line_df = lines_df.filter(~F.equal_null(text, F.lit(header)))
    files_to_reassemble = [
        file for file in file_stats if file.opens or file.headers > 1
    ]
    return _assemble_records_by_file(
        single_line_df, lines_df, files_to_reassemble, reassemble
    ).filter("text != ''")


def json_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Group lines into chunks of complete JSON objects, keeping surrounding commas and brackets.

    JSON strings cannot contain raw line breaks, so each line's change in brace depth can be
    computed independently.
    """
    without_strings = F.regexp_replace("value", _JSON_STRING, "")
    lines_df = _read_lines(spark, path, "\n").withColumns(
        {"text": F.col("value"), "bare": without_strings}
    )
    lines_df = lines_df.withColumn(
        "rise", _count_occurrences("bare", "{") - _count_occurrences("bare", "}")
    )
    file_stats = _collect_file_stats(
        lines_df,
        unclosed=F.sum(
            F.col("rise")
            + _count_occurrences("bare", "[")
            - _count_occurrences("bare", "]")
        ),
        spans=F.bool_or(F.col("rise") != 0),
    )
    if unbalanced_files := [file.name for file in file_stats if file.unclosed]:
        raise ValueError(
            f"{path}: the JSON in {', '.join(unbalanced_files)} is never closed"
        )

    def reassemble(df: DataFrame, is_split: bool) -> DataFrame:
        marked_df = df.selectExpr("_block", "value", "nullif(rise, 0) AS mark")
        in_braces = f"sum(mark) OVER ({_BLOCK_WINDOW} {_PRECEDING_FRAME}) > 0"
        return _merge_continuation_lines(
            _realign_blocks(marked_df, _json_block_boundaries, is_split),
            in_braces,
            "\n",
        )

    return _assemble_records_by_file(
        lines_df, lines_df, [file for file in file_stats if file.spans], reassemble
    )


def _read_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Read each line as `value`, with its input split as a `_block` that sorts in source order."""
    block = F.struct("_metadata.file_name", "_metadata.file_block_start").alias(
        "_block"
    )
    return spark.read.text(path, lineSep=line_end).select(block, "value")


def _collect_file_stats(lines_df: DataFrame, **aggregations: Column) -> list[Row]:
    """Collect one row of statistics per file, no more than Spark's file listing already holds."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    is_split = F.expr(f"NOT bool_and({_IS_FIRST_BLOCK}) AS split")
    return (
        lines_df.groupBy(F.col(_FILE).alias("name")).agg(is_split, *agg_exprs).collect()
    )


def _assemble_records_by_file(
    single_line_df: DataFrame,
    lines_df: DataFrame,
    files_to_reassemble: Sequence[Row],
    reassemble: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    needs_reassembly = F.col(_FILE).isin([file.name for file in files_to_reassemble])
    records_df = single_line_df.filter(~needs_reassembly).select("_block", "text")
    if not files_to_reassemble:
        return records_df
    reassembled_df = reassemble(
        lines_df.filter(needs_reassembly),
        any(file.split for file in files_to_reassemble),
    )
    return records_df.union(reassembled_df.select("_block", "text"))


def _count_occurrences(text: Column | str, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _has_unquoted_cr(line: Column) -> Column:
    return line.contains("\r") & F.regexp_replace(line, '"[^"]*+"', "").contains("\r")


def _has_valid_quoting(separator: str, *parts: Column) -> Column:
    """Check that quotes in the concatenated parts only enclose whole fields."""
    escaped_sep = re.escape(separator)
    field_pattern = f'(?:(?:"[^"]*+")++|[^"{escaped_sep}]*+)'
    return F.concat(*parts).rlike(
        rf"\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"
    )


def _opens_quoted_field(line: Column, separator: str) -> Column:
    has_odd_quote_count = line.contains('"') & (_count_occurrences(line, '"') % 2 == 1)
    return has_odd_quote_count & _has_valid_quoting(separator, line, F.lit('"'))


def _quote_marker(line: Column, separator: str) -> Column:
    """Flag whether a line `opens` or `closes` a quoted field; null if quote state is unchanged."""
    quote = F.lit('"')
    preserves_state = ~line.contains('"') | _has_valid_quoting(
        separator, quote, line, quote
    )
    opens = _opens_quoted_field(line, separator)
    closes = _has_valid_quoting(separator, quote, line)
    return F.when(
        ~preserves_state, F.struct(opens.alias("opens"), closes.alias("closes"))
    )


def _realign_blocks(
    marked_df: DataFrame,
    find_boundaries: Callable[[DataFrame], DataFrame],
    is_split: bool,
) -> DataFrame:
    """Reassign continuation lines to the block where their record starts, preserving `place`.

    `mark` is null on lines that do not affect record boundaries. Given each block's marks,
    `find_boundaries` returns whether the block starts `inside` a record and the line where that
    record ends (`until`, null if it spans the whole block). If `is_split` is false, no file has
    multiple blocks and no lines need reassigning.
    """
    position_expr = "(_block.file_block_start, _id) AS place"
    if not is_split:
        return marked_df.withColumn("_id", F.monotonically_increasing_id()).selectExpr(
            "*", position_expr
        )
    materialised_df = materialise_blocks(marked_df)
    marks_expr = (
        "sort_array(collect_list((_id, mark)) FILTER (WHERE mark IS NOT NULL)) AS marks"
    )
    start_block_expr = f"max(if(until IS NULL, NULL, _block)) OVER ({_PRECEDING_BLOCKS_WINDOW}) AS home"
    boundaries_df = find_boundaries(
        materialised_df.groupBy("_block").agg(F.expr(marks_expr))
    ).selectExpr("*", start_block_expr)
    joined_df = materialised_df.join(
        F.broadcast(boundaries_df.filter("inside")), "_block", "left"
    )
    block_expr = "if(_id > until, _block, coalesce(home, _block)) AS _block"
    return joined_df.selectExpr(block_expr, position_expr, "value", "mark")


def _quoted_block_boundaries(blocks: DataFrame) -> DataFrame:
    ends_open = (
        "aggregate(marks, {}, (was, m) -> m.mark.opens AND NOT (was AND m.mark.closes))"
    )
    transition = (
        f"({ends_open.format(False)} AS if_shut, {ends_open.format(True)} AS if_open)"
    )
    blocks = blocks.selectExpr(
        "_block", f"{transition} effect", "get(marks, 0) first"
    ).selectExpr(
        "_block",
        "first._id AS until",
        f"collect_list(effect) OVER ({_PRECEDING_BLOCKS_WINDOW}) AS effects",
        f"last(first.mark.closes, true) OVER ({_FILE_WINDOW} DESC) AS gets_closed",
    )
    begins_open = (
        "aggregate(effects, false, (open, e) -> if(open, e.if_open, e.if_shut))"
    )
    return blocks.selectExpr(
        "_block", "until", f"gets_closed AND {begins_open} AS inside"
    )


def _json_block_boundaries(blocks: DataFrame) -> DataFrame:
    # `ids[n]` is the line at which the block has closed n + 1 braces opened in earlier blocks.
    brace_scan_expr = """aggregate(
        marks,
        (0 AS depth, CAST(array() AS array<long>) AS ids),
        (so, m) -> (
            so.depth + m.mark AS depth,
            so.ids || array_repeat(m._id, -so.depth - m.mark - size(so.ids)) AS ids
        )
    )"""
    blocks = blocks.selectExpr("_block", f"{brace_scan_expr} AS exits")
    blocks = blocks.selectExpr(
        "*", f"int(sum(exits.depth) OVER ({_PRECEDING_BLOCKS_WINDOW})) AS depth"
    )
    record_end_expr = "if(depth > 0, get(exits.ids, depth - 1), -1) AS until"
    return blocks.selectExpr("_block", record_end_expr, "depth > 0 AS inside")


def _assemble_quoted_records(lines_df: DataFrame, line_end: str) -> DataFrame:
    """Start a new record at every line that does not continue a validly quoted field."""
    # A line that can both open and close a field toggles the quote state; any other mark sets it.
    is_toggle = "mark.opens AND mark.closes"
    lines_df = lines_df.selectExpr(
        "*", f"count_if({is_toggle}) OVER ({_BLOCK_WINDOW}) AS flips"
    )
    last_set_state = f"last(if({is_toggle}, NULL, int(mark.opens) + flips), true) OVER ({_BLOCK_WINDOW})"
    lines_df = lines_df.selectExpr(
        "*", f"(coalesce({last_set_state}, 0) + flips) % 2 = 1 AS open"
    )
    is_continuation = f"lag(open) OVER ({_BLOCK_WINDOW}) AND last(mark.closes, true) OVER ({_BLOCK_WINDOW} DESC)"
    return _merge_continuation_lines(lines_df, is_continuation, line_end)


def _merge_continuation_lines(
    lines_df: DataFrame, is_continuation: str, line_end: str
) -> DataFrame:
    """Merge lines into ordered records, numbered from 1 as `record` within their starting block."""
    lines_df = lines_df.selectExpr("*", f"({is_continuation}) IS NOT TRUE AS starts")
    lines_df = lines_df.selectExpr(
        "*", f"count_if(starts) OVER ({_BLOCK_WINDOW}) AS record"
    )
    text = _strip_trailing_cr(
        F.array_join(ordered_collect_list("value", "place"), line_end)
    )
    records_df = lines_df.groupBy("_block", "record").agg(text.alias("text"))
    return records_df.sortWithinPartitions("_block", "record")
