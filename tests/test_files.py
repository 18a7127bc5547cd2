"""Test the file readers on files written with plain Python. Malformed records are synthetic."""

from __future__ import annotations

import gzip
import json
import random

import pytest

from tests.build import (
    make_customer,
    make_order,
    make_product,
    make_rate_sheet,
    write_source_file,
    write_source_folder,
)
from tests.compare import assert_same_rows
from tillworks.sources import files
from tillworks.sources.extraction import explode_rates
from tillworks.sources.schemas import FIELDS


def make_edge_case_records(source: str, count: int, alphabet: list[str]) -> list[dict]:
    rng = random.Random(count)

    def generate_value() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(5))) or None

    records = [
        {name: generate_value() for name in FIELDS[source]} for _ in range(count)
    ]
    return [*records, dict.fromkeys(FIELDS[source]), records[0]]


def with_row_numbers(records: list[dict]) -> list[tuple]:
    return [(row_number, *record.values()) for row_number, record in enumerate(records)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("source", ["orders", "returns", "web_events"])
def test_text_round_trips_and_rows_are_numbered_in_filename_order(
    spark, tmp_path, source, line_end
):
    records = make_edge_case_records(source, 300, [*'a0 ,|\t"\\#é😀\n\r', "\r\n", '""'])
    for name, file_records in [("c", records[40:]), ("b", []), ("a", records[:40])]:
        write_source_file(tmp_path / name, source, file_records, line_end)
    df = files.read_delimited(
        spark, str(tmp_path), FIELDS[source], *files.DELIMITED[source]
    )
    assert_same_rows(df, with_row_numbers(records))


@pytest.fixture
def read_as_large(spark, configure, many_partitions):
    """Return a reader with a small max partition size, so test files span multiple input splits."""
    configure({"spark.sql.files.maxPartitionBytes": "2000"})

    def read(source: str, path):
        if source == "customers":
            return files.read_json_records(spark, str(path), FIELDS[source])
        dialect = files.DELIMITED[source]
        return files.read_delimited(spark, str(path), FIELDS[source], *dialect)

    return read


@pytest.mark.parametrize(
    ("source", "pieces"), [("orders", 'ab,"'), ("orders", "ab\n"), ("returns", "ab")]
)
def test_large_file_is_read_in_parallel(read_as_large, tmp_path, source, pieces):
    records = make_edge_case_records(source, 600, list(pieces))
    df = read_as_large(source, write_source_file(tmp_path / "large", source, records))
    assert_same_rows(df, with_row_numbers(records))
    assert len(df.inputFiles()) > 1


@pytest.mark.parametrize(
    ("source", "line_end"), [("returns", "\r\n"), ("web_events", "\n")]
)
def test_multiline_records_are_reassembled_across_splits(
    read_as_large, tmp_path, source, line_end
):
    records = make_edge_case_records(source, 400, [*'a0 ,|\t"\\#é😀\n\r', "\r\n", '""'])
    records.insert(
        200, dict.fromkeys(FIELDS[source], f'longer than a "split"{line_end * 2}' * 99)
    )
    for name, file_records in [("c", records[40:]), ("b", []), ("a", records[:40])]:
        write_source_file(tmp_path / name, source, file_records, line_end)
    df = read_as_large(source, tmp_path)
    assert_same_rows(df, with_row_numbers(records))
    assert len(df.inputFiles()) > 3


def test_unescaped_quotes_do_not_merge_records(read_as_large, tmp_path):
    (tmp_path / "log").write_text('a|s|c|e|5" nail\nb|s|c|e|p\nc|s|c|e|6" nail\n')
    df = read_as_large("web_events", tmp_path).select("row_number", "product_field")
    assert_same_rows(df, enumerate(['5" nail', "p", '6" nail']))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_indented_json_array_is_read_in_parallel(
    spark, read_as_large, tmp_path, line_end
):
    names = [
        row["order_id"]
        for row in make_edge_case_records("orders", 99, [*'[]{},"\\', "\n    {"])
    ]
    records = [
        {},
        *[make_customer(name=name, tags=[{"a": [1]}, {}]) for name in names],
        {},
    ]
    for name, file_records, indent in [
        ("a", records, 4),
        ("b", [], 4),
        ("c", records[:3], None),
    ]:
        (tmp_path / name).write_text(
            json.dumps(file_records, indent=indent) + "\n", newline=line_end
        )
    df = read_as_large("customers", tmp_path)
    assert_same_rows(
        df, files.read_json_records(spark, str(tmp_path), FIELDS["customers"])
    )
    assert df.count() == len(records) + 3 and len(df.inputFiles()) > 3


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        ('[\n  {},\n  {"name', "never closed"),
        ("[\n  {},\n  {},", "never closed"),
        ('[{"customer_id": "C1"}, {"customer', "never closed"),
        ("[", "never closed"),
        ('[{}] {"name": "x"}', "MALFORMED"),
        ('[\n{"name" "x"}\n]', "MALFORMED"),
    ],
)
def test_malformed_second_json_file_raises(read_as_large, tmp_path, damaged, problem):
    (tmp_path / "a").write_text("[{}]")
    (tmp_path / "b").write_text(damaged)
    with pytest.raises(Exception, match=problem):
        read_as_large("customers", tmp_path)


def test_json_format_is_detected_per_file(read_as_large, tmp_path):
    flat_indented_json = '[\n  {"name": "a", "address":\n  {"city": "b"}\n  },\n  null,\n  {"name": "c"}\n]'
    (tmp_path / "a").write_text(flat_indented_json)
    (tmp_path / "b").write_text('{"name": "d"}\n\n{"name": "e"}\n')
    (tmp_path / "c").write_text('[{\n"name": "f"}, {\n"name": "g"}, null]')
    df = read_as_large("customers", tmp_path).select("row_number", "name")
    assert_same_rows(df, enumerate(["a", None, "c", "d", "e", "f", "g", None]))


@pytest.mark.parametrize("damaged", ['t|s=5" x|c=2|e=3|"p=cut', 't|s=5|c=2|e=3|"p=cut'])
def test_unclosed_quote_does_not_affect_other_records(read_as_large, tmp_path, damaged):
    valid_lines = [f"t|s|c|e|p={number}" for number in range(300)]
    (tmp_path / "log").write_text(
        "\n".join([damaged, *valid_lines, damaged, 't|s|c|e|"a\nb"', *valid_lines])
    )
    df = read_as_large("web_events", tmp_path)
    products = [f"p={number}" for number in range(300)]
    expected = ["p=cut", *products, "p=cut", "a\nb", *products]
    assert_same_rows(df.select("row_number", "product_field"), enumerate(expected))
    assert len(df.inputFiles()) > 1


def test_malformed_input_parses_identically_across_split_sizes(
    spark, configure, tmp_path
):
    fuzz_text = "".join(
        random.Random(1).choices(["a", "|", '"', "\n", '|"', '"\n'], k=4_000)
    )
    (tmp_path / "log").write_text(fuzz_text)
    reader_args = (spark, str(tmp_path), FIELDS["web_events"], "|", False)
    unsplit_rows = files.read_delimited(*reader_args).collect()
    configure({"spark.sql.files.maxPartitionBytes": "60"})
    assert_same_rows(files.read_delimited(*reader_args), unsplit_rows)
    assert len(unsplit_rows) > len(fuzz_text.split()) / 2


def test_line_endings_can_differ_between_files(read_as_large, tmp_path):
    (tmp_path / "a").write_bytes(b"t|s|c|e|0\r\nt|s|c|e|1\r\n")
    (tmp_path / "b").write_bytes(b"t|s|c|e|2\nt|s|c|e|3\n")
    df = read_as_large("web_events", tmp_path).select("row_number", "product_field")
    assert_same_rows(df, enumerate("0123"))


def test_cr_line_endings_require_explicit_line_end(spark, tmp_path):
    (tmp_path / "log").write_bytes(b"t|s|c|e|0\rt|s|c|e|1\r")
    reader_args = (spark, str(tmp_path), FIELDS["web_events"], "|", False)
    with pytest.raises(ValueError, match="line_end"):
        files.read_delimited(*reader_args)
    assert files.read_delimited(*reader_args, line_end="\r").count() == 2


def test_record_identical_to_header_is_preserved(spark, tmp_path):
    record = {name: name for name in FIELDS["returns"]}
    path = write_source_file(tmp_path / "returns.tsv", "returns", [record])
    assert_same_rows(
        files.read_source(spark, "returns", path), with_row_numbers([record])
    )


def test_columns_are_matched_by_header_name(spark, tmp_path):
    header = (
        "\ufefforder_date,note,currency,amount,quantity,product_id,customer_id,order_id"
    )
    path = tmp_path / "orders.csv.gz"
    path.write_bytes(
        gzip.compress(f"{header}\n4/3/2024,hi, usd,N/A,02,P1,,O1\n".encode())
    )
    expected = [(0, "O1", None, "P1", "02", None, " usd", "4/3/2024")]
    assert_same_rows(files.read_source(spark, "orders", str(path)), expected)


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "returns.tsv").write_text("return_id\torder_id\nR1\tO1\n")
    with pytest.raises(ValueError, match="reason"):
        files.read_source(spark, "returns", str(tmp_path))


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "a").write_text(
        "return_id\torder_id\treason\treturn_date\nR1\tO1\t\t\n"
    )
    (tmp_path / "b").write_text(
        "order_id\treturn_id\treason\treturn_date\nO2\tR2\t\t\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        files.read_source(spark, "returns", str(tmp_path))


def test_prices_are_numbers_or_null(spark, tmp_path):
    prices = {"0.1": 0.1, "-1e3": -1000.0, "NaN": None, "N/A": None, "": None}
    path = write_source_file(
        tmp_path / "p", "products", [make_product(unit_price=p) for p in prices]
    )
    df = files.read_source(spark, "products", path).orderBy("row_number")
    assert [row.unit_price for row in df.collect()] == list(prices.values())


def test_malformed_log_lines_do_not_fail_the_job(spark, tmp_path):
    (tmp_path / "log").write_text(
        " t |s=1|c= 2 |e|p=3=4\nNA|s=\nt|s=1|c=2|e=3|p=4|extra\n"
    )
    expected = [
        (0, " t ", "1", " 2", None, "3"),
        (1, None, "", None, None, None),
        (2, "t", "1", "2", "3", "4"),
    ]
    assert_same_rows(files.read_source(spark, "web_events", str(tmp_path)), expected)


@pytest.mark.parametrize("as_lines", [False, True])
def test_customers_are_flattened_with_raw_values_preserved(spark, tmp_path, as_lines):
    records = [
        make_customer(" c1", "N/A", name=""),
        {},
        {"address": {"country": "de", "city": "x\ny"}},
    ]
    content = (
        "\n".join(map(json.dumps, records))
        if as_lines
        else json.dumps(records, indent=1)
    )
    (tmp_path / "customers.json").write_text(content)
    expected = [
        (0, " c1", "", "ada@shop.example", "2023-01-01", "lum", "N/A", False),
        (1, *[None] * 7),
        (2, None, None, None, None, "x\ny", "de", None),
    ]
    assert_same_rows(files.read_source(spark, "customers", str(tmp_path)), expected)


def test_empty_latest_rate_sheet_does_not_fall_back_to_older_sheets(spark, tmp_path):
    old_sheet = make_rate_sheet("2024-01-01", EUR=1.1, NOK=None, XXX=float("nan"))
    new_sheet = make_rate_sheet("2024-02-01")
    for name, sheet in [("z", old_sheet), ("a", new_sheet)]:
        write_source_file(tmp_path / name, "exchange_rates", [sheet])
    history_df = explode_rates(files.read_rate_sheets(spark, str(tmp_path))).select(
        "currency", "rate"
    )
    assert_same_rows(history_df, [("EUR", 1.1), ("NOK", None), ("XXX", None)])
    assert files.read_source(spark, "exchange_rates", str(tmp_path)).count() == 0


def test_read_sources_returns_all_six_sources_even_when_some_are_empty(spark, tmp_path):
    source_dir = write_source_folder(
        tmp_path, orders=[make_order(), make_order()], customers=[]
    )
    expected = [
        ("orders", 2, 7),
        ("products", 1, 5),
        ("customers", 0, 7),
        ("returns", 0, 4),
        ("web_events", 0, 5),
        ("exchange_rates", 3, 3),
    ]
    assert_same_rows(
        files.source_shapes(files.read_sources(spark, source_dir)), expected
    )


def test_missing_source_raises(spark, tmp_path):
    write_source_file(tmp_path / "orders.csv", "orders", [make_order()])
    with pytest.raises(FileNotFoundError, match="web_events.log"):
        files.read_sources(spark, str(tmp_path))
