"""Compare each query with its SQL equivalent in DuckDB, where one exists."""

from __future__ import annotations

import inspect
import shutil

import pyarrow.parquet as pq
import pytest

from tests.build import (
    make_customer,
    make_customer_edit,
    make_event,
    make_order,
    make_product,
    make_return,
    make_rate_sheet,
    write_archive,
)
from tillworks.queries.catalogue import all_queries
from tillworks.queries.statements import statement
from tillworks.sources.archive import COLLECTOR_LOGS, TABLES

# Synthetic rows added to the sample data to cover edge cases it lacks.
EDGE_CASE_ROWS = {
    "customers": [
        make_customer(),
        make_customer(),
        make_customer(" c1", "DE", name="\x1fa  o'vex\u3000", is_premium=None),
        make_customer(" ", None, address=None, email=""),
        make_customer("N/A"),
        {},
    ],
    "products": [
        make_product(category=None),
        make_product(unit_price=float("nan"), currency="eur"),
        make_product("\t", category=" ", unit_price=10.0),
        {},
    ],
    "orders": [
        make_order(seq=-(2**63), quantity=str(2**63 - 1)),
        make_order(
            "O2", seq=2**63 - 1, customer_id=" ", product_id="\xa0", amount="-0"
        ),
        make_order('"O,3"\n|\\', quantity=None, amount=".005", order_date="1/1/2019"),
        make_order("😀", order_date="2030-2-28", currency="INR"),
        make_order("\uff5e", amount="1e9"),
        make_order("O4", customer_id="N/A"),
        make_order("O4"),
        {},
        {},
    ],
    "returns": [
        make_return(reason=None),
        make_return(),
        make_return("o2", reason=" "),
        make_return(" "),
        {},
        {},
    ],
    "web_events": [
        *[
            make_event("add_to_cart", session, " ", product_id)
            for session in ("", "x")
            for product_id in ("", "P1")
        ],
        make_event("purchase", "x", at="2024-03-05T23:59:59"),
        make_event("purchase", "X", at="2024-03-06T00:00:00"),
        make_event("purchase", None, at="2024-03-10T02:30:00"),
        make_event(None, "", "N/A"),
        {},
        {},
    ],
    "exchange_rates": [
        make_rate_sheet("2019-01-01", USD=float("nan")),
        {"as_of": "2024-06-06"},
    ],
}
EDGE_CASE_EDITS = [
    make_customer_edit(-1, "insert", "", 1),
    make_customer_edit(0, "delete", "C1", 1),
    {"edit_id": 1},
]


@pytest.fixture(scope="module")
def archive(spark, data_dir, tmp_path_factory) -> str:
    def read_sample(table: str) -> list[dict]:
        return pq.read_table(data_dir / "sf0.001" / f"{table}.parquet").to_pylist()

    records = {
        source: rows + read_sample(TABLES[source])
        for source, rows in EDGE_CASE_ROWS.items()
    }
    edits = EDGE_CASE_EDITS + read_sample("customer_edits")
    archive_dir = write_archive(tmp_path_factory.mktemp("archive"), edits, **records)
    for log in COLLECTOR_LOGS.values():
        shutil.copyfile(
            data_dir / "sf0.001" / f"{log}.parquet", f"{archive_dir}/{log}.parquet"
        )
    return archive_dir


def test_every_query_takes_settings():
    assert all(
        "settings" in inspect.signature(q).parameters for q in all_queries().values()
    )
