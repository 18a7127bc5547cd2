"""Raw schemas for each source.

Fields that may contain dirty data are declared as strings, so invalid values reach their validation
rules instead of being nulled or coerced by the reader.
"""

from __future__ import annotations

from collections.abc import Mapping

FIELDS = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "string",
        "amount": "string",
        "currency": "string",
        "order_date": "string",
    },
    "products": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_price": "double",
        "currency": "string",
    },
    "customers": {
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "signup_date": "string",
        "address": "struct<city:string,country:string>",
        "is_premium": "boolean",
    },
    "returns": {
        "return_id": "string",
        "order_id": "string",
        "reason": "string",
        "return_date": "string",
    },
    "web_events": {
        "logged_at": "string",
        "session_field": "string",
        "customer_field": "string",
        "event_field": "string",
        "product_field": "string",
    },
    "exchange_rates": {
        "as_of": "string",
        "base": "string",
        "rates": "map<string,double>",
    },
}

CUSTOMER_EDIT_FIELDS = {
    "edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "edit_kind": "string",
    **FIELDS["customers"],
}

# Columns of each record source after extraction, excluding the sequence number.
COLUMNS = {
    "orders": tuple(FIELDS["orders"]),
    "products": tuple(FIELDS["products"]),
    "customers": (
        "customer_id",
        "name",
        "email",
        "signup_date",
        "city",
        "country",
        "is_premium",
    ),
    "returns": tuple(FIELDS["returns"]),
    "web_events": ("timestamp", "session", "customer_id", "event", "product_id"),
}

SOURCES = tuple(FIELDS)
RECORD_SOURCES = tuple(COLUMNS)


def ddl(fields: Mapping[str, str]) -> str:
    """Format fields as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


def archived_schema(source: str) -> str:
    """Return a source's Parquet schema. Record sources include a unique, arrival-ordered `seq`."""
    seq_field = {"seq": "bigint"} if source in RECORD_SOURCES else {}
    return ddl(seq_field | FIELDS[source])
