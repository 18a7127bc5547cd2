"""Business rules that can be configured without code changes."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

# Case normalisation for each column, applied in every source that contains it.
LETTER_CASE = {
    "upper": ("order_id", "customer_id", "product_id", "currency", "return_id"),
    "title": ("product_name", "category", "name", "city"),
    "lower": ("email", "event", "country"),
    "capitalize": ("reason",),
}

# Records missing any of these columns are rejected. The reject reason lists them in this order.
REQUIRED_COLUMNS = {
    "orders": ("order_id", "product_id", "order_date"),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "returns": ("order_id",),
}

# Maps lower-case country aliases to canonical names.
COUNTRIES = {
    "uk": "UK",
    "united kingdom": "UK",
    "usa": "USA",
    "u.s.a": "USA",
    "united states": "USA",
    "de": "Germany",
    "germany": "Germany",
    "in": "India",
    "india": "India",
}

# Accepted date formats for orders and returns. The first matching format is used.
DATE_LAYOUTS = ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y")


@dataclass(frozen=True)
class Settings:
    """Cleaning, validation and pricing rules.

    By default, revenue and price tiers are based on local-currency amounts, so reports aggregate
    mixed currencies. Set `revenue_base` to "amount_usd" and `tier_base` to "unit_price_usd" to
    compute both in USD. If `check_event_products` is False, web events that do not reference a
    known product, such as searches, are also accepted.
    """

    letter_case: Mapping[str, Sequence[str]] = field(default_factory=LETTER_CASE.copy)
    required_columns: Mapping[str, Sequence[str]] = field(
        default_factory=REQUIRED_COLUMNS.copy
    )
    countries: Mapping[str, str] = field(default_factory=COUNTRIES.copy)
    date_layouts: Sequence[str] = DATE_LAYOUTS
    discount_percent: float = 10
    medium_tier_from: float = 10
    high_tier_from: float = 100
    revenue_base: str = "amount"
    tier_base: str = "unit_price"
    check_event_products: bool = True

    def __post_init__(self) -> None:
        if unknown_styles := set(self.letter_case) - set(LETTER_CASE):
            raise ValueError(
                f"letter_case has unknown styles: {sorted(unknown_styles)}"
            )
        if self.revenue_base not in ("amount", "amount_usd"):
            raise ValueError("revenue_base must be 'amount' or 'amount_usd'")
        if self.tier_base not in ("unit_price", "unit_price_usd"):
            raise ValueError("tier_base must be 'unit_price' or 'unit_price_usd'")
        if self.medium_tier_from > self.high_tier_from:
            raise ValueError("medium_tier_from must not exceed high_tier_from")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a JSON file. Omitted fields and mapping keys keep their defaults."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        for name, default in vars(cls()).items():
            if isinstance(default, dict):
                overrides[name] = default | overrides.get(name, {})
        return cls(**overrides)


DEFAULTS = Settings()
