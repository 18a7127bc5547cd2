"""Lazy DataFrames for every dataset derived from one set of sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.dedup import first_per_key
from tillworks.operators.joins import semi_join
from tillworks.operators.rules import accepted, rejected_rows
from tillworks.plans import cleaning, features, star, validation
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.archive import Archive


class Shop:
    """Wires cleaning, validation and the star schema together over the six extracted sources.

    Nothing is computed or persisted here, and each source is accessed only when a result needs it.
    """

    def __init__(self, sources: Mapping[str, DataFrame], settings: Settings = DEFAULTS):
        self.sources = sources
        self.settings = settings

    @classmethod
    def from_archive(
        cls, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> Shop:
        return cls(Archive(spark, path), settings)

    def cleaned(self, source: str) -> DataFrame:
        """Return all rows of a source table with whitespace trimmed and case normalised."""
        df = cleaning.clean(self.sources[source], self.settings)
        return cleaning.with_event_time(df) if source == "web_events" else df

    def judged(self, source: str) -> DataFrame:
        """Validate a source table and return all cleaned rows with their `reject_reason`."""
        df = self.cleaned(source)
        if source == "orders":
            return validation.apply_order_rules(df, self.master, self.settings)
        if source == "web_events":
            return validation.validate_events(df, self.master, self.settings)
        if source == "products":
            return validation.validate_products(df, self.rates, self.settings)
        return validation.validate_required_fields(df, source, self.settings)

    def rejects(self, source: str) -> DataFrame:
        """Return the rows `judged` rejects, prefiltering so known-valid rows skip the joins."""
        if source == "orders":
            df = validation.prefilter_suspect_orders(
                self.cleaned(source), self.master, self.settings
            )
            return rejected_rows(
                validation.apply_order_rules(df, self.master, self.settings)
            )
        if source == "web_events":
            df = validation.prefilter_suspect_events(
                self.cleaned(source), self.master, self.settings
            )
            return rejected_rows(
                validation.validate_events(df, self.master, self.settings)
            )
        return rejected_rows(self.judged(source))

    @cached_property
    def rates(self) -> DataFrame:
        """The non-null exchange rates from the latest snapshot, in USD per currency unit."""
        return self.sources["exchange_rates"].filter(F.isnotnull("rate"))

    @cached_property
    def customers(self) -> DataFrame:
        """The rows of `dim_customers`, with their source position."""
        return star.enrich_customers(accepted(self.judged("customers")), self.settings)

    @cached_property
    def products(self) -> DataFrame:
        """The rows of `dim_products`, with their source position."""
        return star.enrich_products(accepted(self.judged("products")), self.settings)

    @cached_property
    def master(self) -> validation.MasterData:
        return validation.MasterData(self.customers, self.products, self.rates)

    @cached_property
    def returns(self) -> DataFrame:
        """The accepted returns."""
        return accepted(self.judged("returns"))

    @cached_property
    def web_events(self) -> DataFrame:
        """The accepted web events."""
        return semi_join(self.product_events, self.customers, "customer_id")

    @cached_property
    def complete_events(self) -> DataFrame:
        """Web events with all required fields, before customer and product foreign key checks."""
        events = self.cleaned("web_events")
        return accepted(
            validation.validate_required_fields(events, "web_events", self.settings)
        )

    @cached_property
    def product_events(self) -> DataFrame:
        """Web events filtered by every rule except the customer foreign key check.

        A downstream join to customers enforces that rule anyway, so skipping it saves a shuffle.
        """
        if not self.settings.check_event_products:
            return self.complete_events
        return semi_join(self.complete_events, self.products, "product_id")

    @cached_property
    def customer_events(self) -> DataFrame:
        """Web events filtered by every rule except the product check, for joining to products."""
        return semi_join(self.complete_events, self.customers, "customer_id")

    @cached_property
    def first_copies(self) -> DataFrame:
        """Cleaned orders deduplicated by ID, keeping the first occurrence even if it is invalid."""
        return first_per_key(self.cleaned("orders"), ["order_id"])

    @cached_property
    def order_verdicts(self) -> DataFrame:
        """The deduplicated orders with their `reject_reason`."""
        return validation.validate_deduplicated_orders(
            self.first_copies, self.master, self.settings
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The accepted orders, with typed columns and `amount_usd`."""
        return validation.accepted_orders(self.order_verdicts)

    @cached_property
    def sales(self) -> DataFrame:
        """The rows of `fact_sales`, with their source positions and the product's USD price."""
        flagged = star.flag_returned(self.first_copies, self.returns)
        return star.build_sales(flagged, self.master, self.settings)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """One row per accepted order and matching product listing."""
        return self.sales.select(*star.TABLES["fact_sales"])

    @cached_property
    def dim_customers(self) -> DataFrame:
        """One row per accepted customer record; duplicate IDs are preserved."""
        return self.customers.select(*star.TABLES["dim_customers"])

    @cached_property
    def dim_products(self) -> DataFrame:
        """One row per accepted product listing; duplicate IDs are preserved."""
        return self.products.select(*star.TABLES["dim_products"])

    def feature_customers(self, as_of: date) -> DataFrame:
        """Build one feature row per customer with a sale, with recency relative to `as_of`."""
        return features.customer_features(self.fact_sales, self.product_events, as_of)
