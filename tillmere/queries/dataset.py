"""Order line and event DataFrames derived from an extract, used as inputs to most queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillmere.operators.enrichment import (
    CUSTOMER_ATTRIBUTES,
    enrich_accepted,
    enrich_orders,
)
from tillmere.operators.events import clean_events
from tillmere.operators.masters import build_duplicate_key_placeholders
from tillmere.operators.validation import get_accepted_lines
from tillmere.plans.bronze import Bronze
from tillmere.session import get_broadcast_threshold
from tillmere.sources import storage
from tillmere.sources.extract import Extract


class Dataset(Extract):
    @property
    def bronze(self) -> Bronze:
        return Bronze(self.orders, self.customers, self.products)

    @property
    def silver_lines(self) -> DataFrame:
        return enrich_orders(*self.bronze)

    @property
    def accepted(self) -> DataFrame:
        return get_accepted_lines(self.orders)

    @property
    def validated(self) -> DataFrame:
        return enrich_accepted(self.accepted, self.customers, self.products)

    @property
    def silver_sales(self) -> DataFrame:
        """Silver order lines without customer attributes, avoiding a shuffle when the customer table is large."""
        return self.sales_of(self.orders)

    @property
    def validated_sales(self) -> DataFrame:
        return enrich_accepted(
            self.accepted, self._customers_for_sales, self.products
        ).drop(*CUSTOMER_ATTRIBUTES)

    @property
    def clean_events(self) -> DataFrame:
        return clean_events(self.events)

    def sales_of(self, orders_df: DataFrame) -> DataFrame:
        return enrich_orders(orders_df, self._customers_for_sales, self.products).drop(
            *CUSTOMER_ATTRIBUTES
        )

    @cached_property
    def _customers_for_sales(self) -> DataFrame:
        size_bytes = storage.total_size(self.spark, self.path_of("raw_customers"))
        return (
            self.customers
            if size_bytes <= get_broadcast_threshold(self.spark)
            else build_duplicate_key_placeholders(self.customers, "customer_id")
        )
