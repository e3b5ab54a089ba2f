"""Ingest raw data into bronze as byte-for-byte copies or Parquet, and read the bronze tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmere.functions.columns import with_columns
from tillmere.functions.text import unescape_path
from tillmere.lake import BRONZE_COPY_FOLDER, Lake
from tillmere.plans.amendments import apply_customer_redactions, apply_product_updates
from tillmere.plans.raw import require_complete
from tillmere.schemas import COPY_MANIFEST, CUSTOMERS, ORDER_FIELDS, ORDERS, PRODUCTS
from tillmere.sources.csv_files import read_csv, read_dated_csv
from tillmere.sources.deliveries import (
    EVENT_FILES,
    screen_event_lines,
    screen_order_files,
)
from tillmere.sources.file_tree import copy_files, sync_files
from tillmere.sources.tables import create_empty_df

_ORDER_COLUMNS = (
    *ORDER_FIELDS,
    "make_date(year, month, day) AS folder_date",
    "source_file",
)


class Bronze(NamedTuple):
    """String-typed inputs to the silver layer. Orders also include `folder_date` and `source_file`."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    def amended(self, lake: Lake) -> "Bronze":
        """Return a copy with the lake's PII purges and product updates applied to the master data."""
        return Bronze(
            self.orders,
            apply_customer_redactions(lake, self.customers),
            apply_product_updates(lake, self.products),
        )


def copy_raw(spark: SparkSession, lake: Lake, only_changed: bool = False) -> DataFrame:
    """Copy the raw zone to bronze and return the saved manifest, with one row per file.

    All files are attempted and the manifest is written before any failure raises `TransferError`.
    With `only_changed`, the status distinguishes `added`, `replaced` and `unchanged` files.
    """
    manifest = lake.copy_manifest
    if only_changed:
        previous_df = (
            manifest.read(spark)
            if manifest.is_whole(spark)
            else create_empty_df(spark, manifest.schema)
        )
        results_df = sync_files(lake.raw, lake.bronze_files, previous_df)
    else:
        results_df = copy_files(spark, lake.raw, lake.bronze_files)
    manifest.replace(
        with_columns(
            results_df, target_path=f"'{BRONZE_COPY_FOLDER}/' || relative_path"
        )
    )
    return require_complete(manifest.read(spark).select(*COPY_MANIFEST.names))


def convert_csv(spark: SparkSession, lake: Lake) -> None:
    """Convert raw orders and master data to bronze Parquet, preserving each order's raw values and lineage."""
    orders = screen_order_files(spark, lake.raw)
    lake.bronze_orders.replace(orders.rows)
    lake.order_quarantine.replace(orders.set_aside)
    lake.bronze_customers.replace(
        read_csv(spark, f"{lake.raw}/customers", CUSTOMERS, lake.multiline_csv)
    )
    lake.bronze_products.replace(
        read_csv(spark, f"{lake.raw}/products", PRODUCTS, lake.multiline_csv)
    )


def convert_events(spark: SparkSession, lake: Lake) -> None:
    """Convert raw clickstream files into one bronze Parquet table, quarantining malformed lines."""
    events = screen_event_lines(EVENT_FILES.lines(spark, lake.raw), parse_once=True)
    lake.bronze_events.replace(events.rows)
    lake.event_quarantine.replace(events.set_aside)


def read_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    orders_path = f"{lake.bronze_files}/orders"
    orders_df = read_dated_csv(
        spark, orders_path, ORDERS, multiline=lake.multiline_csv, gzip=lake.gzip_files
    )
    source_file = unescape_path("substring_index(_metadata.file_path, '/', -5)")
    return with_columns(orders_df, source_file=source_file).selectExpr(*_ORDER_COLUMNS)


def read_customers(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_csv(
        spark,
        f"{lake.bronze_files}/customers",
        CUSTOMERS,
        lake.multiline_csv,
        lake.gzip_files,
    )


def read_products(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_csv(
        spark,
        f"{lake.bronze_files}/products",
        PRODUCTS,
        lake.multiline_csv,
        lake.gzip_files,
    )


def load_bronze(spark: SparkSession, lake: Lake) -> Bronze:
    """Load the three bronze tables in the lake's format. The `screened` format also overwrites the order quarantine."""
    if lake.bronze_format == "parquet":
        orders_df = lake.bronze_orders.read(spark).selectExpr(*_ORDER_COLUMNS)
        return Bronze(
            orders_df,
            lake.bronze_customers.read(spark),
            lake.bronze_products.read(spark),
        )
    if lake.bronze_format == "screened":
        screened = screen_order_files(spark, lake.bronze_files)
        lake.order_quarantine.replace(screened.set_aside)
        orders_df = screened.rows.selectExpr(*_ORDER_COLUMNS)
    else:
        orders_df = read_orders(spark, lake)
    return Bronze(orders_df, read_customers(spark, lake), read_products(spark, lake))
