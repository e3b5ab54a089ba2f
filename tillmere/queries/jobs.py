"""Batch jobs that build, publish and maintain the silver and gold tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmere.functions.times import timestamp_literal
from tillmere.lake import Lake
from tillmere.operators import summary
from tillmere.operators.enrichment import with_order_date
from tillmere.plans import bronze, gold, merges, raw, refresh, serving, silver, upkeep
from tillmere.queries.dataset import Dataset
from tillmere.queries.sandbox import (
    GZIP_LANDING_OPTIONS,
    split_into_arrival_batches,
    create_gzip_sandbox,
    write_masters,
    write_orders,
    write_validated_silver,
    create_sandbox,
)
from tillmere.queries.steps import RUN_TIME
from tillmere.schemas import PUBLISHED_SUMMARY, SILVER_EVENTS
from tillmere.sources.json_files import read_json_parts
from tillmere.sources.scratch import materialize


def parquet_scan(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the extract's order lines from Parquet."""
    return Dataset(spark, extract_dir).orders


def parquet_overwrite(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the customer master twice and return the table, showing that overwrites are idempotent."""
    data, lake = create_sandbox(spark, extract_dir)
    lake.bronze_customers.replace(data.customers)
    lake.bronze_customers.replace(data.customers)
    return lake.bronze_customers.read(spark)


def build_silver(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rebuild `orders_enriched` from bronze CSV and return the stored order lines."""
    data, lake = create_gzip_sandbox(spark, extract_dir)
    silver.build_silver(lake, _prepare_bronze_csv(data, lake))
    return lake.orders_enriched.read(spark).drop("order_date")


def build_silver_validated(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rebuild the validated silver orders from bronze CSV and return them with their validation flags."""
    data, lake = create_gzip_sandbox(spark, extract_dir)
    silver.build_validated_silver(lake, _prepare_bronze_csv(data, lake))
    return lake.orders_validated.read(spark).drop("order_date")


def validate_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Split order lines into accepted and rejected tables and return the rejects with raw values and reasons."""
    data, lake = create_sandbox(spark, extract_dir)
    silver.validate_orders(lake, data.orders)
    return lake.orders_rejected.read(spark)


def build_silver_events(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rebuild the silver table of typed, deduplicated and enriched web events."""
    data, lake = create_sandbox(spark, extract_dir)
    silver.build_silver_events(lake, data.events, data.customers, data.products)
    leading_cols = ("event_id", "event_time", "event_date")
    return lake.events.read(spark).selectExpr(
        *leading_cols,
        *(name for name in SILVER_EVENTS.names if name not in leading_cols),
    )


def build_gold(
    spark: SparkSession, extract_dir: str, processed_at: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild `daily_sales_summary` from silver, publish it and return the stored summary."""
    data, lake = create_sandbox(spark, extract_dir)
    silver.build_silver(lake, data.bronze)
    gold.build_gold(spark, lake, processed_at)
    return lake.daily_sales_summary.read(spark).selectExpr(*PUBLISHED_SUMMARY.names)


def lake_full_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run a full refresh from raw uploads through to publishing and return the stored summary."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(lake.raw, data.uploads)
    write_masters(data, lake.raw)
    refresh.full_refresh(spark, lake)
    return gold.read_stored_summary(spark, lake)


def daily_category_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish the gold table of revenue by day, category and currency."""
    data, lake = create_sandbox(spark, extract_dir)
    write_validated_silver(data, lake)
    gold.build_category_revenue(spark, lake)
    return lake.daily_category_revenue.read(spark)


def customer_value(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish the gold table of each customer's lifetime value to date."""
    data, lake = create_sandbox(spark, extract_dir)
    write_validated_silver(data, lake)
    gold.build_customer_value(spark, lake)
    return lake.customer_value.read(spark)


def json_export(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the dashboard's JSON export as lines of text."""
    return spark.read.text(
        _build_lake_with_export(spark, extract_dir).summary_export
    ).toDF("json_line")


def json_parts_scan(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the dashboard's JSON export back using its declared schema."""
    export_path = _build_lake_with_export(spark, extract_dir).summary_export
    return read_json_parts(spark, export_path, PUBLISHED_SUMMARY).selectExpr(
        *PUBLISHED_SUMMARY.names
    )


def dashboard_feed(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the exported summary for the dashboard as typed rows, numbered in file order."""
    return serving.dashboard_feed(spark, _build_lake_with_export(spark, extract_dir))


def sales_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the dashboard's overall sales, order and unit totals."""
    return serving.dashboard_totals(spark, _build_lake_with_export(spark, extract_dir))


def sales_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the dashboard's seven-column report, with formatted counts and amounts."""
    return serving.dashboard_report(spark, _build_lake_with_export(spark, extract_dir))


def backfill_gold_dates(
    spark: SparkSession,
    extract_dir: str,
    last_build: datetime = datetime(2025, 3, 15, tzinfo=UTC),
    start: date = date(2025, 3, 8),
    end: date = date(2025, 3, 21),
) -> DataFrame:
    """Backfill `start` to `end` in a summary last built at `last_build` and return the full table."""
    data, lake = create_sandbox(spark, extract_dir)
    stale_summary = summary.daily_sales_summary(
        data.sales_of(
            data.orders.filter(f"landed_at < {timestamp_literal(last_build)}")
        )
    )
    lake.daily_sales_summary.replace(
        summary.with_processed_at(stale_summary, last_build)
    )
    gold.backfill_gold(lake, with_order_date(data.silver_sales), start, end)
    return gold.read_stored_summary(spark, lake)


def restate_gold(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Apply the product updates, rebuild silver and gold, and return the summary rows that changed."""
    data, lake = create_sandbox(spark, extract_dir)
    lake.daily_sales_summary.replace(
        summary.with_processed_at(summary.daily_sales_summary(data.silver_sales))
    )
    return refresh.restate_gold(lake, data.bronze, data.product_updates)


def merge_order_corrections(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Merge order lines batch by batch and return the latest record for each order and product."""
    data, lake = create_sandbox(spark, extract_dir)
    for batch_number, batch_df in enumerate(
        split_into_arrival_batches(data.orders), start=1
    ):
        merges.merge_order_lines(lake, batch_df, f"delivery-{batch_number}")
    return merges.latest_order_lines(spark, lake)


def upsert_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load the customer master, upsert its updates in arrival order and return the current customers."""
    data, lake = create_sandbox(spark, extract_dir)
    for batch_df in (
        data.customers,
        *split_into_arrival_batches(data.customer_updates),
    ):
        merges.upsert_customers(lake, batch_df)
    return merges.read_current_customers(spark, lake)


def customer_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of each customer's country, state and loyalty tier."""
    data, lake = create_sandbox(spark, extract_dir)
    silver.build_customer_history(lake, data.customers, data.customer_updates)
    return lake.customer_history.read(spark)


def purge_removed_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Purge deleted customers' PII from silver and return each order line's sales and customer columns."""
    data, lake = create_sandbox(spark, extract_dir)
    silver.build_silver(lake, data.bronze)
    upkeep.purge_customers(lake, data.customer_updates)
    sales_cols = (
        "order_id",
        "order_timestamp",
        "customer_id",
        "product_id",
        "line_total",
    )
    return lake.orders_enriched.read(spark).selectExpr(
        *sales_cols, *upkeep.PII_FIELDS, "loyalty_tier"
    )


def _prepare_bronze_csv(data: Dataset, lake: Lake) -> bronze.Bronze:
    write_orders(data, lake.bronze_files, **GZIP_LANDING_OPTIONS)
    write_masters(data, lake.bronze_files)
    return bronze.load_bronze(data.spark, lake)


def _build_lake_with_export(spark: SparkSession, extract_dir: str) -> Lake:
    data, lake = create_sandbox(spark, extract_dir)
    summary_df = summary.with_processed_at(
        summary.daily_sales_summary(data.silver_sales), RUN_TIME
    )
    gold.export_summary(lake, materialize(summary_df))
    return lake
