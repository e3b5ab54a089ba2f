"""Operational commands for the data lake. `cli` exposes each function as a command."""

from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillmere import schemas
from tillmere.analytics.sketches import daily_sketches
from tillmere.functions.times import timestamp_literal
from tillmere.lake import ZONES, Lake
from tillmere.operators.batches import generate_synthetic_orders
from tillmere.operators.enrichment import enrich_orders, with_order_date
from tillmere.operators.validation import get_accepted_lines
from tillmere.plans import bronze, gold, merges, raw, serving, silver, upkeep
from tillmere.plans.refresh import full_refresh, restate_gold
from tillmere.sources.csv_files import read_csv
from tillmere.sources.extract import Extract, read_delivered
from tillmere.sources.file_tree import file_inventory
from tillmere.streaming import clickstream, conversions, customer_value, sales, visits
from tillmere.streaming.arrivals import POLL_INTERVAL, run_available_now

STREAMS = {
    "silver": sales.follow_silver,
    "gold": sales.follow_gold,
    "validation": sales.follow_validation,
    "quarantine": sales.follow_quarantine,
    "customer-value": customer_value.follow_customer_value,
    "events": clickstream.follow_events,
    "traffic": clickstream.follow_hourly_traffic,
    "visits": visits.follow_visits,
    "conversions": conversions.follow_conversions,
}
DASHBOARD_VIEWS = {
    "feed": serving.dashboard_feed,
    "report": serving.dashboard_report,
    "totals": serving.dashboard_totals,
}


def upload(spark: SparkSession, lake: Lake, folder: str) -> DataFrame:
    """Upload a folder of source files to the raw zone, overwriting files with the same name."""
    return raw.upload_folder(spark, lake.raw, folder)


def ingest_upload_table(spark: SparkSession, lake: Lake, uploads: str) -> DataFrame:
    """Write the files in a Parquet uploads table (upload_id, file_path, uploaded_at, file_bytes) to the raw zone."""
    return raw.upload_files(
        lake.raw, spark.read.schema(schemas.UPLOADS).parquet(uploads)
    )


def land_orders(spark: SparkSession, lake: Lake, orders: str) -> None:
    """Append a Parquet table of orders to the raw zone as CSV, partitioned by landed_at date (today if null)."""
    orders_df = read_delivered(spark, orders, schemas.LANDED_ORDERS)
    raw.land_orders(
        lake.raw,
        orders_df,
        f"coalesce(landed_at, {timestamp_literal(datetime.now(UTC))})",
    )


def generate_orders(
    spark: SparkSession, lake: Lake, rows: int = 5, seed: int | None = None
) -> None:
    """Generate synthetic orders from the raw master data and write them to today's raw partition."""
    now = datetime.now(UTC)
    customers_df = read_csv(spark, f"{lake.raw}/customers", schemas.CUSTOMERS)
    products_df = read_csv(spark, f"{lake.raw}/products", schemas.PRODUCTS)
    orders_df = generate_synthetic_orders(
        customers_df, products_df, rows, now, now.microsecond if seed is None else seed
    )
    raw.land_orders(lake.raw, orders_df, timestamp_literal(now))


def inventory(
    spark: SparkSession, lake: Lake, zone: Literal[*ZONES] = "raw"
) -> DataFrame:
    """List every file in a zone with its folder, name and size."""
    return file_inventory(spark, getattr(lake, zone))


def audit_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Check each raw order file for header changes, field count mismatches and duplicate deliveries."""
    return raw.audit_orders(spark, lake.raw)


def audit_events(spark: SparkSession, lake: Lake) -> DataFrame:
    """List the keys and value types in the raw event files, and when each was first seen."""
    return raw.audit_events(spark, lake.raw)


def copy_bronze(
    spark: SparkSession, lake: Lake, only_changed: bool = False
) -> DataFrame:
    """Copy raw files to bronze byte for byte, optionally limited to new and changed files."""
    return bronze.copy_raw(spark, lake, only_changed)


def convert_bronze(spark: SparkSession, lake: Lake) -> None:
    """Convert the raw CSV and JSON Lines files to bronze Parquet, quarantining malformed input."""
    bronze.convert_csv(spark, lake)
    bronze.convert_events(spark, lake)


def compact(spark: SparkSession, lake: Lake) -> None:
    """Compact the bronze orders into fewer Parquet files, partitioned by order date."""
    upkeep.compact_orders(lake, bronze.load_bronze(spark, lake).orders)


def validate_orders(spark: SparkSession, lake: Lake) -> None:
    """Split the bronze orders into orders_accepted and orders_rejected."""
    silver.validate_orders(lake, bronze.load_bronze(spark, lake).orders)


def build_silver(spark: SparkSession, lake: Lake, strict: bool = False) -> None:
    """Rebuild orders_enriched from bronze. With --strict, an unparseable value fails the run."""
    silver.build_silver(lake, bronze.load_bronze(spark, lake), strict)


def build_validated(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the validated orders_enriched table and write invalid lines to orders_rejected."""
    silver.build_validated_silver(lake, bronze.load_bronze(spark, lake))


def build_events(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the silver web events from the bronze Parquet tables."""
    bronze_tables = Extract(spark, lake.bronze)
    silver.build_silver_events(
        lake, bronze_tables.events, bronze_tables.customers, bronze_tables.products
    )


def build_gold(
    spark: SparkSession, lake: Lake, processed_at: datetime | None = None
) -> None:
    """Rebuild daily_sales_summary from silver and publish it as Parquet and JSON."""
    gold.build_gold(spark, lake, processed_at)


def build_marts(spark: SparkSession, lake: Lake) -> None:
    """Rebuild daily_category_revenue and customer_value from validated silver."""
    gold.build_category_revenue(spark, lake)
    gold.build_customer_value(spark, lake)


def build_sketches(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the daily sketches of distinct orders and customers."""
    lake.daily_sketches.replace(
        daily_sketches(get_accepted_lines(bronze.load_bronze(spark, lake).orders))
    )


def refresh(
    spark: SparkSession, lake: Lake, processed_at: datetime | None = None
) -> None:
    """Run a full refresh: copy raw to bronze, rebuild silver and publish gold."""
    full_refresh(spark, lake, processed_at)


def backfill(
    spark: SparkSession,
    lake: Lake,
    start: date,
    end: date,
    lines: Literal["silver", "live", "bronze"] = "silver",
) -> None:
    """Recompute a date range in the daily summary, leaving other dates unchanged.

    The batch and live silver sources are pruned to the requested dates. Use the bronze source if
    late-arriving files have not reached silver yet; this scans all bronze partitions.
    """
    if lines == "bronze":
        orders_df = with_order_date(
            enrich_orders(*bronze.load_bronze(spark, lake).amended(lake))
        )
    else:
        orders_df = (
            lake.live_orders if lines == "live" else lake.orders_enriched
        ).read(spark)
    gold.backfill_gold(lake, orders_df, start, end)


def restate(spark: SparkSession, lake: Lake, updates: str) -> DataFrame:
    """Apply a Parquet table of product updates, rebuild silver and gold, and report the differences."""
    updates_df = read_delivered(spark, updates, schemas.PRODUCT_UPDATES)
    return restate_gold(lake, bronze.load_bronze(spark, lake), updates_df)


def merge_orders(spark: SparkSession, lake: Lake, orders: str, delivery: str) -> None:
    """Upsert a named Parquet delivery of new and corrected order lines into order_lines_latest."""
    merges.merge_order_lines(
        lake, read_delivered(spark, orders, schemas.LANDED_ORDERS), delivery
    )


def upsert_customers(
    spark: SparkSession, lake: Lake, updates: str | None = None
) -> None:
    """Upsert the current customers from a Parquet table of updates, or from the bronze master if none is given."""
    if updates:
        merges.upsert_customers(
            lake, read_delivered(spark, updates, schemas.CUSTOMER_UPDATES)
        )
    else:
        merges.upsert_customers(lake, bronze.read_customers(spark, lake))


def compact_merged_tables(spark: SparkSession, lake: Lake) -> None:
    """Fold the deliveries of merge-orders and upsert-customers into their tables."""
    merges.compact_merged(spark, lake)


def build_history(spark: SparkSession, lake: Lake, updates: str) -> None:
    """Rebuild the customer history from the bronze master and a Parquet table of all updates."""
    updates_df = read_delivered(spark, updates, schemas.CUSTOMER_UPDATES)
    silver.build_customer_history(lake, bronze.read_customers(spark, lake), updates_df)


def purge(spark: SparkSession, lake: Lake, updates: str) -> None:
    """Erase deleted customers' names and addresses from both orders_enriched tables and from future builds."""
    upkeep.purge_customers(
        lake, read_delivered(spark, updates, schemas.CUSTOMER_UPDATES)
    )


def dashboard(
    spark: SparkSession, lake: Lake, view: Literal[*DASHBOARD_VIEWS] = "report"
) -> DataFrame:
    """Show a dashboard view of the published summary."""
    return DASHBOARD_VIEWS[view](spark, lake)


def stream(
    spark: SparkSession,
    lake: Lake,
    jobs: list[Literal[*STREAMS]],
    keep_running: bool = False,
) -> None:
    """Process the available bronze files and stop, or keep polling for new files every 30 seconds."""
    stream_jobs = [
        start_stream for name, start_stream in STREAMS.items() if name in jobs
    ]
    if not keep_running:
        run_available_now(spark, lake, *stream_jobs)
        return
    for start_stream in stream_jobs:
        start_stream(spark, lake, every=POLL_INTERVAL)
    spark.streams.awaitAnyTermination()
