"""Streaming queries that replay an extract in arrival order.

Each stream stops after every arrival batch and restarts from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmere.lake import Lake
from tillmere.plans import gold, raw, serving
from tillmere.queries.sandbox import (
    GZIP_LANDING_OPTIONS,
    split_into_arrival_batches,
    create_gzip_sandbox,
    land_events,
    write_masters,
    create_sandbox,
)
from tillmere.schemas import ORDER_FIELDS
from tillmere.sources.file_tree import get_latest_uploads
from tillmere.streaming import clickstream, conversions, customer_value, sales, visits
from tillmere.streaming.arrivals import StreamStarter, run_available_now


def incremental_silver(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stream each order file into silver exactly once and return the stored order lines."""
    return (
        _replay_orders(spark, extract_dir, sales.follow_silver)
        .live_orders.read(spark)
        .drop("order_date")
    )


def incremental_gold(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Update the daily summary and its export as order files land and return the final summary."""
    return gold.read_stored_summary(
        spark,
        _replay_orders(spark, extract_dir, sales.follow_silver, sales.follow_gold),
    )


def stream_sales_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish the dashboard totals after each batch and return the latest published totals."""
    return serving.published_totals(
        spark,
        _replay_orders(spark, extract_dir, sales.follow_silver, sales.follow_gold),
    )


def stream_validate_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Validate order files as they land and return the union of accepted and rejected rows."""
    lake = _replay_orders(spark, extract_dir, sales.follow_validation)
    accepted, rejected = (
        table.read_or_empty(spark).selectExpr(
            *ORDER_FIELDS,
            f"'{outcome}' AS outcome",
            "reasons",
            "unknown_product",
            "invalid_timestamp",
        )
        for outcome, table in (
            ("accepted", lake.live_accepted),
            ("rejected", lake.live_rejected),
        )
    )
    return accepted.union(rejected)


def stream_customer_value(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Update customer lifetime value as order files land and return the final table."""
    lake = _replay_orders(spark, extract_dir, customer_value.follow_customer_value)
    return lake.live_value.read(spark).drop("bucket")


def stream_event_ingest(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Ingest the uploaded clickstream files as a stream and return the deduplicated events."""
    data, lake = create_sandbox(spark, extract_dir)
    # The streaming file source assumes immutable files, so replay only the latest upload for each path.
    latest_uploads = get_latest_uploads(data.uploads).filter(
        "startswith(relative_path, 'web_events/')"
    )
    for uploads in split_into_arrival_batches(latest_uploads, "uploaded_at"):
        raw.store_files(lake.bronze_files, uploads)
        run_available_now(spark, lake, clickstream.follow_events)
    return lake.live_events.read(spark).drop("event_date")


def stream_hourly_traffic(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Incrementally update hourly event and session counts and return the final table."""
    lake = _replay_events(spark, extract_dir, clickstream.follow_hourly_traffic)
    return lake.hourly_traffic.read(spark).drop("event_date")


def stream_customer_visits(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sessionize each customer's streamed events into visits and return the final table."""
    lake = _replay_events(spark, extract_dir, visits.follow_visits)
    return lake.customer_visits.read(spark).drop("start_date")


def stream_cart_to_order(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Join streamed add-to-cart events with streamed orders and return those that converted within an hour."""
    data, lake = create_gzip_sandbox(spark, extract_dir)
    for events, orders in zip(
        split_into_arrival_batches(data.events),
        split_into_arrival_batches(data.orders),
        strict=True,
    ):
        land_events(lake.bronze_files, events, **GZIP_LANDING_OPTIONS)
        raw.land_orders(lake.bronze_files, orders, **GZIP_LANDING_OPTIONS)
        run_available_now(spark, lake, conversions.follow_conversions)
    return lake.cart_conversions.read(spark).drop("day")


def _replay_orders(
    spark: SparkSession, extract_dir: str, *followers: StreamStarter
) -> Lake:
    data, lake = create_gzip_sandbox(spark, extract_dir)
    write_masters(data, lake.bronze_files)
    for orders in split_into_arrival_batches(data.orders):
        raw.land_orders(lake.bronze_files, orders, **GZIP_LANDING_OPTIONS)
        run_available_now(spark, lake, *followers)
    return lake


def _replay_events(
    spark: SparkSession, extract_dir: str, follow: StreamStarter
) -> Lake:
    data, lake = create_gzip_sandbox(spark, extract_dir)
    for events in split_into_arrival_batches(data.events):
        land_events(lake.bronze_files, events, **GZIP_LANDING_OPTIONS)
        run_available_now(spark, lake, follow)
    return lake
