"""Individual transformation steps from raw data to the daily summary, each applied to a full table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmere.analytics.quality import union_dataset_reports
from tillmere.functions.columns import to_aliased_columns
from tillmere.operators import batches, dashboard, enrichment, summary, validation
from tillmere.queries.dataset import Dataset
from tillmere.schemas import ORDER_FIELDS

RUN_TIME = datetime(2025, 5, 1, 6, tzinfo=UTC)


def type_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cast each order line's timestamp, quantity and price. Unparseable values become null."""
    return enrichment.cast_orders(_read_order_fields(spark, extract_dir))


def type_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cast each product's price and active flag."""
    return enrichment.cast_products(Dataset(spark, extract_dir).products)


def line_total(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute each order line's total as quantity times the unit price paid."""
    orders_df = enrichment.with_line_total(type_orders(spark, extract_dir))
    return orders_df.selectExpr(
        "order_id", "product_id", "quantity", "order_unit_price", "line_total"
    )


def order_date(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Derive each order line's UTC date from its order timestamp."""
    orders_df = enrichment.with_order_date(type_orders(spark, extract_dir))
    return orders_df.selectExpr("order_id", "order_timestamp", "order_date")


def join_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Join each order line's keys to the attributes of every matching customer row."""
    data = Dataset(spark, extract_dir)
    return enrichment.join_customers(
        data.orders.selectExpr("customer_id", "order_id", "product_id"), data.customers
    )


def join_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Join each order line's keys to the typed attributes of every matching product row."""
    data = Dataset(spark, extract_dir)
    order_keys = data.orders.selectExpr("product_id", "order_id", "customer_id")
    return enrichment.join_products(order_keys, enrichment.cast_products(data.products))


def silver_projection(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the 22 silver columns for every order line without writing the table."""
    return Dataset(spark, extract_dir).silver_lines


def reject_missing_customer(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the order lines with a null or blank customer id."""
    return validation.reject_missing_customer(
        _read_order_fields(spark, extract_dir)
    ).rejected


def reject_negative_quantity(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the order lines with a negative quantity."""
    return validation.reject_negative_quantity(
        _read_order_fields(spark, extract_dir)
    ).rejected


def flag_unknown_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return all order lines, flagging those whose product is not in the catalogue."""
    data = Dataset(spark, extract_dir)
    return validation.flag_unknown_products(
        data.orders.selectExpr(*ORDER_FIELDS), data.products
    )


def standardize_timestamps(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Convert order, customer and event timestamps to UTC and report each one's source format."""
    data = Dataset(spark, extract_dir)
    raw_timestamps = {
        "raw_orders": data.orders.selectExpr(
            "order_id AS record_id", "order_timestamp AS raw_text"
        ),
        "raw_customers": data.customers.selectExpr("customer_id", "created_at"),
        "web_events": data.events.selectExpr("event_id", "event_timestamp"),
    }
    return validation.standardize_timestamps(
        union_dataset_reports(raw_timestamps), "raw_text"
    )


def coerce_measures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Coerce each order line's quantity and price to numbers, defaulting non-numeric values to 0."""
    measures = ["quantity", "unit_price"]
    order_lines = Dataset(spark, extract_dir).orders.selectExpr(
        "order_id", "product_id", *measures
    )
    return dashboard.coerce_measures(order_lines, measures, suffix="_value")


def batch_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Assign partition folder names, a batch id, a new order id and an ISO landing time to each incoming row."""
    return batches.assign_batch_keys(Dataset(spark, extract_dir).orders)


def daily_sales_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate orders, units and sales by day, channel, category and currency."""
    return summary.daily_sales_summary(Dataset(spark, extract_dir).silver_sales)


def distinct_order_count(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the exact distinct order count by channel and currency."""
    return _aggregate_by_channel_and_currency(spark, extract_dir, summary.ORDER_COUNT)


def sales_sums(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sum units and sales by channel and currency."""
    return _aggregate_by_channel_and_currency(spark, extract_dir, summary.SALES_SUMS)


def avg_line_total(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the average line total by channel and currency."""
    return _aggregate_by_channel_and_currency(
        spark, extract_dir, summary.AVG_LINE_TOTAL
    )


def stamp_processed_at(
    spark: SparkSession, extract_dir: str, processed_at: datetime = RUN_TIME
) -> DataFrame:
    """Add the `processed_at` run timestamp to every row of the daily summary."""
    return summary.with_processed_at(
        daily_sales_summary(spark, extract_dir), processed_at
    )


def sort_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sort the daily summary for publishing."""
    return summary.sort_summary(daily_sales_summary(spark, extract_dir))


def _read_order_fields(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Dataset(spark, extract_dir).orders.selectExpr(*ORDER_FIELDS)


def _aggregate_by_channel_and_currency(
    spark: SparkSession, extract_dir: str, measures: dict[str, str]
) -> DataFrame:
    return (
        Dataset(spark, extract_dir)
        .silver_sales.groupBy("channel", "order_currency")
        .agg(*to_aliased_columns(**measures))
    )
