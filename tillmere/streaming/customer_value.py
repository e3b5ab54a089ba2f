"""Incremental updates to customer lifetime value as order files land."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmere.functions.columns import (
    hash_bucket,
    cast_money,
    to_aliased_columns,
    with_columns,
)
from tillmere.lake import Lake
from tillmere.operators.masters import count_duplicate_keys
from tillmere.operators.validation import get_accepted_lines
from tillmere.plans.amendments import apply_product_updates
from tillmere.plans.bronze import read_customers, read_products
from tillmere.sources.scratch import materialize
from tillmere.streaming.arrivals import start_foreach_batch_query, order_stream
from tillmere.streaming.ledgers import record_first_seen


def follow_customer_value(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the per-customer totals without rereading earlier lines or totals.

    The master tables are read once at startup, only to find duplicate keys, which fan out order lines.
    """
    customer_copies = materialize(
        count_duplicate_keys(read_customers(spark, lake), "customer_id")
    )
    product_copies = materialize(
        count_duplicate_keys(
            apply_product_updates(lake, read_products(spark, lake)), "product_id"
        )
    )
    process_batch = partial(
        add_to_customer_value, lake, customer_copies, product_copies
    )
    journals = lake.counted_orders, lake.live_value
    return start_foreach_batch_query(
        lake,
        "customer_value",
        order_stream(spark, lake),
        process_batch,
        every,
        *journals
    )


def add_to_customer_value(
    lake: Lake,
    customer_copies: DataFrame,
    product_copies: DataFrame,
    arrival: DataFrame,
    batch: int,
) -> None:
    lines = _multiplied(
        with_columns(
            get_accepted_lines(arrival),
            units_sold="quantity",
            lifetime_value="line_total",
        ),
        product_copies,
        "product_id",
    )
    order_totals = lines.groupBy("customer_id", "order_currency", "order_id").agg(
        *to_aliased_columns(
            order_count="0L",
            units_sold="sum(units_sold)",
            lifetime_value="sum(lifetime_value)",
            first_order_at="min(order_timestamp)",
            last_order_at="max(order_timestamp)",
        )
    )
    orders = materialize(
        with_columns(order_totals, bucket=hash_bucket("customer_id", lake.key_buckets))
    )
    new_orders = record_first_seen(
        lake.counted_orders,
        orders.filter("order_id IS NOT NULL"),
        batch,
        rising="order_id",
    )
    deltas = orders.unionByName(
        with_columns(new_orders, order_count="1L"), allowMissingColumns=True
    ).drop("order_id")
    # Join customers last, once even the skewed guest account is aggregated to one row per currency.
    lake.live_value.append(
        _multiplied(lake.live_value.fold(deltas), customer_copies, "customer_id"), batch
    )


def _multiplied(rows: DataFrame, copies: DataFrame, key: str) -> DataFrame:
    return with_columns(
        rows.join(copies, key, "left"),
        units_sold="units_sold * coalesce(copies, 1)",
        lifetime_value=cast_money("lifetime_value * coalesce(copies, 1)"),
    )
