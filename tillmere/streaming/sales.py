"""Incremental updates to silver, the daily summary and the dashboard as order files land."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.typed import read_time
from tillmere.lake import Lake
from tillmere.operators.enrichment import enrich_orders, with_order_date
from tillmere.operators.summary import (
    AVG_LINE_TOTAL_TEMPLATE,
    SALES_SUMS,
    SUMMARY_KEYS,
    with_processed_at,
)
from tillmere.operators.validation import flag_unknown_products, with_rejection_reasons
from tillmere.plans.amendments import apply_customer_redactions, apply_product_updates
from tillmere.plans.bronze import read_customers, read_products
from tillmere.plans.gold import export_summary
from tillmere.sources.scratch import materialize, materialize_measured
from tillmere.streaming.arrivals import (
    start_append_query,
    file_stream_reader,
    start_foreach_batch_query,
    order_stream,
    screened_order_stream,
)
from tillmere.streaming.ledgers import record_first_seen


def follow_silver(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append the lines of each new order file to the live silver table, exactly once.

    Master tables are read once, so restart the stream after one changes. Existing lines keep their old attributes.
    """
    customers = materialize(
        apply_customer_redactions(lake, read_customers(spark, lake))
    )
    products = materialize(apply_product_updates(lake, read_products(spark, lake)))
    lines = enrich_orders(order_stream(spark, lake), customers, products, by_date=True)
    return start_append_query(
        lake.live_orders,
        with_order_date(lines),
        lake.stream_checkpoint("silver"),
        every,
        gather=False,
    )


def follow_quarantine(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Quarantine what file screening excludes from the streams: invalid headers and rows with the wrong field count."""
    quarantined = screened_order_stream(spark, lake).set_aside
    return start_append_query(
        lake.live_order_quarantine,
        quarantined,
        lake.stream_checkpoint("quarantine"),
        every,
    )


def follow_gold(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Stream from the live silver table to update the daily summary, its export and the headline totals."""
    silver = lake.live_orders
    lines = (
        file_stream_reader(spark, silver.path)
        .schema(silver.schema)
        .parquet(silver.path)
    )
    journals = lake.summary_ledger, lake.sales_sums
    return start_foreach_batch_query(
        lake, "gold", lines, partial(add_to_gold, lake), every, *journals
    )


def add_to_gold(lake: Lake, lines: DataFrame, batch: int) -> None:
    """Add new silver lines to the running totals and publish the affected dates, without rereading earlier lines."""
    spark = lines.sparkSession
    gold = lake.daily_sales_summary
    order_totals = lines.groupBy(*SUMMARY_KEYS, "order_id").agg(
        *to_aliased_columns(**SALES_SUMS, priced_lines="count(line_total)")
    )
    orders, metrics = materialize_measured(
        order_totals, dates=f"collect_set({gold.partition_name})"
    )
    orders_with_id = orders.filter("order_id IS NOT NULL")
    new_orders = record_first_seen(
        lake.summary_ledger, orders_with_id, batch, rising="order_id", prepared=True
    )
    deltas = with_columns(orders, order_count="0L").unionByName(
        with_columns(new_orders, order_count="1L"), True
    )
    lake.sales_sums.append(lake.sales_sums.fold(deltas.drop("order_id")), batch)

    avg_expr = AVG_LINE_TOTAL_TEMPLATE.format(sales="gross_sales", lines="priced_lines")
    updated_summary = with_columns(
        lake.sales_sums.read(spark, metrics["dates"]), avg_line_total=avg_expr
    )
    gold.replace_folders(with_processed_at(updated_summary))
    export_summary(lake, materialize(gold.read(spark)), with_totals=True)


def follow_validation(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Route each order line, as raw strings plus validation flags, to the accepted table or to quarantine."""
    product_ids = materialize(
        apply_product_updates(lake, read_products(spark, lake)).select("product_id")
    )

    def validate_and_route(orders: DataFrame, batch: int) -> None:
        validated = flag_unknown_products(with_rejection_reasons(orders), product_ids)
        flagged = with_columns(
            validated, invalid_timestamp=f"{read_time('order_timestamp')} IS NULL"
        )
        lake.live_accepted.replace_folders(
            flagged.filter("reasons IS NULL"), batch=batch
        )
        lake.live_rejected.replace_folders(
            flagged.filter("reasons IS NOT NULL"), batch=batch
        )

    return start_foreach_batch_query(
        lake, "validation", order_stream(spark, lake), validate_and_route, every
    )
