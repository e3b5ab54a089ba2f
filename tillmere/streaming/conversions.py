"""Conversion tracking that matches streamed cart additions to streamed orders."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import add_duration, utc_date
from tillmere.lake import Lake
from tillmere.operators.as_of import as_of_join
from tillmere.operators.events import with_event_time
from tillmere.operators.keyed import filter_possible_matches
from tillmere.operators.validation import get_accepted_lines, filter_timestamped_lines
from tillmere.sources.scratch import materialize
from tillmere.streaming.arrivals import (
    event_stream,
    start_foreach_batch_query,
    order_stream,
)

CONVERSION_WINDOW = timedelta(minutes=60)

_MATCH_KEYS = ["customer_id", "product_id", "day"]


def follow_conversions(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the cart additions that converted to an order within an hour.

    Either side may arrive arbitrarily late. A stream-stream join would need unbounded state, so both
    streams are appended to a ledger partitioned by day, and only the customers and products in each
    micro-batch are matched again.
    """
    additions = (
        with_event_time(event_stream(spark, lake, "add_to_cart"))
        .selectExpr(
            "true AS is_addition",
            "event_id AS record_id",
            "customer_id",
            "product_id",
            "event_time AS happened_at",
        )
        .dropna()
    )
    lines = filter_timestamped_lines(
        get_accepted_lines(order_stream(spark, lake).filter("product_id IS NOT NULL"))
    ).selectExpr(
        "false AS is_addition",
        "order_id AS record_id",
        "customer_id",
        "product_id",
        "order_timestamp AS happened_at",
    )
    process_batch = partial(refresh_conversions, lake)
    journals = (lake.cart_ledger, lake.cart_conversions)
    return start_foreach_batch_query(
        lake,
        "conversions",
        additions.unionByName(lines),
        process_batch,
        every,
        *journals,
    )


def refresh_conversions(lake: Lake, arrival: DataFrame, batch: int) -> None:
    ledger = lake.cart_ledger
    # An order line just after midnight can convert the previous day's additions, so write it to that partition too.
    earliest_addition = f"if(is_addition, happened_at, {add_duration('happened_at', -CONVERSION_WINDOW)})"
    days_expr = f"explode(array_distinct(array({utc_date('happened_at')}, {utc_date(earliest_addition)})))"
    new_entries = ledger.append(with_columns(arrival, day=days_expr), batch)

    entries = ledger.entries(
        arrival.sparkSession, ledger.base.partitions_of(new_entries)
    )
    additions = entries.filter("is_addition").select(
        *_MATCH_KEYS, *to_aliased_columns(event_id="record_id", added_at="happened_at")
    )
    additions = materialize(
        filter_possible_matches(additions, new_entries, _MATCH_KEYS).distinct()
    )
    sort_columns = {"ordered_at": "happened_at", "order_id": "record_id"}
    lines = entries.filter("NOT is_addition").select(
        *_MATCH_KEYS, *to_aliased_columns(**sort_columns)
    )
    candidate_lines = filter_possible_matches(lines, additions, _MATCH_KEYS)
    matched = as_of_join(
        additions,
        candidate_lines,
        _MATCH_KEYS,
        "added_at",
        list(sort_columns),
        forward=True,
    )
    converted = matched.filter(
        f"nearest.ordered_at <= {add_duration('added_at', CONVERSION_WINDOW)}"
    )
    lake.cart_conversions.append(converted.select("*", "nearest.*"), batch)
