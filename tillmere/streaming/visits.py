"""Sessionization of each customer's streamed events into visits, across session IDs and devices."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.text import is_blank
from tillmere.functions.times import period_number, add_duration, utc_date
from tillmere.lake import Lake
from tillmere.operators.events import with_event_time
from tillmere.operators.keyed import filter_possible_matches
from tillmere.sources.scratch import materialize
from tillmere.streaming.arrivals import event_stream, start_foreach_batch_query

# An inactivity gap longer than this starts a new visit.
VISIT_GAP = timedelta(minutes=30)


def follow_visits(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of visits, including open ones. A late event may extend or merge existing visits."""
    events = with_event_time(event_stream(spark, lake))
    customer_events = events.filter(
        f"event_time IS NOT NULL AND NOT {is_blank('customer_id')}"
    )
    customer_events = customer_events.select("customer_id", "event_time", "event_type")
    journals = lake.customer_visits, lake.visit_reach
    return start_foreach_batch_query(
        lake, "visits", customer_events, partial(add_to_visits, lake), every, *journals
    )


def add_to_visits(lake: Lake, events: DataFrame, batch: int) -> None:
    """Merge a micro-batch with its customers' existing visits on overlapping dates, and retract superseded visits.

    Visits are partitioned by start date, and a small index table tracks the last day each partition's visits cover.
    """
    spark = events.sparkSession
    visits = lake.customer_visits
    new_spans = materialize(_aggregate_half_hour_spans(events))
    date_ranges = lake.visit_reach.fold(lake.visit_reach.entries(spark, before=batch))
    dates = visits.base.partitions_of(
        _explode_date_ranges(date_ranges).join(
            _explode_date_ranges(_get_active_date_ranges(new_spans)), "day", "left_semi"
        )
    )
    candidate_visits = materialize(
        visits.fold(
            filter_possible_matches(
                visits.entries(spark, dates, before=batch), new_spans, ["customer_id"]
            )
        )
    )
    retractions = with_columns(
        candidate_visits, row_count="-row_count", cart_rows="-cart_rows"
    )
    changes = visits.append(
        visits.fold(
            _merge_spans(candidate_visits.unionByName(new_spans)).unionByName(
                retractions
            )
        ),
        batch,
    )
    lake.visit_reach.append(_get_active_date_ranges(changes), batch)


def _aggregate_half_hour_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by customer and half-hour tumbling window. Each group always falls within one visit.

    This leaves at most 48 rows per customer per day to sort, however active the account is.
    """
    spans = events.selectExpr(
        "customer_id",
        f"{period_number('event_time', VISIT_GAP)} AS stretch",
        "event_time AS started_at",
        "event_time AS ended_at",
        "1L AS row_count",
        "if(event_type = 'add_to_cart', 1L, 0L) AS cart_rows",
    )
    return _aggregate_spans(spans, "stretch")


def _get_active_date_ranges(spans: DataFrame) -> DataFrame:
    """Return, for each start date, the `last_day` on which any of its spans is active or could still be extended."""
    last_day = utc_date(add_duration("max(ended_at)", VISIT_GAP))
    return spans.groupBy(
        "start_date", *to_aliased_columns(year="year(start_date)")
    ).agg(*to_aliased_columns(last_day=last_day))


def _explode_date_ranges(date_ranges: DataFrame) -> DataFrame:
    return date_ranges.selectExpr(
        "start_date",
        "explode(sequence(unix_date(start_date), unix_date(last_day))) AS day",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY customer_id ORDER BY started_at, ended_at"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flag = with_columns(
        spans, opens=f"if(started_at <= {add_duration(previous_end, VISIT_GAP)}, 0, 1)"
    )
    return _aggregate_spans(
        with_columns(with_start_flag, visit=f"sum(opens) OVER ({window_spec})"), "visit"
    )


def _aggregate_spans(spans: DataFrame, group_column: str) -> DataFrame:
    aggregated = spans.groupBy("customer_id", group_column).agg(
        *to_aliased_columns(
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            row_count="sum(row_count)",
            cart_rows="sum(cart_rows)",
        )
    )
    return with_columns(aggregated, start_date=utc_date("started_at")).drop(
        group_column
    )
