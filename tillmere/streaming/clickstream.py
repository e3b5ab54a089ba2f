"""Streaming event ingestion and incremental hourly traffic aggregation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import utc_date, utc_hour
from tillmere.functions.typed import read_time
from tillmere.lake import Lake
from tillmere.operators.events import with_event_time
from tillmere.sources.deliveries import screen_event_lines
from tillmere.sources.scratch import materialize
from tillmere.streaming.arrivals import (
    event_line_stream,
    event_stream,
    start_foreach_batch_query,
)
from tillmere.streaming.ledgers import record_first_seen

_TRAFFIC_GROUP_KEYS = ("event_date", "hour", "event_type", "device")


def follow_events(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Ingest and deduplicate events, however late the duplicates arrive, and quarantine malformed lines."""
    lines = event_line_stream(spark, lake)
    return start_foreach_batch_query(
        lake,
        "events",
        lines,
        partial(ingest_event_lines, lake),
        every,
        lake.live_events,
    )


def ingest_event_lines(lake: Lake, lines: DataFrame, batch: int) -> None:
    """Ingest one micro-batch. Duplicates share a date and ID, so only its dates and ID range are scanned."""
    events, malformed = screen_event_lines(lines, parse_once=True)
    lake.live_event_quarantine.replace_folders(malformed, batch=batch)
    dated_events = with_columns(
        events, event_date=utc_date(read_time("event_timestamp"))
    )
    record_first_seen(lake.live_events, dated_events, batch, rising="event_id")


def follow_hourly_traffic(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain exact row, event and session counts per UTC hour, event type and device."""
    events = with_event_time(event_stream(spark, lake)).filter("event_time IS NOT NULL")
    journals = lake.traffic_ledger, lake.hourly_traffic
    return start_foreach_batch_query(
        lake,
        "hourly_traffic",
        events,
        partial(add_to_hourly_traffic, lake),
        every,
        *journals,
    )


def add_to_hourly_traffic(lake: Lake, timed_events: DataFrame, batch: int) -> None:
    """Append hourly count deltas. An ID increments its group's distinct count only when first seen in that group."""
    hourly_events = with_columns(
        timed_events,
        hour=f"unix_seconds({utc_hour('event_time')})",
        event_date=utc_date("event_time"),
    )
    hourly_events = materialize(
        hourly_events.select(*_TRAFFIC_GROUP_KEYS, "event_id", "session_id")
    )
    ids = hourly_events.selectExpr(
        *_TRAFFIC_GROUP_KEYS,
        "stack(2, false, event_id, true, session_id) AS (is_session, id)",
    )
    new_ids = record_first_seen(
        lake.traffic_ledger, ids.filter("id IS NOT NULL"), batch, rising="hour"
    )
    deltas = (
        hourly_events.unionByName(new_ids, allowMissingColumns=True)
        .groupBy(*_TRAFFIC_GROUP_KEYS)
        .agg(
            *to_aliased_columns(
                row_count="count_if(id IS NULL)",
                event_count="count_if(NOT is_session)",
                session_count="count_if(is_session)",
            )
        )
    )
    lake.hourly_traffic.append(
        with_columns(deltas, hour_start="timestamp_seconds(hour)"), batch
    )
