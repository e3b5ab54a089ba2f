"""Test late data, restarts and micro-batch replays. Full extract replays are compared with SQL elsewhere."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.rows import (
    CUSTOMERS_CSV,
    ORDER_HEADER,
    collect_multiset,
    order,
    write_file,
    write_master_data,
    write_orders,
    parse_utc,
)
from tillmere.commands import STREAMS
from tillmere.plans import bronze, gold, serving
from tillmere.streaming import clickstream, conversions, customer_value, sales, visits
from tillmere.streaming.arrivals import run_available_now


@pytest.fixture
def lake(lake):
    """Return a lake that compacts before every micro-batch, so each replay also repeats a compaction."""
    return replace(lake, compact_every=1)


@pytest.fixture(autouse=True)
def masters(lake):
    write_master_data(lake.bronze_files)


@pytest.fixture
def replayed(spark, lake, monkeypatch):
    """Return a runner that fails a stream between processing and committing a micro-batch, then restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_replay(start_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            run_available_now(spark, lake, start_stream)
        run_available_now(spark, lake, start_stream)

    return run_with_replay


def write_events(lake, name: str, *timestamps: str, extra: str = "") -> None:
    defaults = {
        "customer_id": "C1",
        "session_id": "S1",
        "event_type": "add_to_cart",
        "product_id": "P1",
    }
    lines = (
        json.dumps({"event_id": f"E {ts}", "event_timestamp": ts, **defaults})
        for ts in timestamps
    )
    write_file(
        lake.bronze_files,
        f"web_events/year=2025/month=03/day=01/{name}.jsonl",
        "\n".join([*lines, extra]),
    )


def test_late_file_updates_affected_date_in_gold_and_dashboard(spark, lake, replayed):
    run_available_now(spark, lake, sales.follow_silver, sales.follow_gold)
    write_orders(
        lake.bronze_files,
        "a",
        order(),
        order(order_id="O2", order_timestamp="2025-03-20"),
    )
    run_available_now(spark, lake, sales.follow_silver, sales.follow_gold)
    unaffected_rows = collect_multiset(
        lake.daily_sales_summary.read(spark).filter("order_date = '2025-03-20'")
    )

    late_orders = order(quantity="2"), order(order_timestamp="?")
    write_orders(
        lake.bronze_files, "b", *late_orders, folder="year=2025/month=04/day=01"
    )
    run_available_now(spark, lake, sales.follow_silver, sales.follow_silver)
    replayed(sales.follow_gold)
    assert collect_multiset(
        gold.read_stored_summary(spark, lake), "order_date", "order_count", "units_sold"
    ) == {
        (date(2025, 3, 1), 1, 3): 1,
        (date(2025, 3, 20), 1, 1): 1,
        (None, 1, 1): 1,
    }
    assert unaffected_rows < collect_multiset(lake.daily_sales_summary.read(spark))
    for read_totals in (serving.published_totals, serving.dashboard_totals):
        assert collect_multiset(read_totals(spark, lake)) == {(50, 3, 5, 3): 1}


def test_late_and_undated_lines_do_not_rescan_existing_silver(spark, lake):
    write_orders(lake.bronze_files, "a", order(), order(order_timestamp="?"))
    run_available_now(spark, lake, sales.follow_silver, sales.follow_gold)
    for file in Path(lake.live_orders.path).rglob("*.parquet"):
        file.write_text("made unreadable by the test")
    write_orders(
        lake.bronze_files,
        "b",
        order(unit_price="5"),
        order(order_id="O2", order_timestamp="?", quantity=None),
    )
    run_available_now(spark, lake, sales.follow_silver, sales.follow_gold)
    assert collect_multiset(
        gold.read_stored_summary(spark, lake),
        "order_date",
        "order_count",
        "gross_sales",
        "avg_line_total",
    ) == {
        (date(2025, 3, 1), 1, 15, Decimal("7.5")): 1,
        (None, 2, 10, 10): 1,
    }


def test_batch_and_stream_ignore_non_csv_files(spark, lake):
    file = write_orders(lake.bronze_files, "a", order())
    file.with_name("a.csv.bak").write_bytes(file.read_bytes())
    run_available_now(spark, lake, sales.follow_silver)
    assert (
        lake.live_orders.read(spark).count()
        == bronze.read_orders(spark, lake).count()
        == 1
    )


def test_hot_customer_key_is_preaggregated_before_master_join(spark, lake, monkeypatch):
    row_counts = {}
    original_multiplied = customer_value._multiplied

    def record_row_count(df, copies, key):
        row_counts[key] = df.count()
        return original_multiplied(df, copies, key)

    monkeypatch.setattr(customer_value, "_multiplied", record_row_count)
    write_file(lake.bronze_files, "customers/again.csv", CUSTOMERS_CSV)
    write_orders(lake.bronze_files, "a", *(order(order_id=f"O{i}") for i in range(300)))
    run_available_now(spark, lake, customer_value.follow_customer_value)
    assert row_counts["customer_id"] == 1
    assert collect_multiset(
        lake.live_value.read(spark), "order_count", "units_sold", "lifetime_value"
    ) == {(300, 600, 6_000): 1}


def test_running_stream_ingests_new_files(spark, lake):
    query = sales.follow_silver(spark, lake, every="1 second")
    try:
        for count in (1, 2):
            hidden_file = write_orders(lake.bronze_files, f".{count}", order())
            hidden_file.rename(hidden_file.with_name(f"{count}.csv"))
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.live_orders.read(spark).count() == count
    finally:
        query.stop()


def test_invalid_header_fails_stream_until_fixed(spark, lake):
    write_file(
        lake.bronze_files,
        "orders/year=2025/month=03/day=01/a.csv",
        ORDER_HEADER.replace("quantity", "qty") + "\nO1",
    )
    with pytest.raises(StreamingQueryException):
        run_available_now(spark, lake, sales.follow_silver)
    write_orders(lake.bronze_files, "a", order())
    run_available_now(spark, lake, sales.follow_silver)
    assert lake.live_orders.read(spark).count() == 1


def test_screened_format_quarantines_invalid_input_without_failing_stream(spark, lake):
    write_file(
        lake.bronze_files,
        "orders/year=2025/month=03/day=01/a b.csv",
        "id,amount\n1,2\n3,4",
    )
    write_orders(lake.bronze_files, "c", order(), order(channel="web,extra"))
    run_available_now(
        spark,
        replace(lake, bronze_format="screened"),
        sales.follow_silver,
        sales.follow_quarantine,
    )
    assert lake.live_orders.read(spark).count() == 1
    assert collect_multiset(lake.live_order_quarantine.read(spark), "reason") == {
        ("wrong_header",): 1,
        ("ragged_record",): 1,
    }


def test_validation_replay_writes_each_line_exactly_once(spark, lake, replayed):
    write_orders(lake.bronze_files, "a", order(), order(), order(quantity="two"))
    replayed(sales.follow_validation)
    assert collect_multiset(lake.live_accepted.read(spark), "quantity", "reasons") == {
        ("1", None): 2
    }
    assert collect_multiset(lake.live_rejected.read(spark), "quantity", "reasons") == {
        ("two", "bad_quantity"): 1
    }


def test_order_split_across_micro_batches_is_counted_once(spark, lake, replayed):
    write_orders(lake.bronze_files, "a", order(currency=None))
    run_available_now(spark, lake, customer_value.follow_customer_value)
    write_orders(
        lake.bronze_files,
        "b",
        order(currency=None),
        order(order_id="O2", currency=None),
    )
    replayed(customer_value.follow_customer_value)
    assert collect_multiset(
        lake.live_value.read(spark), "order_count", "lifetime_value"
    ) == {(2, 30): 1}


def test_redelivered_event_is_deduplicated_but_counted_as_traffic(
    spark, lake, replayed
):
    write_events(lake, "a", "2025-03-01T10:05:00Z", "2037-01-01")
    run_available_now(
        spark, lake, clickstream.follow_events, clickstream.follow_hourly_traffic
    )
    write_events(
        lake, "b", "2025-03-01T10:05:00Z", "2025-03-01T10:59:59Z", extra='{"cut'
    )
    replayed(clickstream.follow_events)
    replayed(clickstream.follow_hourly_traffic)
    assert lake.live_events.read(spark).count() == 3
    assert collect_multiset(lake.live_event_quarantine.read(spark), "text") == {
        ('{"cut',): 1
    }
    assert collect_multiset(
        lake.hourly_traffic.read(spark),
        "hour_start",
        "row_count",
        "event_count",
        "session_count",
    ) == {
        (parse_utc("2025-03-01 10:00"), 3, 2, 1): 1,
        (parse_utc("2037-01-01"), 1, 1, 1): 1,
    }
    assert collect_multiset(
        lake.hourly_traffic.changes.read(spark), "batch", "row_count", "event_count"
    ) == {(1, 2, 1): 1}


def test_first_micro_batch_without_valid_rows_leaves_tables_empty(spark, lake):
    write_orders(lake.bronze_files, "header only")
    write_events(lake, "a", extra="[]")
    run_available_now(spark, lake, *STREAMS.values())
    for table in (
        lake.live_events,
        lake.live_value,
        lake.hourly_traffic,
        lake.customer_visits,
        lake.cart_conversions,
    ):
        assert table.read(spark).isEmpty()


def test_late_event_merges_two_visits_across_midnight(spark, lake, replayed):
    write_events(lake, "a", "2025-03-01T23:40:00Z", "2025-03-02T00:40:00Z")
    run_available_now(spark, lake, visits.follow_visits)
    assert lake.customer_visits.read(spark).count() == 2
    write_events(lake, "b", "2025-03-02T00:10:00Z")
    replayed(visits.follow_visits)
    assert collect_multiset(
        lake.customer_visits.read(spark), "started_at", "ended_at", "row_count"
    ) == {(parse_utc("2025-03-01 23:40"), parse_utc("2025-03-02 00:40"), 3): 1}


def test_conversion_join_handles_either_side_arriving_first(spark, lake, replayed):
    write_orders(
        lake.bronze_files,
        "a",
        order(order_id="later", order_timestamp="2025-03-02T00:30:00Z"),
    )
    run_available_now(spark, lake, conversions.follow_conversions)
    write_events(lake, "a", "2025-03-01T23:30:00Z", "2025-03-01T23:29:59Z")
    run_available_now(spark, lake, conversions.follow_conversions)
    assert collect_multiset(lake.cart_conversions.read(spark), "order_id") == {
        ("later",): 1
    }
    write_orders(
        lake.bronze_files,
        "b",
        order(order_id="sooner", order_timestamp="2025-03-02T00:10:00Z"),
    )
    replayed(conversions.follow_conversions)
    assert collect_multiset(lake.cart_conversions.read(spark), "order_id") == {
        ("sooner",): 2
    }
