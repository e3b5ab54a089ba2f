"""Test reports on small inputs against hand-computed results, covering both sides of each time window boundary."""

from datetime import date
from decimal import Decimal

import pytest

from tests.rough_extract import write_extract
from tests.rows import collect_multiset, order, parse_utc
from tillmere.queries import estimates, reports, steps


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, orders: list[dict], **tables: list[dict]):
        products = [
            {"product_id": "P1", "category": "Kitchen"},
            {"product_id": "P2", "category": "Garden"},
        ]
        return query(
            spark,
            write_extract(tmp_path, raw_orders=orders, raw_products=products, **tables),
        )

    return run_query


def make_order_at(timestamp: str, **fields) -> dict:
    return order(
        **{"order_id": f"O {timestamp}", "order_timestamp": timestamp, **fields}
    )


def event(timestamp: str, customer_id: str, **fields) -> dict:
    return {
        "event_id": f"{customer_id} {timestamp} {fields}",
        "event_timestamp": timestamp,
        "customer_id": customer_id,
        **fields,
    }


def test_summary_is_sorted_by_grouping_keys_with_nulls_first(run):
    keys = [
        (None, "web", "Kitchen", "AUD"),
        (date(2025, 3, 1), None, "Kitchen", "AUD"),
        (date(2025, 3, 1), "Web", "Kitchen", "AUD"),
        (date(2025, 3, 1), "store", None, "NZD"),
        (date(2025, 3, 1), "store", "Garden", "NZD"),
        (date(2025, 3, 1), "store", "Kitchen", None),
        (date(2025, 3, 1), "store", "Kitchen", "AUD"),
        (date(2025, 3, 2), "mobile", "Garden", "AUD"),
    ]
    product_by_category = {"Kitchen": "P1", "Garden": "P2", None: "P9"}
    orders = [
        make_order_at(
            str(day),
            channel=channel,
            product_id=product_by_category[category],
            currency=currency,
        )
        for day, channel, category, currency in reversed(keys)
    ]
    assert [row[:4] for row in run(steps.sort_summary, orders).collect()] == keys


def test_rfm_scores_rank_by_strictly_smaller_values_per_currency(run):
    orders = [
        make_order_at("2025-03-01", customer_id="A", unit_price="50"),
        make_order_at("2025-03-02", customer_id="B", unit_price="10"),
        make_order_at("2025-03-03", customer_id="B", unit_price="10"),
        make_order_at("2025-03-03", customer_id="C", unit_price="20"),
        make_order_at("2025-03-04", customer_id="D", unit_price=None),
        make_order_at("2025-03-09", customer_id="A", currency="NZD"),
    ]
    columns = (
        "customer_id",
        "order_currency",
        "revenue",
        "recency_score",
        "frequency_score",
        "spend_score",
    )
    assert set(collect_multiset(run(reports.customer_rfm, orders), *columns)) == {
        ("A", "AUD", 50, 1, 1, 4),
        ("B", "AUD", 20, 2, 4, 2),
        ("C", "AUD", 20, 2, 1, 2),
        ("D", "AUD", 0, 4, 1, 1),
        ("A", "NZD", 10, 1, 1, 1),
    }


def test_prior_purchase_lookback_is_exactly_720_hours(run):
    orders = [
        make_order_at("2025-03-01T00:00:00Z", order_id="first"),
        make_order_at("2025-03-20T00:00:00Z", order_id="first"),
        make_order_at("2025-03-31T00:00:00Z", order_id="b"),
        make_order_at("2025-03-31T00:00:00Z", order_id="a"),
        make_order_at("2025-03-31T00:00:00.000001Z", order_id="last"),
    ]
    columns = (
        "order_id",
        "purchase_number",
        "days_since_previous",
        "purchases_prior_30d",
    )
    assert set(collect_multiset(run(reports.purchase_sequence, orders), *columns)) == {
        ("first", 1, None, 0),
        ("a", 2, 30, 1),
        ("b", 3, 0, 1),
        ("last", 4, 0, 2),
    }


def test_funnel_enforces_time_window_for_each_step(run):
    sessions = {
        "on the hour": ("10:05:00", "11:05:00", (1, 1, 1)),
        "just too late": ("10:05:00", "11:05:00.000001", (1, 1, 0)),
        "all at once": ("10:00:00", "10:00:00", (1, 1, 1)),
        "order before cart": ("10:05:00", "10:04:59.999999", (1, 1, 0)),
        "cart before view": ("09:59:59.999999", "10:30:00", (1, 0, 0)),
    }
    events, orders = [], []
    for name, (cart_time, order_time, _) in sessions.items():
        session_fields = {"customer_id": name, "session_id": name, "utm_source": name}
        events.append(
            event(
                "2025-03-01 10:00:00",
                event_type="page_view",
                page="/products/P1",
                **session_fields,
            )
        )
        events.append(
            event(f"2025-03-01 {cart_time}", event_type="add_to_cart", **session_fields)
        )
        orders.append(make_order_at(f"2025-03-01 {order_time}", customer_id=name))
    actual = collect_multiset(
        run(reports.conversion_funnel, orders, web_events=events),
        "utm_source",
        "viewed",
        "carted",
        "ordered",
    )
    assert set(actual) == {(name, *counts) for name, (*_, counts) in sessions.items()}


def test_last_touch_attribution_window_is_exactly_168_hours(run):
    events = [
        event("2025-03-01 09:00:00", "C1", utm_source="search"),
        event("2025-03-01 10:00:00", "C1", utm_source="mail"),
        event("2025-03-02 10:00:00", "C1"),
        event("2025-03-03 10:00:00", "C2", utm_source="other"),
    ]
    prices = {
        "01 09:59:59.999999": "1",
        "01 10:00:00": "2",
        "08 10:00:00": "4",
        "08 10:00:00.000001": "8",
    }
    orders = [
        make_order_at(f"2025-03-{time}", unit_price=price)
        for time, price in prices.items()
    ]
    actual = collect_multiset(
        run(reports.last_touch_attribution, orders, web_events=events),
        "utm_source",
        "revenue",
    )
    assert set(actual) == {("search", 1), ("mail", 2), ("mail", 4), (None, 8)}


def test_cart_abandonment_window_is_exactly_24_hours(run):
    order_times = {
        "early": "01 09:59:59.999999",
        "at once": "01 10:00:00",
        "in time": "02 10:00:00",
        "late": "02 10:00:00.000001",
    }
    events = [
        event("2025-03-01 10:00:00", name, event_type="add_to_cart", product_id="P1")
        for name in order_times
    ]
    orders = [
        make_order_at(f"2025-03-{time}", customer_id=name)
        for name, time in order_times.items()
    ]
    assert set(
        collect_multiset(
            run(reports.abandoned_carts, orders, web_events=events), "customer_id"
        )
    ) == {("early",), ("late",)}


def test_rolling_windows_use_calendar_days(run):
    prices = {
        "02-21 23:59:59.999999": "1",
        "02-22": "2",
        "02-28": "4",
        "03-01": "8",
        "03-07": "16",
    }
    orders = [
        make_order_at(f"2025-{day}", unit_price=price) for day, price in prices.items()
    ]
    rolling_df = run(reports.rolling_revenue, orders)
    actual = collect_multiset(
        rolling_df, "revenue", "revenue_7d", "prior_7d", "month_to_date", "week_ratio"
    )
    assert set(actual) == {
        (1, 1, 0, 1, None),
        (2, 3, 0, 3, None),
        (4, 6, 1, 7, 6),
        (8, 12, 3, 8, 4),
        (16, 24, 6, 24, 4),
    }


def test_rollup_counts_distinct_orders_at_every_level(run):
    orders = [
        order(),
        order(product_id="P2"),
        order(order_id="O2", product_id="P9", quantity="3"),
    ]
    rollup_df = run(reports.sales_rollup, orders)
    actual = collect_multiset(
        rollup_df,
        "category",
        "all_categories",
        "order_count",
        "customer_count",
        "revenue",
    )
    assert actual == {
        ("Kitchen", False, 1, 1, 10): 4,
        ("Garden", False, 1, 1, 10): 4,
        (None, False, 1, 1, 30): 4,
        (None, True, 2, 1, 50): 4,
    }


def test_return_matches_latest_sale_at_or_before_return_time(run):
    orders = [
        make_order_at("2025-03-01 09:59:59.999999", quantity="-1"),
        make_order_at("2025-03-01 10:00:00", quantity="6"),
        make_order_at("2025-03-04 10:00:00", quantity="-1"),
        make_order_at("2025-03-05 10:00:00", quantity="2"),
        make_order_at("2025-03-05 10:00:00", quantity="-2"),
        make_order_at("2025-03-05 10:00:00", product_id="P2"),
    ]
    assert run(reports.returns_by_product, orders).collect() == [
        ("P1", 8, 4, 3, 1, 1.5, 0.5)
    ]


def test_revenue_is_attributed_to_tier_at_purchase_time(run):
    tier_upgrade = {"customer_id": "C1", "loyalty_tier": "gold"}
    updates = [
        tier_upgrade
        | {"update_id": 1, "changed_at": parse_utc("2025-03-10"), "removed": False},
        tier_upgrade
        | {"update_id": 2, "changed_at": parse_utc("2025-03-20"), "removed": True},
    ]
    prices = {
        "09 23:59:59.999999": "1",
        "10": "2",
        "19 23:59:59.999999": "4",
        "20": "8",
    }
    orders = [
        make_order_at(f"2025-03-{time}", unit_price=price)
        for time, price in prices.items()
    ]
    customers = [{"customer_id": "C1", "loyalty_tier": "bronze"}]
    result_df = run(
        reports.revenue_by_tier_at_purchase,
        orders,
        raw_customers=customers,
        customer_updates=updates,
    )
    assert set(collect_multiset(result_df, "loyalty_tier", "revenue")) == {
        ("bronze", 1),
        ("gold", 6),
        (None, 8),
    }


def test_quantiles_return_observed_values_beyond_double_precision(run):
    result_df = run(
        estimates.approx_order_value_quantiles,
        [order(quantity="2147483647", unit_price="99999999.99")],
    )
    assert collect_multiset(result_df, "min_value", "p50", "p90", "p99") == {
        (Decimal("214748364678525163.53"),) * 4: 1
    }
