"""Clickstream analytics: sessions, engagement, conversion and attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillmere.analytics.sales import REVENUE_AGG
from tillmere.functions.columns import to_aliased_columns, safe_divide
from tillmere.functions.text import is_blank, search_term
from tillmere.functions.times import add_duration
from tillmere.operators.as_of import as_of_join, flag_followed_within
from tillmere.operators.enrichment import cast_products, with_order_date
from tillmere.operators.events import EVENT_ORDER
from tillmere.operators.graph import page_rank
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.masters import deduplicate_master
from tillmere.operators.ordered import first_after, last_before, scan
from tillmere.operators.summary import ORDER_COUNT
from tillmere.operators.validation import aggregate_purchases, filter_timestamped_lines
from tillmere.sources.scratch import materialize

CHECKOUT_GRACE_PERIOD = timedelta(hours=1)
ATTRIBUTION_WINDOW = timedelta(days=7)
CART_ABANDONMENT_WINDOW = timedelta(hours=24)


def _first_non_null(expr: str) -> str:
    """Build an aggregate for the first non-null value in event order, avoiding a sort of large crawler sessions."""
    return f"min_by({expr}, CASE WHEN {expr} IS NOT NULL THEN struct({', '.join(EVENT_ORDER)}) END)"


def _last_non_null(expr: str) -> str:
    return f"max_by({expr}, CASE WHEN {expr} IS NOT NULL THEN struct({', '.join(EVENT_ORDER)}) END)"


# Take the first device and traffic source but the last customer ID, since a visitor may sign in mid-session.
_VISITOR_AGGS = {
    "customer_id": _last_non_null("customer_id"),
    "device": _first_non_null("device"),
    "utm_source": _first_non_null("utm_source"),
}


def summarise_sessions(clean_events: DataFrame) -> DataFrame:
    """Summarise each session's time range, event counts, visitor attributes, and entry and exit pages."""
    viewed_page_expr = "if(event_type = 'page_view', page_path, NULL)"
    return aggregate_by_key(
        clean_events.filter("session_id IS NOT NULL"),
        ["session_id"],
        started_at="min(event_time)",
        ended_at="max(event_time)",
        event_count="count(*)",
        page_views="count_if(event_type = 'page_view')",
        searches="count_if(event_type = 'search')",
        cart_adds="count_if(event_type = 'add_to_cart')",
        **_VISITOR_AGGS,
        entry_page=_first_non_null(viewed_page_expr),
        exit_page=_last_non_null(viewed_page_expr),
    )


def build_conversion_funnel(clean_events: DataFrame, accepted: DataFrame) -> DataFrame:
    """Count sessions that view a product, then add to cart, then order, by traffic source and device.

    An order counts if it is placed between that cart addition and an hour after the session's last event.
    """
    action_flags = (
        "viewed_product IS NOT NULL AS views",
        "event_type = 'add_to_cart' AS adds",
    )
    session_events = clean_events.filter("session_id IS NOT NULL")
    events = materialize(
        session_events.selectExpr(
            "session_id", *EVENT_ORDER, *_VISITOR_AGGS, *action_flags
        )
    )
    first_views = aggregate_by_key(
        events.filter("views"), ["session_id"], viewed_at="min(event_time)"
    )
    cart_adds = (
        events.filter("adds")
        .join(first_views, "session_id")
        .filter("event_time >= viewed_at")
    )
    sessions = aggregate_by_key(
        events.unionByName(
            cart_adds.selectExpr("session_id", "event_time AS carted_at"),
            allowMissingColumns=True,
        ),
        ["session_id"],
        **_VISITOR_AGGS,
        viewed="bool_or(views)",
        carted_at="min(carted_at)",
        deadline=add_duration("max(event_time)", CHECKOUT_GRACE_PERIOD),
    ).drop("session_id")
    purchases = aggregate_purchases(accepted).drop("order_id")
    sessions = materialize(sessions)
    is_eligible = "customer_id IS NOT NULL AND carted_at IS NOT NULL"
    eligible = sessions.filter(is_eligible)
    ineligible = sessions.filter(f"NOT ({is_eligible})")
    with_next_purchase = as_of_join(
        eligible,
        purchases,
        ["customer_id"],
        "carted_at",
        ["purchased_at"],
        forward=True,
    )
    with_next_purchase = with_next_purchase.unionByName(
        ineligible, allowMissingColumns=True
    )
    return with_next_purchase.groupBy("utm_source", "device").agg(
        *to_aliased_columns(
            session_count="count(*)",
            viewed="count_if(viewed)",
            carted="count(carted_at)",
            ordered="count_if(nearest.purchased_at <= deadline)",
        )
    )


def compute_last_touch_attribution(
    accepted: DataFrame, clean_events: DataFrame
) -> DataFrame:
    """Attribute daily revenue to the customer's latest traffic source in the week before each order line."""
    checkouts = (
        filter_timestamped_lines(accepted)
        .groupBy("customer_id", "order_timestamp", "order_id", "order_currency")
        .agg(*to_aliased_columns(lines="count(*)", line_total="sum(line_total)"))
    )
    touchpoints = clean_events.filter("utm_source IS NOT NULL").select(
        "customer_id", *EVENT_ORDER, "utm_source"
    )
    with_last_touch = as_of_join(
        checkouts, touchpoints, ["customer_id"], "order_timestamp", EVENT_ORDER
    )
    is_in_window = (
        f"nearest.event_time >= {add_duration('order_timestamp', -ATTRIBUTION_WINDOW)}"
    )
    return (
        with_order_date(with_last_touch)
        .groupBy(
            "order_date",
            *to_aliased_columns(
                utm_source=f"CASE WHEN {is_in_window} THEN nearest.utm_source END"
            ),
            "order_currency",
        )
        .agg(*to_aliased_columns(line_count="sum(lines)", **ORDER_COUNT, **REVENUE_AGG))
    )


def find_abandoned_carts(
    clean_events: DataFrame, accepted: DataFrame, products: DataFrame
) -> DataFrame:
    """Find cart additions where the customer did not order the product within 24 hours."""
    join_keys = ["customer_id", "product_id"]
    cart_adds = clean_events.filter("event_type = 'add_to_cart'").dropna(
        subset=join_keys
    )
    cart_adds = cart_adds.selectExpr(
        "event_id", "session_id", *join_keys, "event_time AS added_at"
    )
    flagged_adds = flag_followed_within(
        cart_adds,
        filter_timestamped_lines(accepted),
        join_keys,
        "added_at",
        "order_timestamp",
        CART_ABANDONMENT_WINDOW,
    )
    prices = cast_products(deduplicate_master(products, "product_id"))
    return (
        flagged_adds.filter("NOT followed")
        .join(prices, "product_id", "left")
        .selectExpr(
            *cart_adds.columns,
            "product_unit_price AS list_price",
            "product_currency AS list_currency",
        )
    )


def report_search_terms(clean_events: DataFrame) -> DataFrame:
    """Report search volume per term and how many searches lead to a cart addition before the next search."""
    events = clean_events.filter("event_type IN ('search', 'add_to_cart')").selectExpr(
        "session_id",
        *EVENT_ORDER,
        "customer_id",
        "search_term",
        "event_type = 'add_to_cart' AS adds",
    )
    with_next_action = scan(
        events, ["session_id"], EVENT_ORDER, next_adds=first_after("adds")
    )
    return (
        with_next_action.filter(f"NOT adds AND NOT {is_blank('search_term')}")
        .groupBy(*to_aliased_columns(term=search_term("search_term")))
        .agg(
            *to_aliased_columns(
                search_count="count(*)",
                session_count="count(DISTINCT session_id)",
                customer_count="count(DISTINCT customer_id)",
                led_to_cart="count_if(next_adds AND session_id IS NOT NULL)",
            )
        )
    )


def compute_product_engagement(
    clean_events: DataFrame, accepted: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute page views, cart additions, orders and add-to-cart rate for each product."""
    web_actions = clean_events.filter(
        "event_type IN ('page_view', 'add_to_cart')"
    ).selectExpr(
        "if(event_type = 'page_view', viewed_product, product_id) AS product_id",
        "event_type AS action",
        "if(event_type = 'page_view', session_id, NULL) AS actor",
    )
    actions = web_actions.union(
        accepted.selectExpr("product_id", "'order'", "order_id")
    ).filter("product_id IS NOT NULL")
    engagement = (
        actions.groupBy("product_id", "action", "actor")
        .agg(*to_aliased_columns(times="count(*)"))
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                view_count="sum(if(action = 'page_view', times, 0))",
                view_sessions="count(actor) FILTER (WHERE action = 'page_view')",
                cart_adds="sum(if(action = 'add_to_cart', times, 0))",
                order_count="count(actor) FILTER (WHERE action = 'order')",
            )
        )
    )
    categories = deduplicate_master(products, "product_id").select(
        "product_id", "category"
    )
    return engagement.join(categories, "product_id", "left").selectExpr(
        "product_id",
        "category",
        *engagement.columns[1:],
        f"{safe_divide('cart_adds', 'view_count')} AS cart_rate",
    )


def compute_pagerank(
    clean_events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of page-to-page transitions within sessions."""
    views = (
        clean_events.filter("event_type = 'page_view'")
        .select("session_id", *EVENT_ORDER, "page_path")
        .dropna()
    )
    transitions = scan(
        views, ["session_id"], EVENT_ORDER, previous=last_before("page_path")
    )
    # A null source marks a session start or a reload. Keep these rows so the page still becomes a node.
    edges = materialize(
        transitions.groupBy(
            *to_aliased_columns(
                source="nullif(previous, page_path)", target="page_path"
            )
        ).agg(*to_aliased_columns(weight="count(*)"))
    )
    endpoints_expr = "stack(2, target, if(source IS NULL, 0, weight), 0L, source, 0L, weight) AS (node, came, went)"
    nodes = (
        edges.selectExpr(endpoints_expr)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*to_aliased_columns(moves_in="sum(came)", moves_out="sum(went)"))
    )
    ranked = page_rank(nodes, edges.filter("source IS NOT NULL"), iterations, damping)
    return ranked.withColumnRenamed("node", "page_path")
