"""Customer analytics: RFM scores, cohort retention, purchase sequences, profiles and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillmere.analytics.sales import REVENUE_AGG
from tillmere.functions.columns import to_aliased_columns, safe_divide, with_columns
from tillmere.functions.text import ascii_lower, blank_as_null, is_blank
from tillmere.functions.times import add_duration, utc_date, week_start
from tillmere.functions.typed import read_time
from tillmere.operators.graph import connected_components
from tillmere.operators.keyed import null_safe_join, aggregate_by_key
from tillmere.operators.masters import deduplicate_master
from tillmere.operators.ordered import last_before, scan, total_after, total_before
from tillmere.operators.summary import ORDER_COUNT
from tillmere.operators.validation import aggregate_purchases, filter_timestamped_lines
from tillmere.sources.scratch import materialize

NUM_RFM_SCORES = 5
_RFM_METRICS = {
    "recency_score": "unix_micros(last_order_at)",
    "frequency_score": "order_count",
    "spend_score": "revenue",
}
RECENT_PERIOD = timedelta(days=30)


def compute_customer_rfm(accepted_lines: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend within each currency.

    Scores are exact quintiles of the share of customers with a strictly smaller value, so ties get the
    same score. Only distinct values are ranked; customers are then compared with the score thresholds.
    """
    customer_metrics = materialize(
        filter_timestamped_lines(accepted_lines)
        .groupBy("customer_id", "order_currency")
        .agg(
            *to_aliased_columns(
                last_order_at="max(order_timestamp)", **ORDER_COUNT, **REVENUE_AGG
            )
        )
    )
    score_exprs = (
        f"1 + size(filter({score}_starts, start -> start <= {metric_expr})) AS {score}"
        for score, metric_expr in _RFM_METRICS.items()
    )
    joined_df = null_safe_join(
        customer_metrics,
        _compute_score_thresholds(customer_metrics),
        ["order_currency"],
        "inner",
    )
    return joined_df.selectExpr(*customer_metrics.columns, *score_exprs)


def _compute_score_thresholds(customer_metrics: DataFrame) -> DataFrame:
    """Return the minimum value reaching each score from 2 up, per currency and metric, or null if none does."""
    stack_args = ", ".join(
        f"'{score}', CAST({metric_expr} AS DECIMAL(31, 2))"
        for score, metric_expr in _RFM_METRICS.items()
    )
    partition_keys = ["order_currency", "score"]
    value_counts = (
        customer_metrics.selectExpr(
            "order_currency",
            f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, value)",
        )
        .groupBy(*partition_keys, "value")
        .agg(*to_aliased_columns(equal="count(*)"))
    )
    ranked_df = scan(
        value_counts,
        partition_keys,
        ["value"],
        below=total_before("equal"),
        above=total_after("equal"),
    )
    scored_df = with_columns(
        ranked_df, grade=f"1 + {NUM_RFM_SCORES} * below DIV (below + equal + above)"
    )

    def build_thresholds_expr(score: str) -> str:
        min_exprs = (
            f"min(value) FILTER (WHERE score = '{score}' AND grade >= {n})"
            for n in range(2, NUM_RFM_SCORES + 1)
        )
        return f"array({', '.join(min_exprs)})"

    return aggregate_by_key(
        scored_df,
        ["order_currency"],
        **{f"{score}_starts": build_thresholds_expr(score) for score in _RFM_METRICS},
    )


def compute_cohort_retention(accepted_lines: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    # Each customer's set is bounded by the number of calendar weeks, regardless of purchase volume.
    active_weeks_expr = f"collect_set({week_start(utc_date('purchased_at'))})"
    cohort_activity = (
        aggregate_purchases(accepted_lines)
        .groupBy("customer_id")
        .agg(*to_aliased_columns(weeks=active_weeks_expr))
        .selectExpr("array_min(weeks) AS cohort_week", "weeks")
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week",
            *to_aliased_columns(
                weeks_since="CAST(datediff(week, cohort_week) DIV 7 AS INT)"
            ),
        )
        .agg(*to_aliased_columns(active_customers="count(*)"))
    )
    cohort_stats = with_columns(
        cohort_activity,
        cohort_size="max(active_customers) OVER (PARTITION BY cohort_week)",
    )
    return cohort_stats.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_customers",
        f"{safe_divide('active_customers', 'cohort_size')} AS retention",
    )


def build_purchase_sequence(accepted_lines: DataFrame) -> DataFrame:
    """Number each customer's purchases, adding days since the previous one and the prior 30-day purchase count.

    The 30-day count is the difference between running counts at two marker rows, one just before the
    purchase and one 30 days earlier. This avoids pairwise comparisons between purchases.
    """
    window_start_expr = add_duration("purchased_at", -RECENT_PERIOD)
    # Timestamp ties are broken by marker name, so 'from' and 'now' sort before any 'purchase'.
    markers_expr = f"stack(3, 'from', {window_start_expr}, 'now', purchased_at, 'purchase', purchased_at) AS (mark, at)"
    markers = aggregate_purchases(accepted_lines).selectExpr(
        "customer_id", "order_id", markers_expr
    )
    running_counts = scan(
        markers,
        ["customer_id"],
        ["at", "mark", "order_id"],
        earlier=total_before("if(mark = 'purchase', 1, 0)"),
        previous=last_before("if(mark = 'purchase', at, NULL)"),
    )
    sequence_df = running_counts.groupBy("customer_id", "order_id").agg(
        *to_aliased_columns(
            purchased_at="max(at)",
            purchase_number="max(earlier) + 1",
            previous_at="max(previous)",
            purchases_prior_30d="sum(CASE mark WHEN 'now' THEN earlier WHEN 'from' THEN -earlier END)",
        )
    )
    gap_days_expr = f"datediff({utc_date('purchased_at')}, {utc_date('previous_at')}) AS days_since_previous"
    return sequence_df.selectExpr(
        *sequence_df.columns[:-1], gap_days_expr, "purchases_prior_30d"
    )


def build_customer_overview(
    customers: DataFrame,
    products: DataFrame,
    accepted_lines: DataFrame,
    cleaned_events: DataFrame,
) -> DataFrame:
    """Combine master data, purchases and web activity into one row per customer found in any of the three."""
    lines = materialize(
        accepted_lines.select(
            "customer_id", "order_id", "product_id", "order_timestamp"
        )
    )
    master_customers = deduplicate_master(
        customers.filter(f"NOT {is_blank('customer_id')}"), "customer_id"
    ).selectExpr(
        "customer_id",
        "true AS in_master",
        "loyalty_tier",
        f"{read_time('created_at')} AS created_at",
    )
    purchase_stats = (
        aggregate_purchases(lines)
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                purchase_count="count(*)", last_purchase_at="max(purchased_at)"
            )
        )
    )
    favourite_categories = (
        lines.join(
            deduplicate_master(products, "product_id").select("product_id", "category"),
            "product_id",
            "left",
        )
        .groupBy("customer_id", "category")
        .agg(*to_aliased_columns(lines="count(*)"))
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                favourite_category="min(if(category IS NULL, NULL, struct(-lines, category))).category"
            )
        )
    )
    session_stats = (
        cleaned_events.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                session_count="count(DISTINCT session_id)",
                last_seen_at="max(event_time)",
            )
        )
    )
    overview = master_customers
    for feature_df in (purchase_stats, favourite_categories, session_stats):
        overview = overview.join(feature_df, "customer_id", "full")
    return overview.fillna(
        {"in_master": False, "purchase_count": 0, "session_count": 0}
    )


def resolve_customer_identities(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Cluster customer IDs that are transitively linked by shared email addresses or web sessions.

    `accounts` contains every `customer_id` and `email` ever ingested. IDs that share an identifier
    each get one edge to the smallest ID in the group, which avoids generating all pairwise edges.
    """
    email_key_expr = f"CASE WHEN contains(email, '@') THEN 'email ' || {ascii_lower('trim(email)')} END"
    identifiers = accounts.selectExpr(
        "customer_id", f"{email_key_expr} AS trait"
    ).union(
        events.selectExpr("customer_id", f"'session ' || {blank_as_null('session_id')}")
    )
    identifiers = materialize(
        identifiers.filter(f"NOT {is_blank('customer_id')}").distinct()
    )
    shared_identifiers = aggregate_by_key(
        identifiers.dropna(), ["trait"], other="min(customer_id)", holders="count(*)"
    ).filter("holders > 1")
    components = connected_components(
        identifiers.join(shared_identifiers, "trait").selectExpr(
            "customer_id AS node", "other"
        )
    )
    cluster_sizes = aggregate_by_key(
        components, ["component"], size="count(*) + 1"
    ).toDF("cluster_id", "cluster_size")
    return (
        identifiers.select("customer_id")
        .distinct()
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .selectExpr("customer_id", "coalesce(component, customer_id) AS cluster_id")
        .join(cluster_sizes, "cluster_id", "left")
        .selectExpr(
            "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
        )
    )
