"""Sales by period, channel, category, region and payment method. Currencies are never mixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import (
    cast_money,
    cast_money_or_zero,
    to_aliased_columns,
    safe_divide,
    with_columns,
)
from tillmere.functions.times import MIN_TIMESTAMP, month_start, utc_date, week_start
from tillmere.operators.as_of import as_of_lookup
from tillmere.operators.summary import ORDER_COUNT
from tillmere.operators.validation import filter_timestamped_lines
from tillmere.sources.scratch import materialize
from tillmere.sources.sizing import MEMORY_EXPANSION_FACTOR, repartition_by_keys

REVENUE_AGG = {"revenue": cast_money_or_zero("sum(line_total)")}

# Maps each dimension to the flag column that marks it as rolled up.
_ROLLUP_DIMENSIONS = {
    "order_month": "all_months",
    "channel": "all_channels",
    "category": "all_categories",
}
BASELINE_WEEKS = 4


def build_sales_rollup(validated: DataFrame) -> DataFrame:
    """Build all subtotals over month, channel and category, with exact distinct order and customer counts.

    A cube with two distinct counts would shuffle each line 24 times. Instead, each ID is pre-aggregated
    to the finest grain, and each resulting row gets a bitmask of the grouping levels at which it counts
    for that ID. This makes the counts additive, so only totals are exploded to the eight levels.
    """
    stacked_ids = with_columns(
        validated, order_month=month_start(utc_date("order_timestamp"))
    ).selectExpr(
        "order_currency",
        *_ROLLUP_DIMENSIONS,
        """stack(2,
            true, order_id, quantity, line_total,
            false, customer_id, NULL, NULL) AS (is_order, id, units, amount)""",
    )
    group_keys = ["order_currency", *_ROLLUP_DIMENSIONS, "is_order"]
    sum_aggs = to_aliased_columns(units="sum(units)", amount=cast_money("sum(amount)"))
    finest_grain = (
        repartition_by_keys(
            stacked_ids, *group_keys, "id", expansion=2 * MEMORY_EXPANSION_FACTOR
        )
        .groupBy(*group_keys, "id")
        .agg(*sum_aggs)
    )
    with_mask = _add_first_occurrence_mask(
        repartition_by_keys(finest_grain, "id", expansion=2 * MEMORY_EXPANSION_FACTOR)
    )
    totals = with_mask.groupBy(*group_keys, "counted_levels").agg(
        *sum_aggs, *to_aliased_columns(ids="count(id)")
    )

    totals_by_level = totals.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(_ROLLUP_DIMENSIONS) - 1})) AS level"
    )
    is_rolled_up = {
        column: f"getbit(level, {bit}) = 1"
        for bit, column in enumerate(_ROLLUP_DIMENSIONS)
    }
    rolled_up = with_columns(
        totals_by_level,
        **{
            column: f"if({condition}, NULL, {column})"
            for column, condition in is_rolled_up.items()
        },
    )
    flag_cols = to_aliased_columns(
        **{
            _ROLLUP_DIMENSIONS[column]: condition
            for column, condition in is_rolled_up.items()
        }
    )
    distinct_count_expr = "sum(ids * getbit(counted_levels, level))"
    return rolled_up.groupBy("order_currency", *_ROLLUP_DIMENSIONS, *flag_cols).agg(
        *to_aliased_columns(
            order_count=f"coalesce({distinct_count_expr} FILTER (WHERE is_order), 0)",
            customer_count=f"coalesce({distinct_count_expr} FILTER (WHERE NOT is_order), 0)",
            units_sold="sum(units)",
            revenue=cast_money("sum(amount)"),
        )
    )


def _add_first_occurrence_mask(finest_grain: DataFrame) -> DataFrame:
    """Add `counted_levels`, a bitmask of the levels at which a row is its ID's first occurrence in its group.

    Every subset of the three dimensions is a prefix of one of their three rotations. Sorting by that
    rotation makes a group's rows adjacent, so the first is the one that differs from the previous row.
    """
    dimensions = list(_ROLLUP_DIMENSIONS)
    is_first = {}
    df = with_columns(
        finest_grain, _hash="xxhash64(id)", cell=f"struct({', '.join(dimensions)})"
    )
    for rotation in range(len(dimensions)):
        sort_keys, lag_col = (
            dimensions[rotation:] + dimensions[:rotation],
            f"previous_{rotation}",
        )
        window = f"PARTITION BY _hash, id, is_order, order_currency ORDER BY {', '.join(sort_keys)}"
        df = with_columns(df, **{lag_col: f"lag(cell) OVER ({window})"})
        for prefix_len in range(len(dimensions) + 1):
            level = sum(1 << dimensions.index(name) for name in sort_keys[prefix_len:])
            change_conditions = (
                f"NOT {lag_col}.{name} <=> {name}" for name in sort_keys[:prefix_len]
            )
            is_first.setdefault(
                level, " OR ".join([f"{lag_col} IS NULL", *change_conditions])
            )
    bit_exprs = (
        f"if({condition}, {1 << level}, 0)" for level, condition in is_first.items()
    )
    return with_columns(df, counted_levels=" + ".join(bit_exprs))


def compute_rolling_revenue(validated: DataFrame) -> DataFrame:
    """Compute daily category revenue with totals for the trailing 7 calendar days, the prior 7 and the month to date."""
    daily_revenue = (
        filter_timestamped_lines(validated)
        .groupBy("order_date", "category", "order_currency")
        .agg(*to_aliased_columns(**REVENUE_AGG))
    )

    # Each window partition is already aggregated to one row per day.
    def sum_revenue_over(frame: str, partition_suffix: str = "") -> str:
        window = f"PARTITION BY category, order_currency{partition_suffix} ORDER BY unix_date(order_date)"
        return cast_money_or_zero(f"sum(revenue) OVER ({window} RANGE BETWEEN {frame})")

    rolling_revenue = with_columns(
        daily_revenue,
        revenue_7d=sum_revenue_over("6 PRECEDING AND CURRENT ROW"),
        prior_7d=sum_revenue_over("13 PRECEDING AND 7 PRECEDING"),
        month_to_date=sum_revenue_over(
            "UNBOUNDED PRECEDING AND CURRENT ROW", f", {month_start('order_date')}"
        ),
    )
    return with_columns(
        rolling_revenue,
        week_ratio=f"CASE WHEN prior_7d > 0 THEN {safe_divide('revenue_7d', 'prior_7d')} END",
    )


def compute_revenue_by_region_and_tier(validated: DataFrame) -> DataFrame:
    """Compute customer counts, order counts and revenue by customer country, state and loyalty tier.

    Lines are partitioned by order to avoid skew from a guest account. Each order is attributed to just one
    of its customers in the group, so per-customer order counts sum to the distinct order count.
    """
    group_keys = ["country", "state", "loyalty_tier", "order_currency"]
    lines = with_columns(validated, _hash="xxhash64(coalesce(order_id, customer_id))")
    order_keys = ["_hash", "order_id", *group_keys]
    customer_orders = (
        repartition_by_keys(lines, "_hash")
        .groupBy(*order_keys, "customer_id")
        .agg(*to_aliased_columns(line_total="sum(line_total)"))
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(order_keys)} ORDER BY customer_id)"
    )
    customer_totals = (
        with_columns(
            customer_orders, credited=f"order_id IS NOT NULL AND {row_number_expr} = 1"
        )
        .groupBy(*group_keys, "customer_id")
        .agg(
            *to_aliased_columns(
                orders="count_if(credited)", line_total="sum(line_total)"
            )
        )
    )
    segment_totals = customer_totals.groupBy(*group_keys).agg(
        *to_aliased_columns(
            customer_count="count(customer_id)",
            order_count="coalesce(sum(orders), 0)",
            **REVENUE_AGG,
        )
    )
    return with_columns(
        segment_totals,
        revenue_per_order=safe_divide("revenue", "order_count"),
        revenue_share=safe_divide(
            "revenue", "sum(revenue) OVER (PARTITION BY order_currency)"
        ),
    )


def compute_revenue_by_tier_at_purchase(
    accepted: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute monthly revenue by loyalty tier at purchase time, looked up in the customer history.

    Joining the current master instead would attribute a customer's earlier spend to their current tier.
    """
    tier_periods = history.selectExpr(
        "customer_id",
        f"coalesce(valid_from, {MIN_TIMESTAMP}) AS valid_from",
        "valid_to",
        "loyalty_tier",
    )
    lines = filter_timestamped_lines(accepted).select(
        "customer_id", "order_timestamp", "order_id", "order_currency", "line_total"
    )
    group_keys = to_aliased_columns(
        order_month=month_start(utc_date("order_timestamp")),
        loyalty_tier="if(nearest.valid_to <= order_timestamp, NULL, nearest.loyalty_tier)",
    )
    lines_with_tier = as_of_lookup(
        lines,
        materialize(tier_periods),
        ["customer_id"],
        "order_timestamp",
        ["valid_from"],
    )
    return lines_with_tier.groupBy(*group_keys, "order_currency").agg(
        *to_aliased_columns(**ORDER_COUNT, **REVENUE_AGG)
    )


def compute_payment_mix(accepted: DataFrame) -> DataFrame:
    """Compute each payment method's share of weekly revenue per channel and currency."""
    week_key = to_aliased_columns(week_start=week_start(utc_date("order_timestamp")))
    grouped = accepted.groupBy(*week_key, "channel", "order_currency", "payment_method")
    method_totals = grouped.agg(*to_aliased_columns(**ORDER_COUNT, **REVENUE_AGG))
    channel_total_expr = (
        "sum(revenue) OVER (PARTITION BY week_start, channel, order_currency)"
    )
    return with_columns(
        method_totals, revenue_share=safe_divide("revenue", channel_total_expr)
    )


def detect_daily_sales_anomalies(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each channel's daily line count with the median of the same weekday in earlier weeks.

    Each daily count is exploded to the later dates whose baseline includes it, so those dates get a row
    even if they have no sales. The report ends at the latest partition date in `orders`.
    """
    daily_counts = (
        filter_timestamped_lines(accepted)
        .groupBy("order_date", "channel")
        .agg(*to_aliased_columns(lines="count(*)"))
    )
    with_baseline = (
        daily_counts.selectExpr("*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks")
        .groupBy(
            *to_aliased_columns(order_date="date_add(order_date, 7 * weeks)"), "channel"
        )
        .agg(
            *to_aliased_columns(
                line_count="sum(if(weeks = 0, lines, 0))",
                baseline="median(if(weeks > 0, lines, NULL))",
            )
        )
    )
    verdict_expr = """CASE
        WHEN baseline IS NULL THEN 'no_history'
        WHEN line_count > 2 * baseline THEN 'spike'
        WHEN line_count < baseline / 2 THEN 'drop'
        ELSE 'normal'
    END"""
    latest_partition_date = orders.selectExpr("max(folder_date)").scalar()
    return with_columns(
        with_baseline.filter(F.col("order_date") <= latest_partition_date),
        verdict=verdict_expr,
    )
