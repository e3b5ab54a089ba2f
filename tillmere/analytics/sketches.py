"""Approximate aggregations that use bounded-size sketches where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns
from tillmere.operators.keyed import null_safe_join
from tillmere.operators.validation import filter_timestamped_lines
from tillmere.sources.scratch import materialize

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Enough counters to keep each value's count error below 0.1% of the total row count.
MAX_ITEMS_TRACKED = 4_096


def daily_sketches(accepted: DataFrame) -> DataFrame:
    """Build line counts and mergeable HyperLogLog sketches of orders and customers per day and channel."""
    return (
        filter_timestamped_lines(accepted)
        .groupBy("order_date", "channel")
        .agg(
            *to_aliased_columns(
                line_count="count(*)",
                order_sketch=f"hll_sketch_agg(order_id, {SKETCH_BITS})",
                customer_sketch=f"hll_sketch_agg(customer_id, {SKETCH_BITS})",
            )
        )
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct orders and customers per channel, by month and overall (`all`)."""
    period_expr = "explode(array(substring_index(CAST(order_date AS STRING), '-', 2), 'all')) AS period"
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("period", "channel")
        .agg(
            *to_aliased_columns(
                line_count="sum(line_count)",
                approx_orders="hll_sketch_estimate(hll_union_agg(order_sketch))",
                approx_customers="hll_sketch_estimate(hll_union_agg(customer_sketch))",
            )
        )
    )


def estimate_order_value_quantiles(accepted: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per channel and currency, with the exact count, min and max.

    The sketch uses doubles, so each estimate is replaced by the nearest actual order value.
    """
    group_keys = ["channel", "order_currency"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_values = materialize(
        accepted.filter("order_id IS NOT NULL AND line_total IS NOT NULL")
        .groupBy(*group_keys, "order_id")
        .agg(*to_aliased_columns(value="sum(line_total)"))
        .drop("order_id")
    )
    quantiles_expr = f"percentile_approx(value, array({', '.join(map(str, quantiles.values()))}), {QUANTILE_ACCURACY})"
    estimates = materialize(
        order_values.groupBy(*group_keys).agg(
            *to_aliased_columns(estimates=quantiles_expr)
        )
    )
    nearest_value_aggs = {
        name: f"min(struct(abs(value - estimates[{index}]), value)).value"
        for index, name in enumerate(quantiles)
    }
    measures = to_aliased_columns(
        order_count="count(*)",
        min_value="min(value)",
        **nearest_value_aggs,
        max_value="max(value)",
    )
    return (
        null_safe_join(order_values, estimates, group_keys, "inner")
        .groupBy(*group_keys)
        .agg(*measures)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least `min_share` of a key column's non-null rows, in a single pass.

    Counts are approximate, so the cutoff is lowered to 75% of `min_share` to avoid false negatives.
    """
    cutoff = 0.75 * min_share
    top_k = int(2 / min_share)
    stack_args = ", ".join(f"'{key}', {key}" for key in keys)
    return (
        df.selectExpr(f"stack({len(keys)}, {stack_args}) AS (key_name, value)")
        .filter("value IS NOT NULL")
        .groupBy("key_name")
        .agg(
            *to_aliased_columns(
                top=f"approx_top_k(value, {top_k}, {max(MAX_ITEMS_TRACKED, 20 * top_k)})",
                total_rows="count(*)",
            )
        )
        .selectExpr("key_name", "inline(top) AS (key_value, approx_rows)", "total_rows")
        .filter(f"approx_rows >= {cutoff!r}D * total_rows")
    )
