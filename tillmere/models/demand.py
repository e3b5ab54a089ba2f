"""Forecast daily demand per category from level, trend and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import date_literal
from tillmere.operators.keyed import null_safe_join
from tillmere.operators.validation import filter_timestamped_lines
from tillmere.sources.scratch import materialize

# A day is an outlier (demand spike or outage) if total sales are above or below expected by more than this factor.
OUTLIER_THRESHOLD = 1.5


def forecast_demand(
    validated_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    seasonal_half_life: float = 28,
    share_half_life: float = 14,
) -> DataFrame:
    """Return daily `forecast_units` and `actual_units` per category for `horizon_days` days from `start_date`.

    Seasonality and trend are estimated from total sales to reduce noise, using medians for robustness to
    spikes and outages. The total is then allocated to categories by their share of sales. All history is
    used, with exponentially decaying weights whose half-lives are given in days.
    """
    daily_sales = materialize(
        filter_timestamped_lines(validated_df)
        .groupBy(
            "category",
            *to_aliased_columns(
                day=f"datediff(order_date, {date_literal(start_date)})"
            ),
        )
        .agg(*to_aliased_columns(units="coalesce(sum(quantity), 0)"))
    )
    history = daily_sales.filter("day < 0")
    daily_totals = _daily_total_units(history)
    expected_expr = _expected_units_expr(daily_totals, seasonal_half_life)

    weight_expr = _decay_weight_expr(share_half_life)
    inlier_filter = f"FILTER (WHERE units BETWEEN expected / {OUTLIER_THRESHOLD} AND expected * {OUTLIER_THRESHOLD})"
    level, mean, total = (
        with_columns(daily_totals, expected=expected_expr, weight=weight_expr)
        .selectExpr(
            f"try_divide(sum(weight * units) {inlier_filter}, sum(weight * expected) {inlier_filter})",
            "coalesce(sum(weight * units) / sum(weight), 0)",
            "sum(weight * units)",
        )
        .first()
    )
    if not level:
        # Sales are too sparse to estimate seasonality, so fall back to the weighted mean.
        level, expected_expr = mean, "1"
    shares = history.groupBy("category").agg(
        *to_aliased_columns(
            share=f"{level!r}D * sum({weight_expr} * units) / {total or 1.0!r}D"
        )
    )
    forecast = with_columns(shares, day=f"explode(sequence(0, {horizon_days - 1}))")
    return null_safe_join(
        forecast, daily_sales, ["category", "day"], "left"
    ).selectExpr(
        "category",
        f"date_add({date_literal(start_date)}, day) AS forecast_date",
        "coalesce(units, 0) AS actual_units",
        f"share * {expected_expr} AS forecast_units",
    )


def _decay_weight_expr(half_life: float) -> str:
    return f"pow(2, day / {half_life!r}D)"


def _daily_total_units(history: DataFrame) -> DataFrame:
    """Return total units across categories for each day since the first sale, zero-filling days with no sales."""
    sales = history.select("day", "units")
    calendar = sales.selectExpr("explode(sequence(min(day), -1)) AS day").selectExpr(
        "day", "0L AS units"
    )
    return materialize(
        sales.union(calendar)
        .groupBy("day")
        .agg(*to_aliased_columns(units="sum(units)"))
    )


def _expected_units_expr(daily_totals: DataFrame, half_life: float) -> str:
    """Build a SQL expression for expected total units on `day`: its weekday median projected at median growth."""

    def weighted_median_expr(value_expr: str) -> str:
        return f"coalesce(percentile({value_expr}, 0.5, ceil(1e15 * {_decay_weight_expr(half_life)})), 0)"

    four_week_lag_expr = "lag(units, 4) OVER (PARTITION BY pmod(day, 7) ORDER BY day)"
    growth_df = with_columns(
        daily_totals, growth=f"ln(try_divide(units, {four_week_lag_expr})) / 28"
    )
    (growth_rate,) = growth_df.selectExpr(weighted_median_expr("growth")).first()
    trend_expr = f"exp({growth_rate!r}D * day)"
    detrended_df = with_columns(
        daily_totals, level=f"if(units = 0, 0, try_divide(units, {trend_expr}))"
    )
    weekday_medians = detrended_df.selectExpr(
        *(
            weighted_median_expr(f"if(pmod(day, 7) = {day}, level, NULL)")
            for day in range(7)
        )
    ).first()
    return f"(array({', '.join(f'{units!r}D' for units in weekday_medians)})[pmod(day, 7)] * {trend_expr})"
