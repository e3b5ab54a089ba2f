"""Gold aggregations of silver order lines. Null dimensions form their own groups; currencies are never combined."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import local_date, timestamp_literal
from tillmere.operators.enrichment import with_order_date
from tillmere.schemas import SUMMARY_DIMENSIONS
from tillmere.session import scoped_settings
from tillmere.sources.scratch import materialize
from tillmere.sources.sizing import input_split_settings, repartition_by_keys

SUMMARY_KEYS = ("order_date", *SUMMARY_DIMENSIONS.names)

# Order counts are non-additive: an order is counted once in every group it appears in.
ORDER_COUNT = {"order_count": "count(DISTINCT order_id)"}
# Returns are negative order lines and reduce both sums.
SALES_SUMS = {"units_sold": "sum(quantity)", "gross_sales": "sum(line_total)"}
# Average per line, not per order. Unlike avg(), this reuses the sum already computed for sales.
AVG_LINE_TOTAL_TEMPLATE = (
    "CAST(try_divide(CAST({sales} AS DECIMAL(38, 6)), {lines}) AS DECIMAL(25, 6))"
)
AVG_LINE_TOTAL = {
    "avg_line_total": AVG_LINE_TOTAL_TEMPLATE.format(
        sales="sum(line_total)", lines="count(line_total)"
    )
}
SALES_MEASURES = {**ORDER_COUNT, **SALES_SUMS, **AVG_LINE_TOTAL}


def daily_sales_summary(lines_df: DataFrame) -> DataFrame:
    """Aggregate orders, units and sales by UTC date, channel, category and currency.

    If the input needs `input_split_settings`, the result is eagerly materialized to scratch storage,
    because Spark computes input splits at execution time.
    """
    repartitioned_df = repartition_by_keys(
        with_order_date(lines_df), *SUMMARY_KEYS, "order_id"
    )
    sales_df = repartitioned_df.groupBy(*SUMMARY_KEYS).agg(
        *to_aliased_columns(**SALES_MEASURES)
    )
    if not (settings := input_split_settings(lines_df)):
        return sales_df
    with scoped_settings(lines_df.sparkSession, settings):
        return materialize(sales_df)


def local_day_sales(lines_df: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate daily sales by calendar date in the shop's time zone."""
    date_columns = to_aliased_columns(
        local_date=local_date("order_timestamp", time_zone)
    )
    return lines_df.groupBy(*date_columns, *SUMMARY_DIMENSIONS.names).agg(
        *to_aliased_columns(**SALES_MEASURES)
    )


def with_processed_at(df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the run timestamp as a literal, so all outputs written from the result share the same value."""
    return with_columns(
        df, processed_at=timestamp_literal(processed_at or datetime.now(UTC))
    )


def sort_summary(summary_df: DataFrame) -> DataFrame:
    """Sort the summary for publishing by date, channel, category and currency, with nulls first."""
    return summary_df.orderBy(*SUMMARY_KEYS)


def daily_category_revenue(lines_df: DataFrame) -> DataFrame:
    grouped = with_order_date(lines_df).groupBy(
        "order_date", "category", "order_currency"
    )
    return grouped.agg(*to_aliased_columns(revenue="sum(line_total)"))


def customer_value(lines_df: DataFrame) -> DataFrame:
    """Compute lifetime spend per customer and currency."""
    return lines_df.groupBy("customer_id", "order_currency").agg(
        *to_aliased_columns(
            **ORDER_COUNT,
            units_sold="sum(quantity)",
            lifetime_value="sum(line_total)",
            first_order_at="min(order_timestamp)",
            last_order_at="max(order_timestamp)",
        )
    )
