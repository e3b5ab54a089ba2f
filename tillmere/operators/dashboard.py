"""Dashboard views of the daily summary: headline totals and a formatted table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.display import format_count, format_money
from tillmere.functions.typed import measure_or_zero
from tillmere.operators.enrichment import with_order_date
from tillmere.operators.summary import SUMMARY_KEYS
from tillmere.schemas import SALES_MEASURES


def coerce_measures(
    df: DataFrame, columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Cast measures to numbers, replacing missing, non-numeric or infinite values with 0.

    If `suffix` is given, add the results as new columns and keep the originals.
    """
    return with_columns(
        df, **{name + suffix: measure_or_zero(name) for name in columns}
    )


def sales_totals(summary_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the headline totals, which are all zero for an empty summary.

    Unless `group_by` includes the currency, amounts are summed across currencies without conversion.
    An order is counted once for each summary row it contributes to.
    """
    return (
        coerce_measures(summary_df, ["gross_sales", "order_count", "units_sold"])
        .groupBy(*group_by)
        .agg(
            *to_aliased_columns(
                total_sales="CAST(coalesce(sum(gross_sales), 0) AS DECIMAL(38, 2))",
                total_orders="CAST(coalesce(sum(order_count), 0) AS BIGINT)",
                total_units="CAST(coalesce(sum(units_sold), 0) AS BIGINT)",
                gold_rows="count(*)",
            )
        )
    )


def sales_totals_by_currency(lines_df: DataFrame) -> DataFrame:
    """Compute headline totals per currency from silver lines, with both distinct and summed order counts."""
    order_subtotals_df = (
        with_order_date(lines_df)
        .groupBy(*SUMMARY_KEYS, "order_id")
        .agg(*to_aliased_columns(sales="sum(line_total)", units="sum(quantity)"))
    )
    return order_subtotals_df.groupBy("order_currency").agg(
        *to_aliased_columns(
            total_sales="CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2))",
            total_units="coalesce(sum(units), 0)",
            gold_rows="count(DISTINCT struct(order_date, channel, category))",
            summed_orders="count(order_id)",
            distinct_orders="count(DISTINCT order_id)",
        )
    )


def sales_report(feed_df: DataFrame) -> DataFrame:
    """Format each summary row as seven non-null display columns, alongside its `row_position`."""
    return coerce_measures(feed_df, SALES_MEASURES.names).selectExpr(
        "row_position",
        *(
            f"coalesce(CAST({name} AS STRING), '') AS {name}"
            for name in ("order_date", "channel", "category")
        ),
        *(f"{format_count(name)} AS {name}" for name in ("order_count", "units_sold")),
        *(
            f"{format_money(name)} AS {name}"
            for name in ("gross_sales", "avg_line_total")
        ),
    )
