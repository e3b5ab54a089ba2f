"""Build the gold tables from the silver tables and publish the daily summary."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmere.functions.times import date_literal
from tillmere.lake import Lake
from tillmere.operators import summary
from tillmere.plans.serving import publish_totals
from tillmere.schemas import PUBLISHED_SUMMARY, SALES_MEASURES
from tillmere.sources import storage
from tillmere.sources.json_files import export_json
from tillmere.sources.scratch import materialize


def build_gold(
    spark: SparkSession, lake: Lake, processed_at: datetime | None = None
) -> None:
    """Overwrite `daily_sales_summary` and its dashboard export, reading silver only once."""
    sales_df = summary.daily_sales_summary(lake.orders_enriched.read(spark))
    summary_df = materialize(summary.with_processed_at(sales_df, processed_at))
    lake.daily_sales_summary.replace(summary_df)
    export_summary(lake, summary_df)


def export_summary(
    lake: Lake, summary_df: DataFrame, with_totals: bool = False
) -> None:
    """Export the summary for the dashboard, refreshing the totals file if requested or previously published."""
    export_json(
        summary_df.selectExpr(*PUBLISHED_SUMMARY.names),
        lake.summary_export,
        summary.SUMMARY_KEYS,
    )
    if with_totals or storage.exists(summary_df.sparkSession, lake.totals_file):
        publish_totals(lake, summary_df)


def read_stored_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the summary table's keys and measures. The result is empty before the first build."""
    return lake.daily_sales_summary.read_or_empty(spark).selectExpr(
        *summary.SUMMARY_KEYS, *SALES_MEASURES.names
    )


def backfill_gold(
    lake: Lake,
    lines_df: DataFrame,
    start: date,
    end: date,
    processed_at: datetime | None = None,
) -> None:
    """Recompute the summary for order dates `start` to `end` inclusive, leaving other partitions untouched.

    `lines_df` holds silver order lines with `order_date`. Only silver partitions in that range are read.
    """
    if end < start:
        raise ValueError(f"The range {start} to {end} is empty.")
    in_range_df = lines_df.filter(
        f"order_date BETWEEN {date_literal(start)} AND {date_literal(end)}"
    )
    partition_dates = [
        str(start + timedelta(days=offset)) for offset in range((end - start).days + 1)
    ]
    summary_df = summary.with_processed_at(
        summary.daily_sales_summary(in_range_df), processed_at
    )
    lake.daily_sales_summary.replace_partitions(summary_df, partition_dates)
    export_summary(lake, lake.daily_sales_summary.read(lines_df.sparkSession))


def build_category_revenue(spark: SparkSession, lake: Lake) -> None:
    lake.daily_category_revenue.replace(
        summary.daily_category_revenue(lake.orders_validated.read(spark))
    )


def build_customer_value(spark: SparkSession, lake: Lake) -> None:
    lake.customer_value.replace(
        summary.customer_value(lake.orders_validated.read(spark))
    )
