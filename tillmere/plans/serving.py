"""Serve the published summary and sales totals to the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmere.lake import Lake
from tillmere.operators import dashboard
from tillmere.schemas import PUBLISHED_SUMMARY, SALES_TOTALS, string_schema
from tillmere.sources import storage
from tillmere.sources.file_tree import publish_file
from tillmere.sources.json_files import read_json_parts, with_row_positions
from tillmere.sources.tables import create_empty_df

# Read as strings so that non-numeric measures can default to zero instead of failing the dashboard.
_SUMMARY_STRING_SCHEMA = string_schema(PUBLISHED_SUMMARY.names)


def dashboard_feed(
    spark: SparkSession, lake: Lake, columns: StructType = PUBLISHED_SUMMARY
) -> DataFrame:
    """Read the exported summary, adding a sequential `row_position` across files in file name order."""
    summary_df = read_json_parts(spark, lake.summary_export, columns)
    return with_row_positions(summary_df).selectExpr("row_position", *columns.names)


def dashboard_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    return dashboard.sales_totals(
        read_json_parts(spark, lake.summary_export, _SUMMARY_STRING_SCHEMA)
    )


def dashboard_report(spark: SparkSession, lake: Lake) -> DataFrame:
    return dashboard.sales_report(dashboard_feed(spark, lake, _SUMMARY_STRING_SCHEMA))


def publish_totals(lake: Lake, summary_df: DataFrame) -> None:
    """Atomically replace the single-line totals file so that polling readers never see a partial write."""
    (totals_json,) = (
        dashboard.sales_totals(summary_df).selectExpr("to_json(struct(*))").first()
    )
    publish_file(summary_df.sparkSession, lake.totals_file, totals_json + "\n")


def published_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the latest published totals, or zeros if none have been published."""
    if not storage.exists(spark, lake.totals_file):
        return dashboard.sales_totals(create_empty_df(spark, PUBLISHED_SUMMARY))
    return spark.read.schema(SALES_TOTALS).json(lake.totals_file, mode="FAILFAST")
