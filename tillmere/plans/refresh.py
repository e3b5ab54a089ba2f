"""Pipelines that span multiple lake zones."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmere.lake import Lake
from tillmere.operators.keyed import null_safe_join
from tillmere.operators.summary import SUMMARY_KEYS
from tillmere.plans.bronze import Bronze, copy_raw, load_bronze
from tillmere.plans.gold import build_gold
from tillmere.plans.merges import upsert_products
from tillmere.plans.silver import build_silver
from tillmere.sources import storage
from tillmere.sources.scratch import materialize

_COMPARED_MEASURES = ("order_count", "units_sold", "gross_sales")


def full_refresh(
    spark: SparkSession, lake: Lake, processed_at: datetime | None = None
) -> None:
    """Sync raw to bronze, rebuild silver from the screened order files, and publish gold.

    A failure stops all downstream stages. Every stage overwrites its output, so reruns are safe.
    """
    copy_raw(spark, lake, only_changed=storage.exists(spark, lake.bronze_files))
    build_silver(lake, load_bronze(spark, replace(lake, bronze_format="screened")))
    build_gold(spark, lake, processed_at)


def restate_gold(
    lake: Lake,
    bronze: Bronze,
    product_updates_df: DataFrame,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Upsert catalogue changes, rebuild silver and gold, and return the summary rows that changed."""
    spark = product_updates_df.sparkSession
    previous_df = materialize(lake.daily_sales_summary.read_or_empty(spark))
    upsert_products(
        lake, bronze.products.unionByName(product_updates_df, allowMissingColumns=True)
    )
    build_silver(lake, bronze)
    build_gold(spark, lake, processed_at)
    return diff_summaries(previous_df, lake.daily_sales_summary.read(spark))


def diff_summaries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the groups that were `added`, `removed` or `changed`, with their old and new measures."""
    measures = f"struct({', '.join(_COMPARED_MEASURES)})"
    joined_df = null_safe_join(
        old_df.selectExpr(*SUMMARY_KEYS, f"{measures} AS old"),
        new_df.selectExpr(*SUMMARY_KEYS, f"{measures} AS new"),
        SUMMARY_KEYS,
        "full",
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        *SUMMARY_KEYS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in _COMPARED_MEASURES
            for side in ("old", "new")
        ),
    )
