"""Reapply PII purges and product updates to master data so that rebuilds do not revert them."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import with_columns
from tillmere.lake import Lake
from tillmere.sources.revisions import finish_revision

PII_FIELDS = ("first_name", "last_name", "email")


def redact_pii(df: DataFrame, deleted_df: DataFrame) -> DataFrame:
    """Set the name and email columns to null for rows whose `customer_id` is in `deleted_df`."""
    flagged_df = df.join(
        deleted_df.selectExpr("customer_id", "true AS removed"), "customer_id", "left"
    )
    redacted_df = with_columns(
        flagged_df, **{name: f"if(removed, NULL, {name})" for name in PII_FIELDS}
    )
    return redacted_df.select(*df.columns)


def apply_customer_redactions(lake: Lake, customers_df: DataFrame) -> DataFrame:
    """Return the customer master data with PII redacted for purged customers."""
    spark = customers_df.sparkSession
    if not lake.removals.exists(spark):
        return customers_df
    return redact_pii(customers_df, lake.removals.read(spark).filter("removed"))


def apply_product_updates(lake: Lake, products_df: DataFrame) -> DataFrame:
    """Replace all master data rows for each updated product with its latest update."""
    spark = products_df.sparkSession
    finish_revision(spark, lake.catalogue)
    if not lake.catalogue.exists(spark):
        return products_df
    updates_df = (
        lake.catalogue.read(spark)
        .filter("changed_at IS NOT NULL")
        .select(*products_df.columns)
    )
    return updates_df.unionByName(
        products_df.join(updates_df, "product_id", "left_anti")
    )
