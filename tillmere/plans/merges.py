"""Upsert incoming batches into tables that hold the latest version of each record.

Each merge keeps the highest version per key, so merges are idempotent and independent of batch order.
Order line and customer batches are appended; existing files are not rewritten until
`compact_merged_tables` runs.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmere.functions.columns import hash_bucket, with_columns
from tillmere.functions.typed import read_time
from tillmere.lake import Lake
from tillmere.operators.enrichment import cast_orders
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.masters import get_latest_versions
from tillmere.operators.validation import with_rejection_reasons
from tillmere.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from tillmere.sources.revisions import apply_revision
from tillmere.sources.tables import Table, create_empty_df

# Raw strings are stored alongside the typed columns to break ties between versions.
_TEXT_SOURCE_COLUMNS = {
    "timestamp_text": "order_timestamp",
    "quantity_text": "quantity",
    "price_text": "unit_price",
}


def merge_order_lines(lake: Lake, orders_df: DataFrame, batch_name: str) -> None:
    """Upsert a batch of new, re-sent and corrected order lines, keeping the latest by `landed_at`.

    Lines that fail validation or lack an order ID or product ID are quarantined under `batch_name`.
    """
    missing_key_expr = (
        "CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key' END"
    )
    checked_df = with_rejection_reasons(
        orders_df.selectExpr(*ORDER_FIELDS, "landed_at")
    )
    checked_df = with_columns(
        checked_df, reasons=f"nullif(concat_ws(',', reasons, {missing_key_expr}), '')"
    )
    lake.unmerged_order_lines.replace_folders(
        checked_df.filter("reasons IS NOT NULL"), delivery=batch_name
    )

    typed_df = cast_orders(
        with_columns(checked_df.filter("reasons IS NULL"), **_TEXT_SOURCE_COLUMNS),
        read_time=read_time,
    )
    lake.latest_order_lines.append(
        _to_bucketed_rows(lake, lake.latest_order_lines.base, typed_df, "order_id")
    )


def latest_order_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    return lake.latest_order_lines.read(spark).drop(*_TEXT_SOURCE_COLUMNS, "bucket")


def upsert_customers(lake: Lake, batch_df: DataFrame) -> None:
    """Insert, update and delete customers. Rows without `changed_at` belong to the initial load.

    After compaction, a deleted customer is retained only as a tombstone (ID and deletion time),
    which prevents a late-arriving older update from restoring the record.
    """
    versions_df = _to_bucketed_rows(lake, lake.customers.base, batch_df, "customer_id")
    redaction_exprs = {
        name: f"CASE WHEN removed IS NOT TRUE THEN {name} END"
        for name in CUSTOMER_FIELDS[1:]
    }
    lake.customers.append(with_columns(versions_df, **redaction_exprs))


def read_current_customers(spark: SparkSession, lake: Lake) -> DataFrame:
    active_df = lake.customers.read(spark).filter("removed IS NOT TRUE")
    return active_df.selectExpr(*CUSTOMER_FIELDS, "changed_at")


def record_removals(lake: Lake, updates_df: DataFrame) -> None:
    """Record each customer's deletion status without storing other customer attributes."""
    lake.removals.append(
        _to_bucketed_rows(lake, lake.removals.base, updates_df, "customer_id")
    )


def compact_merged(spark: SparkSession, lake: Lake) -> None:
    """Compact appended batches into their base tables, dropping all superseded versions."""
    for table in (lake.latest_order_lines, lake.customers, lake.removals):
        if table.exists(spark):
            table.compact(spark)


def upsert_products(lake: Lake, batch_df: DataFrame) -> None:
    """Upsert products into the catalogue table. Rows without `changed_at` come from a master data snapshot.

    An updated product keeps only its latest update. Other products keep all rows from their most recent
    snapshot, including duplicates, so that a restatement reflects only the updates.
    """
    table = lake.catalogue
    incoming_df = _to_bucketed_rows(lake, table, batch_df, "product_id")

    def merge_buckets(existing_df: DataFrame) -> tuple[set[str], DataFrame]:
        buckets = table.partitions_of(incoming_df)
        existing_df = existing_df.filter(table.within(buckets))
        snapshot_df = incoming_df.filter("changed_at IS NULL")
        base_df = _exclude_products(
            existing_df.filter("changed_at IS NULL"), snapshot_df
        ).unionByName(snapshot_df)
        updates_df = get_latest_versions(
            existing_df.unionByName(incoming_df).filter("changed_at IS NOT NULL"),
            "product_id",
        )
        return buckets, _exclude_products(base_df, updates_df).unionByName(updates_df)

    apply_revision(batch_df.sparkSession, table, merge_buckets)


def read_current_catalogue(spark: SparkSession, lake: Lake) -> DataFrame:
    return lake.catalogue.read_or_empty(spark).selectExpr(*PRODUCT_FIELDS)


def _exclude_products(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return df.join(
        aggregate_by_key(excluded_df, ["product_id"]), "product_id", "left_anti"
    )


def _to_bucketed_rows(
    lake: Lake, table: Table, batch_df: DataFrame, key: str
) -> DataFrame:
    """Drop null keys, assign hash buckets and align to the table schema, filling missing columns with null."""
    aligned_df = batch_df.unionByName(
        create_empty_df(batch_df.sparkSession, table.schema), allowMissingColumns=True
    )
    bucketed_df = with_columns(
        aligned_df.filter(f"{key} IS NOT NULL"),
        bucket=hash_bucket(key, lake.key_buckets),
    )
    return bucketed_df.selectExpr(*table.schema.names)
