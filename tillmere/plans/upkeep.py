"""Table maintenance: small-file compaction and PII purges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import hash_bucket, to_aliased_columns, with_columns
from tillmere.functions.times import utc_date
from tillmere.functions.typed import read_time
from tillmere.lake import Lake
from tillmere.plans.amendments import PII_FIELDS, redact_pii
from tillmere.plans.merges import record_removals
from tillmere.session import scoped_settings, get_task_slots
from tillmere.sources.revisions import apply_revision
from tillmere.sources.scratch import materialize, materialize_measured
from tillmere.sources.sizing import fits_broadcast
from tillmere.sources.tables import Table

COMPACTED_FILE_ROWS = 2_000_000


def compact_orders(
    lake: Lake, orders_df: DataFrame, file_rows: int = COMPACTED_FILE_ROWS
) -> None:
    """Compact orders into Parquet files partitioned by order date, preserving their raw values.

    Each file has at most `file_rows` rows. High-volume dates are written by multiple tasks, while a
    date that fits in one file is never split.
    """
    table = lake.compacted_orders
    dated_df = with_columns(
        orders_df, order_date=utc_date(read_time("order_timestamp"))
    )
    keyed_df = with_columns(dated_df, folder="struct(order_date)")
    file_counts_df = keyed_df.groupBy("folder").agg(
        *to_aliased_columns(files=f"ceil(count(*) / {file_rows})")
    )
    file_counts_df, totals = materialize_measured(
        file_counts_df, files="coalesce(sum(files), 0)"
    )
    # The broadcast has only one row per date. File assignment hashes each row's content and source,
    # so it is deterministic across task retries.
    joined_df = keyed_df.join(F.broadcast(file_counts_df), "folder")
    bucketed_df = with_columns(
        joined_df, file=hash_bucket(", ".join(orders_df.columns), "files")
    )
    num_partitions = max(get_task_slots(orders_df.sparkSession), totals["files"] // 16)
    # Several buckets for a date may hash to the same task, which would write them as one file without this limit.
    with scoped_settings(
        orders_df.sparkSession, {"spark.sql.files.maxRecordsPerFile": str(file_rows)}
    ):
        table.replace(
            bucketed_df.repartition(num_partitions, "order_date", "file"), gather=False
        )


def purge_customers(lake: Lake, updates_df: DataFrame) -> None:
    """Redact deleted customers' names and emails in the batch silver order tables, keeping the sales records.

    Deletions are recorded first so that later builds apply the same redactions. Only date partitions
    that still contain their PII are rewritten, and the old files are deleted as part of the rewrite.
    """
    record_removals(lake, updates_df)
    deleted_df = materialize(
        lake.removals.read(updates_df.sparkSession)
        .filter("removed")
        .select("customer_id")
    )
    for table in (lake.orders_enriched, lake.orders_validated):
        _purge(table, deleted_df)


def _purge(table: Table, deleted_df: DataFrame) -> None:
    def redact_partitions(lines_df: DataFrame) -> tuple[set[str], DataFrame]:
        pii_df = lines_df.filter(f"coalesce({', '.join(PII_FIELDS)}) IS NOT NULL")
        customer_dates_df = pii_df.select("order_date", "customer_id").distinct()
        affected_dates = table.partitions_of(
            customer_dates_df.join(deleted_df, "customer_id", "left_semi")
        )
        return affected_dates, redact_pii(
            lines_df.filter(table.within(affected_dates)), deleted_df
        )

    apply_revision(
        deleted_df.sparkSession,
        table,
        redact_partitions,
        gather=not fits_broadcast(deleted_df),
    )
