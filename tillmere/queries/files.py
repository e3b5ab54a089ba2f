"""Queries for file ingestion, format conversion and validation."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmere.analytics import file_checks
from tillmere.functions.columns import to_aliased_columns
from tillmere.functions.times import timestamp_literal
from tillmere.operators.keyed import null_safe_join
from tillmere.operators.summary import ORDER_COUNT
from tillmere.plans import bronze, raw, upkeep
from tillmere.queries.dataset import Dataset
from tillmere.queries.sandbox import (
    split_into_arrival_batches,
    write_masters,
    write_orders,
    create_sandbox,
)
from tillmere.schemas import (
    CUSTOMERS,
    DATE_PARTITION_COLUMNS,
    EVENT_FIELDS,
    ORDER_FIELDS,
    ORDERS,
)
from tillmere.session import get_shuffle_partitions
from tillmere.sources import file_tree
from tillmere.sources.csv_files import read_csv, read_dated_csv, replace_csv
from tillmere.sources.deliveries import (
    EVENT_FILES,
    ORDER_FILES,
    screen_event_lines,
    screen_order_files,
    split_lines,
)


def upload_raw_zone(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Apply the uploads to an empty raw zone and return one row per stored file, with its checksum."""
    data, lake = create_sandbox(spark, extract_dir)
    return raw.upload_files(lake.raw, data.uploads).select(
        "relative_path", "size", "sha256", "upload_count"
    )


def file_inventory(spark: SparkSession, extract_dir: str) -> DataFrame:
    """List the folder, name and size of every file in the raw zone."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(lake.raw, data.uploads)
    return file_tree.file_inventory(spark, lake.raw)


def zone_copy(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Copy the raw zone to bronze byte for byte and return the copy manifest."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(lake.raw, data.uploads)
    return bronze.copy_raw(spark, lake)


def incremental_zone_sync(
    spark: SparkSession,
    extract_dir: str,
    last_copy: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Incrementally sync a bronze zone last copied at `last_copy` and return each file's sync action."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(
        lake.bronze_files,
        data.uploads.filter(f"uploaded_at < {timestamp_literal(last_copy)}"),
    )
    raw.upload_files(lake.raw, data.uploads)
    manifest = bronze.copy_raw(spark, lake, only_changed=True)
    return manifest.selectExpr(
        "relative_path", "status AS sync_action", "size", "sha256"
    )


def land_batch(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Land all order batches in two runs and return the raw rows with their partition folder."""
    data, lake = create_sandbox(spark, extract_dir)
    for batch_df in split_into_arrival_batches(data.orders, count=2):
        raw.land_orders(lake.raw, batch_df)
    folder_expr = "substring_index(substring_index(_metadata.file_path, '/', -5), '/', 4) AS folder"
    return read_dated_csv(spark, f"{lake.raw}/orders", ORDERS).selectExpr(
        folder_expr, *ORDER_FIELDS
    )


def csv_scan(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the customer master as CSV with headers and read it back."""
    data, lake = create_sandbox(spark, extract_dir)
    replace_csv(data.customers, f"{lake.raw}/customers")
    return read_csv(spark, f"{lake.raw}/customers", CUSTOMERS)


def partitioned_csv_scan(
    spark: SparkSession,
    extract_dir: str,
    start: date = date(2025, 1, 27),
    end: date = date(2025, 3, 4),
) -> DataFrame:
    """Read orders from the CSV date partitions `start` to `end`, pruning all other partitions."""
    data, lake = create_sandbox(spark, extract_dir)
    return read_dated_csv(spark, write_orders(data, lake.raw), ORDERS, start, end)


def csv_to_parquet(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Convert raw CSV to bronze Parquet and return the orders with their partition and source file."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(lake.raw, data.uploads)
    write_masters(data, lake.raw)
    bronze.convert_csv(spark, lake)
    return lake.bronze_orders.read(spark).selectExpr(
        *ORDER_FIELDS, *DATE_PARTITION_COLUMNS, "source_file"
    )


def events_to_parquet(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Convert raw clickstream files to bronze Parquet and return the events with their partition and source file."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(lake.raw, data.uploads)
    bronze.convert_events(spark, lake)
    return lake.bronze_events.read(spark).selectExpr(
        *EVENT_FIELDS, *DATE_PARTITION_COLUMNS, "source_file"
    )


def quarantined_input(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the invalid headers and malformed lines quarantined on ingestion, to send back to the source."""
    data, lake = create_sandbox(spark, extract_dir)
    raw.upload_files(lake.raw, data.uploads)
    events = screen_event_lines(EVENT_FILES.lines(spark, lake.raw))
    return screen_order_files(spark, lake.raw).set_aside.union(events.set_aside)


def compact_orders_by_date(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compact the order files by actual order date and return statistics for each new partition."""
    data, lake = create_sandbox(spark, extract_dir)
    write_orders(data, lake.bronze_files)
    upkeep.compact_orders(lake, bronze.read_orders(spark, lake))
    compacted_df = lake.compacted_orders.read(spark)
    file_stats = compacted_df.groupBy(
        "order_date", "folder_date", *to_aliased_columns(file="_metadata.file_name")
    ).agg(*to_aliased_columns(rows="count(*)"))
    partition_stats = file_stats.groupBy("order_date").agg(
        *to_aliased_columns(
            row_count="sum(rows)",
            source_folders="count(DISTINCT folder_date)",
            file_count="count(DISTINCT file)",
        )
    )
    order_counts = compacted_df.groupBy("order_date").agg(
        *to_aliased_columns(**ORDER_COUNT)
    )
    return null_safe_join(
        partition_stats, order_counts, ["order_date"], "inner"
    ).selectExpr(
        "order_date", "row_count", "order_count", "source_folders", "file_count"
    )


def order_file_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Check each uploaded order file for header changes, wrong field counts and duplicate delivery."""
    files = ORDER_FILES.among(_load_raw_files(spark, extract_dir))
    checksums = files.selectExpr("source_file", "sha2(file_bytes, 256) AS sha256")
    return file_checks.audit_order_files(checksums, split_lines(files))


def event_schema_drift(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the keys and value types in the uploaded clickstream files, and when each first appeared."""
    lines = split_lines(EVENT_FILES.among(_load_raw_files(spark, extract_dir)))
    # Each file is a single row in the extract, so repartition its lines to parse them in parallel.
    return file_checks.event_schema_drift(
        lines.repartition(get_shuffle_partitions(spark), "source_file", "position")
    )


def _load_raw_files(spark: SparkSession, extract_dir: str) -> DataFrame:
    latest_uploads = file_tree.get_latest_uploads(Dataset(spark, extract_dir).uploads)
    return latest_uploads.selectExpr("relative_path AS source_file", "file_bytes")
