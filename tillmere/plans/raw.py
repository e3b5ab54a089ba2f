"""Ingest delivered files and order batches into the raw zone and audit them."""

from pyspark.sql import DataFrame, SparkSession

from tillmere.analytics import file_checks
from tillmere.functions.columns import with_columns
from tillmere.functions.times import utc_date
from tillmere.schemas import ORDERS
from tillmere.session import scoped_settings
from tillmere.sources.csv_files import append_dated_csv
from tillmere.sources.deliveries import EVENT_FILES, ORDER_FILES
from tillmere.sources.file_tree import copy_files, get_latest_uploads, write_files
from tillmere.sources.scratch import materialize

# Spark's default batch sizes assume small rows. With a whole file per row, a task would buffer thousands of files.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


class TransferError(RuntimeError):
    """Raised when one or more files fail to transfer. `manifest` holds the status of every file."""

    def __init__(self, message: str, manifest: DataFrame):
        super().__init__(message)
        self.manifest = manifest


def require_complete(manifest: DataFrame) -> DataFrame:
    """Return a materialized manifest unchanged, or raise `TransferError` if any file failed."""
    failures = manifest.filter("status = 'failed'")
    failure_count, first_error = failures.selectExpr(
        "count(*)", "min(concat(relative_path, ': ', error))"
    ).first()
    if failure_count:
        raise TransferError(
            f"{failure_count} file(s) failed. The first is {first_error}", manifest
        )
    return manifest


def upload_files(zone: str, uploads: DataFrame) -> DataFrame:
    """Write the latest upload for each path to a zone and return the manifest."""
    return store_files(zone, get_latest_uploads(uploads))


def store_files(zone: str, files: DataFrame) -> DataFrame:
    """Write the files returned by `get_latest_uploads` to a zone and return the manifest."""
    with scoped_settings(files.sparkSession, _SMALL_BATCH_SETTINGS):
        manifest = materialize(write_files(files, zone))
    return require_complete(manifest)


def upload_folder(spark: SparkSession, zone: str, folder: str) -> DataFrame:
    """Copy a folder of delivered files into a zone, overwriting files of the same name, and return the manifest."""
    return require_complete(materialize(copy_files(spark, folder, zone)))


def land_orders(
    zone: str, orders: DataFrame, time: str = "landed_at", **options: object
) -> None:
    """Append orders to a zone as new CSV files, partitioned by the UTC date of `time`.

    File names are unique, so batches written in the same second do not overwrite each other.
    The write is not idempotent: landing the same batch twice duplicates it.
    See `append_dated` for the supported `options`.
    """
    append_dated_csv(orders, f"{zone}/orders", ORDERS, utc_date(time), **options)


def audit_orders(spark: SparkSession, zone: str) -> DataFrame:
    """Check each order file in a zone for header drift, mismatched field counts and duplicate delivery."""
    position_expr = "struct(block_start, monotonically_increasing_id())"
    lines = with_columns(ORDER_FILES.lines(spark, zone), position=position_expr)
    return file_checks.audit_order_files(ORDER_FILES.checksums(spark, zone), lines)


def audit_events(spark: SparkSession, zone: str) -> DataFrame:
    """Return a schema drift report of the keys and value types found in a zone's event files."""
    return file_checks.event_schema_drift(EVENT_FILES.lines(spark, zone))
