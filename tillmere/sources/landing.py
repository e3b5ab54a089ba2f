"""Append files to zero-padded `year=/month=/day=` partitions."""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import date_partition_values
from tillmere.schemas import DATE_PARTITION_COLUMNS
from tillmere.session import scoped_settings, max_split_size_settings, get_task_slots
from tillmere.sources import file_tasks, storage
from tillmere.sources.file_tree import FOLDERS_PER_WALK, PATHS, run_file_task
from tillmere.sources.tables import NULL_PARTITION, PARALLEL_WRITE_SETTINGS, gathered_by

_FOLDER = " || '/' || ".join(
    f"'{name}=' || coalesce({name}, '{NULL_PARTITION}')"
    for name in DATE_PARTITION_COLUMNS
)

# Materialized rows are about ten times larger when written as text.
STORED_SPLIT_BYTES = 8 << 20
WORTHWHILE_FILE_ROWS = 20_000


def append_dated(
    rows: DataFrame,
    path: str,
    columns: StructType,
    day: str,
    stored: bool = False,
    **options: object,
) -> None:
    """Append rows as new files, partitioned by the date expression `day`, without modifying existing files.

    Concurrent appends are safe because each writes to its own hidden staging folder before the executors
    move the files into place. A killed append exposes no partial files, though it may leave complete ones.

    Set `stored` if the rows are materialized and cheap to scan first. They are then shuffled only to avoid small files.
    """
    spark = rows.sparkSession
    staging = f"{file_tasks.STAGING_PREFIX}{uuid.uuid4().hex}"
    observation = Observation()
    output_df = with_columns(rows, **date_partition_values(day)).selectExpr(
        *columns.names, *DATE_PARTITION_COLUMNS
    )
    split_settings = (
        max_split_size_settings(spark, STORED_SPLIT_BYTES) if stored else {}
    )
    with scoped_settings(spark, split_settings):
        if not stored or _would_write_small_files(rows, day):
            output_df = gathered_by(output_df, DATE_PARTITION_COLUMNS)
    output_df = output_df.observe(
        observation, *to_aliased_columns(folders=f"collect_set({_FOLDER})")
    )
    staging_folder = storage.TemporaryFolder(spark, f"{path}/{staging}")
    try:
        with scoped_settings(spark, {**PARALLEL_WRITE_SETTINGS, **split_settings}):
            output_df.write.partitionBy(*DATE_PARTITION_COLUMNS).save(
                f"{path}/{staging}", mode="append", **options
            )
        if folders := observation.get["folders"]:
            num_tasks = min(-(-len(folders) // FOLDERS_PER_WALK), get_task_slots(spark))
            task_args_df = spark.range(
                len(folders), numPartitions=num_tasks
            ).selectExpr(
                f"'{staging}' AS staging",
                f"split('{','.join(folders)}', ',')[id] AS folder",
            )
            run_file_task(task_args_df, file_tasks.land, [path], PATHS).count()
    finally:
        staging_folder.remove()


def _would_write_small_files(rows: DataFrame, day: str) -> bool:
    """Check whether writing without a shuffle would produce many small files, one per task and day."""
    counts_df = (
        rows.selectExpr("spark_partition_id() AS task", f"{day} AS day")
        .groupBy("task", "day")
        .count()
    )
    num_files, num_tasks, num_days, num_rows = counts_df.selectExpr(
        "count(*)",
        "count(DISTINCT task)",
        "count(DISTINCT day)",
        "coalesce(sum(count), 0)",
    ).first()
    return num_files > max(2 * (num_tasks + num_days), num_rows // WORTHWHILE_FILE_ROWS)
