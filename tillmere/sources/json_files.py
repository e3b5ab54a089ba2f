"""Read and write JSON Lines files: sorted dashboard exports and date-partitioned clickstream data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmere.functions.columns import to_aliased_columns
from tillmere.schemas import LONG, STRING, schema
from tillmere.sources import file_tasks, storage
from tillmere.sources.file_tree import PATHS, run_file_task
from tillmere.sources.landing import append_dated
from tillmere.sources.scratch import create_scratch_folder, scratch_scope
from tillmere.sources.tables import create_empty_df

EXPORT_FILE = "part-00000.json"

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_json(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Export rows to a folder as a single sorted JSON Lines file, omitting null fields. Intended for aggregates.

    The previous version is replaced by a rename, so a polling reader sees either the old or the new rows.
    """
    spark = rows.sparkSession
    if extras := [
        name
        for name in storage.list_folder(spark, path)
        if name.startswith("part-") and name != EXPORT_FILE
    ]:
        raise FileExistsError(
            f"{path} holds {extras[0]}, which readers would take for a part of the export."
        )
    writer = (
        rows.repartition(1)
        .sortWithinPartitions(*order)
        .write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields=True)
    )
    with scratch_scope():
        staging_path = create_scratch_folder(spark, "export")
        writer.json(staging_path, mode="append")
        task_args_df = spark.range(1, numPartitions=1).selectExpr(
            f"'{EXPORT_FILE}' AS relative_path"
        )
        run_file_task(
            task_args_df, file_tasks.publish_parts, [staging_path, path], PATHS
        ).count()


def read_json_parts(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read an export's `part-*` files, adding `part_name`, `block_start` and `line_number` to each row.

    Blank lines are skipped and malformed JSON fails the read. A missing folder returns an empty DataFrame.
    """
    if not storage.exists(spark, path):
        return create_empty_df(
            spark, schema(columns, part_name=STRING, block_start=LONG, line_number=LONG)
        )
    reader = spark.read.schema(columns).options(
        timeZone="UTC",
        pathGlobFilter="part-*",
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    return reader.json(path).selectExpr(
        "*",
        "_metadata.file_path AS part_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS line_number",
    )


def with_row_positions(rows: DataFrame) -> DataFrame:
    """Add a 1-based `row_position`, ordered by file name and line, to the output of `read_json_parts`.

    Line numbers are consecutive within a file block, so broadcasting one offset per block avoids shuffling the rows.
    """
    block_keys = ["part_name", "block_start"]
    blocks_df = rows.groupBy(*block_keys).agg(
        *to_aliased_columns(lines="count(*)", last_line="max(line_number)")
    )
    offsets_df = blocks_df.selectExpr(
        *block_keys,
        f"sum(lines) OVER (ORDER BY {', '.join(block_keys)}) - last_line AS shift",
    )
    return rows.join(F.broadcast(offsets_df), block_keys).selectExpr(
        *rows.columns, "line_number + shift AS row_position"
    )


def append_dated_json(
    rows: DataFrame, path: str, columns: StructType, day: str, **options: object
) -> None:
    append_dated(rows, path, columns, day, format="json", **options)
