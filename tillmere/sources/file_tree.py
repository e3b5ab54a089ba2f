"""List, upload and copy file trees on the executors, with one row per file."""

from collections.abc import Callable
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmere.functions.columns import to_aliased_columns
from tillmere.schemas import LONG, STRING, schema
from tillmere.session import get_task_slots
from tillmere.sources import file_tasks, storage
from tillmere.sources.scratch import materialize, materialize_measured

cloudpickle.register_pickle_by_value(file_tasks)

FOLDERS_PER_WALK = 32
FILES_PER_TASK = 2_000
BYTES_PER_TASK = 1 << 30

PATHS = schema(relative_path=STRING)
LISTING = schema(PATHS, size=LONG)
OUTCOMES = schema(LISTING, sha256=STRING, status=STRING, error=STRING)
COPY_OUTCOMES = schema(OUTCOMES, source_modified=LONG, target_modified=LONG)


def run_file_task(
    df: DataFrame, task: Callable, roots: list[str], result_schema: StructType
) -> DataFrame:
    """Apply a `file_tasks` function to each row on the executors."""
    uris = [storage.qualified_uri(df.sparkSession, root) for root in roots]
    return df.mapInArrow(
        file_tasks.for_each_row(task, uris, to_arrow_schema(result_schema)),
        result_schema,
    )


def list_files(
    spark: SparkSession, root: str, folders_per_walk: int = FOLDERS_PER_WALK
) -> DataFrame:
    """Return the `relative_path` and `size` of every file under `root`, including empty and hidden files.

    Each walk lists up to `folders_per_walk` folders and returns the rest for the next pass to distribute
    across the cluster. This prevents a skewed tree from leaving one task with most of the folders.
    """
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS relative_path")
    file_dfs = []
    while True:
        task_args_df = folders_df.selectExpr(
            "relative_path", f"{folders_per_walk} AS folder_budget"
        )
        listing_df, metrics = materialize_measured(
            run_file_task(task_args_df, file_tasks.walk, [root], LISTING),
            waiting="count_if(size IS NULL)",
        )
        file_dfs.append(listing_df.where("size IS NOT NULL"))
        if not metrics["waiting"]:
            return reduce(DataFrame.union, file_dfs)
        folders_df = listing_df.where("size IS NULL").repartition(
            min(metrics["waiting"], get_task_slots(spark))
        )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return the folder (`.` at the root), name and size of every file under `root`."""
    name_expr = "substring_index(relative_path, '/', -1)"
    folder_expr = (
        f"left(relative_path, length(relative_path) - length({name_expr}) - 1)"
    )
    return list_files(spark, root).selectExpr(
        f"if(contains(relative_path, '/'), {folder_expr}, '.') AS folder",
        f"{name_expr} AS file_name",
        "size",
    )


def copy_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build a lazy plan that copies a tree byte for byte and returns `COPY_OUTCOMES` rows.

    Materialize the result to run the copy once. Other files in the target are preserved.
    """
    files_df = list_files(spark, source)
    task_args_df = files_df.select("relative_path").repartition(
        _estimate_copy_tasks(files_df), "relative_path"
    )
    return run_file_task(task_args_df, file_tasks.copy, [source, target], COPY_OUTCOMES)


def sync_files(source: str, target: str, previous_outcomes_df: DataFrame) -> DataFrame:
    """Like `copy_files`, but skip identical files, using `previous_outcomes_df` to avoid rereading them."""
    files_df = list_files(previous_outcomes_df.sparkSession, source)
    run_file_task(
        _get_ancestor_folders(files_df, "relative_path"),
        file_tasks.make_way,
        [target],
        PATHS,
    ).count()
    metadata_df = previous_outcomes_df.select(
        "relative_path", "size", "sha256", "source_modified", "target_modified"
    )
    task_args_df = materialize(
        files_df.select("relative_path").join(metadata_df, "relative_path", "left")
    )
    task_args_df = task_args_df.repartition(
        _estimate_copy_tasks(files_df), "relative_path"
    )
    return run_file_task(task_args_df, file_tasks.sync, [source, target], COPY_OUTCOMES)


def _estimate_copy_tasks(files_df: DataFrame) -> int:
    count, size = files_df.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    return max(
        get_task_slots(files_df.sparkSession),
        count // FILES_PER_TASK,
        min(count, size // BYTES_PER_TASK),
    )


def _get_ancestor_folders(files_df: DataFrame, path_col: str) -> DataFrame:
    """Return the distinct ancestor folders of the paths in `path_col`."""
    segments_df = files_df.selectExpr(
        path_col, f"posexplode(split({path_col}, '/')) AS (depth, segment)"
    )
    return (
        segments_df.where("depth > 0")
        .selectExpr(f"substring_index({path_col}, '/', depth) AS {path_col}")
        .distinct()
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each valid `relative_path`, with the path's `upload_count`.

    A path is invalid if it has an empty, `.` or `..` segment, or if it is an ancestor folder of
    another path. Deduplication does not read any file contents.
    """
    latest_df = (
        uploads_df.where(r"NOT concat('/', file_path, '/') RLIKE r'/\.{0,2}/'")
        .groupBy("file_path")
        .agg(
            *to_aliased_columns(
                upload_id="max(struct(uploaded_at, upload_id)).upload_id",
                upload_count="count(*)",
            )
        )
    )
    valid_df = latest_df.join(
        _get_ancestor_folders(latest_df, "file_path"), "file_path", "left_anti"
    ).drop("file_path")
    counts_df = (
        uploads_df.select("upload_id")
        .join(valid_df, "upload_id", "left")
        .fillna(0, ["upload_count"])
    )
    # Most paths have a single upload. Joining only the exceptions usually avoids shuffling the file contents.
    df = uploads_df.join(
        materialize(counts_df.where("upload_count <> 1")), "upload_id", "left"
    )
    return (
        df.fillna(1, ["upload_count"])
        .where("upload_count > 0")
        .withColumnRenamed("file_path", "relative_path")
    )


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Build a lazy plan that writes the output of `get_latest_uploads` under `root` and returns `OUTCOMES` rows."""
    task_args_df = files_df.selectExpr("relative_path", "file_bytes", "upload_count")
    return run_file_task(
        task_args_df, file_tasks.upload, [root], schema(OUTCOMES, upload_count=LONG)
    )


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small file, so that readers see either the old or the new text."""
    folder, _, name = path.rpartition("/")
    file_tasks.FileTree(storage.qualified_uri(spark, folder)).store(
        name, [text.encode()]
    )
