"""Shuffle and join tuning based on input file sizes."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillmere.session import (
    get_broadcast_threshold,
    get_conf_bytes,
    get_shuffle_partitions,
    get_task_slots,
)
from tillmere.sources import storage

MAX_SAMPLED_FILES = 32
MAX_TASKS = 10_000
# Approximate ratio of an input row's size in a hash table or sort buffer to its size in Parquet.
MEMORY_EXPANSION_FACTOR = 16
# A hash table cannot spill, so cap the on-disk bytes of master data that each task builds one from.
MAX_HASH_JOIN_BYTES = 32 << 20
# Pack as many small files into a reduced split as fit in one of Spark's default size.
FILES_PER_SPLIT = 32


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files, sampling if there are many. Return 0 if it has none."""
    return _estimate_file_bytes(df.sparkSession, df.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's input size is known and within the session's broadcast threshold."""
    return 0 < estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def repartition_by_keys(
    df: DataFrame, *keys: str, expansion: int = MEMORY_EXPANSION_FACTOR
) -> DataFrame:
    """Repartition by `keys` so that each partition's in-memory size is about the advisory partition size.

    Intended for aggregations with nearly as many keys as rows. Otherwise Spark would partially aggregate a
    whole input split in memory for almost no benefit, and then size downstream tasks by their compressed bytes.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if not input_bytes:
        return df.repartition(*keys)
    num_partitions = (
        input_bytes
        * expansion
        // get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return df.repartition(
        min(
            max(num_partitions, get_task_slots(spark)),
            max(MAX_TASKS, get_shuffle_partitions(spark)),
        ),
        *keys,
    )


def input_split_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that keep each task's input near the session's split size in memory rather than on disk.

    A task that feeds a shuffle of more than 200 partitions buffers all its rows until it ends. So compressed files
    are read in smaller splits, and joins split a skewed partition once it exceeds the advisory size. No settings
    are needed for uncompressed CSV, or for inputs small enough for Spark's default splits.
    """
    spark = df.sparkSession
    split_bytes = (
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        // MEMORY_EXPANSION_FACTOR
    )
    compressed_files = [file for file in df.inputFiles() if not file.endswith(".csv")]
    if _estimate_file_bytes(spark, compressed_files) <= split_bytes * get_task_slots(
        spark
    ):
        return {}
    advisory_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // FILES_PER_SPLIT,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": advisory_bytes,
    }
    return {
        name: str(min(limit, get_conf_bytes(spark, name)))
        for name, limit in limits.items()
    }


def with_hash_join_hint(master_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a master table that is too large to broadcast but fits per-task hash tables.

    This streams the other side. A sort-merge join would sort it, with all rows of a guest account in one task
    until they reach Spark's skew threshold.
    """
    spark = master_df.sparkSession
    input_bytes = estimate_input_bytes(master_df)
    max_bytes = MAX_HASH_JOIN_BYTES * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        master_df.hint("shuffle_hash")
        if max(get_broadcast_threshold(spark), 0) < input_bytes <= max_bytes
        else master_df
    )


def _estimate_file_bytes(spark: SparkSession, files: list[str]) -> int:
    sampled_files = sorted(files)[:: len(files) // MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        storage.total_size(spark, unquote(file)) for file in sampled_files
    )
    return sampled_bytes * len(files) // len(sampled_files) if files else 0
