"""Parquet tables addressed by path."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmere.functions.columns import to_aliased_columns
from tillmere.session import scoped_settings, get_task_slots
from tillmere.sources import storage
from tillmere.sources.scratch import PARQUET_TIMESTAMP_SETTINGS

log = logging.getLogger(__name__)

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TABLE_CODEC = "zstd"
TABLE_FILE_SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.parquet.compression.codec": TABLE_CODEC,
}
# A split of this size holds about a million silver order lines, from at most a few partition folders.
TABLE_SPLIT_BYTES = 32 << 20

# File creation dominates the cost of writing small files, so even small writes are parallelized.
# Each task keeps a few writers open, and sorts its rows by partition only if it needs more.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run partition discovery in one wave of tasks instead of one task per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_slots(spark)
        )
    }


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def gathered_by(rows: DataFrame, folders: Collection[str]) -> DataFrame:
    """Rebalance by the partition columns in `folders` to avoid small files. Spark splits oversized partitions."""
    return rows.hint("rebalance", *folders) if folders else rows


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema. Concurrent writers are not supported.

    Its *partitions* are the values of its first partition column (a date or a bucket number), formatted
    as in the folder names. If `gathers` is false, rows are not rebalanced by partition before writing.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    gathers: bool = True

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.path)

    def is_whole(self, spark: SparkSession) -> bool:
        return self.exists(spark) and not self._is_being_replaced(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Raise if it was never written, or if an incomplete overwrite would make it look empty."""
        if self._is_being_replaced(spark):
            raise RuntimeError(
                f"{self.path} has an unfinished write. Run the job that builds it to the end."
            )
        return self._scan(spark, [self.path])

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            if self.exists(spark)
            else create_empty_df(spark, self.schema)
        )

    def partitions(self, spark: SparkSession) -> set[str]:
        """Return the partition values that have a folder in storage."""
        prefix = f"{self.partition_by[0]}="
        return {
            name.removeprefix(prefix)
            for name in storage.list_folder(spark, self.path)
            if name.startswith(prefix)
        }

    def read_partitions(
        self, spark: SparkSession, partitions: Collection[str]
    ) -> DataFrame:
        """Read the given partitions without listing the files of the others.

        Do not use this on a table written by Spark's streaming file sink, where only the metadata log
        at the root records which files are committed.
        """
        paths = sorted(
            map(self._folder, self.partitions(spark).intersection(partitions))
        )
        return (
            self._scan(spark, paths, basePath=self.path)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the whole table. Pass `gather=False` to skip rebalancing if `rows` is already partitioned."""
        self._overwrite(
            self._laid_out(rows, self.partition_by if gather else ()), "static"
        )

    def replace_folders(self, rows: DataFrame, **static_values: int | str) -> set[str]:
        """Dynamically overwrite only the partition folders present in `rows`, and return the partitions written.

        `static_values` sets the partition columns that are constant for all rows, such as a batch ID.
        """
        with_static_columns = rows.withColumns(
            {name: F.lit(value) for name, value in static_values.items()}
        )
        output_df = self._laid_out(
            with_static_columns,
            [name for name in self.partition_by if name not in static_values],
        )
        observation = Observation()
        observed_df = output_df.observe(
            observation,
            *to_aliased_columns(names=f"collect_set({self.partition_name})"),
        )
        self._overwrite(observed_df, "dynamic")
        return set(observation.get["names"])

    def replace_partitions(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite `partitions` with `rows`, truncating any that receive no rows."""
        spark = rows.sparkSession
        stale_partitions = set(partitions) - self.replace_folders(rows)
        for folder in map(self._folder, stale_partitions):
            if storage.exists(spark, folder):
                create_empty_df(spark, self.schema).drop(
                    *self.partition_by
                ).write.parquet(folder, mode="overwrite")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values in `rows`: at most one per calendar day or bucket."""
        return {
            name
            for (name,) in rows.selectExpr(self.partition_name).distinct().collect()
        }

    def within(self, partitions: Collection[str]) -> str:
        """Return a SQL predicate that selects `partitions` and lets Spark prune the rest."""
        quoted_names = ", ".join(f"'{name}'" for name in sorted(partitions))
        return f"{self.partition_name} IN ({quoted_names})" if partitions else "false"

    @property
    def partition_name(self) -> str:
        """The SQL expression for a row's partition value, formatted as in the folder name."""
        return f"coalesce(CAST({self.partition_by[0]} AS STRING), '{NULL_PARTITION}')"

    def _is_being_replaced(self, spark: SparkSession) -> bool:
        return storage.exists(spark, f"{self.path}/_temporary")

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def _scan(
        self, spark: SparkSession, folders: list[str], **options: str
    ) -> DataFrame:
        with scoped_settings(spark, listing_settings(spark)):
            return spark.read.schema(self.schema).options(**options).parquet(*folders)

    def _laid_out(self, rows: DataFrame, folders: Collection[str]) -> DataFrame:
        return gathered_by(
            rows.selectExpr(*self.schema.names).to(self.schema),
            folders if self.gathers else (),
        )

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        settings = {
            **TABLE_FILE_SETTINGS,
            **(PARALLEL_WRITE_SETTINGS if self.partition_by else {}),
        }
        with scoped_settings(rows.sparkSession, settings):
            rows.write.option("partitionOverwriteMode", mode).parquet(
                self.path, "overwrite", list(self.partition_by)
            )
        log.info("Wrote %s", self.path)
