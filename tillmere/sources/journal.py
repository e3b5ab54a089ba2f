"""Merge-on-read tables that append changes, so write cost scales with batch size rather than table size.

Each batch of changes is stored in its own folder next to the base table. Reads merge the base rows with
those changes to get the current rows. Compaction persists that merge for the affected partitions.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmere.schemas import LONG, schema
from tillmere.sources.revisions import (
    finish_revision,
    merge_rows,
    get_published_revision,
)
from tillmere.sources.tables import Table, create_empty_df


@dataclass(frozen=True)
class Journal:
    """A `base` table and its change log. Assumes a single writer, and that keys never move between partitions.

    `fold` merges the entries for each key. It must return the same rows even if some entries were already merged.
    """

    base: Table
    fold: Callable[[DataFrame], DataFrame]

    @property
    def changes(self) -> Table:
        return Table(
            f"{self.base.path}.changes",
            schema(self.base.schema, batch=LONG),
            ("batch",),
        )

    def exists(self, spark: SparkSession) -> bool:
        return self.changes.exists(spark) or self.base.exists(spark)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch of changes and return the stored rows. Replaying a `batch_id` overwrites that batch."""
        spark = df.sparkSession
        batch_id = self._next_batch(spark) if batch_id is None else batch_id
        self.changes.replace_folders(df, batch=batch_id)
        return self.changes.read_partitions(spark, [str(batch_id)]).drop("batch")

    def entries(
        self,
        spark: SparkSession,
        partitions: Collection[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the unmerged rows, optionally limited to `partitions` and to batch IDs less than `before`."""
        changes_df = self._pending(spark, before).drop("batch")
        if partitions is None:
            return self.base.read_or_empty(spark).unionByName(changes_df)
        return self.base.read_partitions(spark, partitions).unionByName(
            changes_df.filter(self.base.within(partitions))
        )

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been appended."""
        return self.fold(self.entries(spark, partitions)).selectExpr(
            *self.base.schema.names
        )

    def compact(self, spark: SparkSession, before: int | None = None) -> None:
        """Merge changes into the base table. A stream sets `before` to the batch it is about to write or replay."""
        finish_revision(spark, self.base)
        before = self._next_batch(spark) if before is None else before
        merge_rows(
            self.base,
            self._pending(spark, before).drop("batch"),
            self.fold,
            revision=str(before),
        )
        self.changes.replace(create_empty_df(spark, self.changes.schema))

    def _first_pending(self, spark: SparkSession) -> int:
        return int(get_published_revision(spark, self.base) or 0)

    def _pending(self, spark: SparkSession, before: int | None) -> DataFrame:
        batch_ids = [
            str(batch_id)
            for batch_id in self._pending_batches(spark)
            if before is None or batch_id < before
        ]
        return self.changes.read_partitions(spark, batch_ids)

    def _pending_batches(self, spark: SparkSession) -> list[int]:
        first_pending_id = self._first_pending(spark)
        return [
            batch_id
            for batch_id in map(int, self.changes.partitions(spark))
            if batch_id >= first_pending_id
        ]

    def _next_batch(self, spark: SparkSession) -> int:
        finish_revision(spark, self.base)
        return (
            max(self._pending_batches(spark), default=self._first_pending(spark) - 1)
            + 1
        )
