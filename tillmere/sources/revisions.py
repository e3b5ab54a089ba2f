"""Crash-safe partition overwrites for a table that is both the source and the target.

Overwriting plain Parquet is not atomic: a crash mid-write can lose a partition, and with it the
input for a retry. The new rows are therefore staged next to the table and a manifest is written. Only
then is the table overwritten, and a commit marker records completion. The next writer
finishes any interrupted overwrite from the staged rows. Staging uses the table's own
partition layout, so the overwrite needs no shuffle.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillmere.session import scoped_settings, max_split_size_settings
from tillmere.sources import storage
from tillmere.sources.tables import TABLE_SPLIT_BYTES, Table, create_empty_df

# Takes all existing rows and returns the affected partitions and their complete new contents.
ChangeFn = Callable[[DataFrame], tuple[Collection[str], DataFrame]]


def apply_revision(
    spark: SparkSession,
    table: Table,
    change_fn: ChangeFn,
    revision: str | None = None,
    gather: bool = True,
) -> None:
    """Apply `change_fn` to the table, which need not exist yet.

    Pass a `revision` ID if the change is not idempotent, such as incrementing totals. A revision
    with the same ID as the previous one is skipped. Disable `gather` to skip repartitioning when the
    change preserves the input partitioning.
    """
    last_revision = finish_revision(spark, table)
    if revision is not None and revision == last_revision:
        return
    partitions, updated_df = change_fn(table.read_or_empty(spark))
    if not partitions:
        return
    with scoped_settings(spark, max_split_size_settings(spark, TABLE_SPLIT_BYTES)):
        _staging_table(table).replace(updated_df, gather)
    manifest = {
        "revision": revision or uuid.uuid4().hex,
        "partitions": sorted(partitions),
    }
    storage.write_note(spark, _revision_path(table, "staged"), json.dumps(manifest))
    finish_revision(spark, table)


def finish_revision(spark: SparkSession, table: Table) -> str | None:
    """Publish the last staged revision if it is unfinished, and return its ID."""
    if not (manifest := _read_staged_manifest(spark, table)):
        return None
    if (
        storage.read_text_file(spark, _revision_path(table, "published"))
        != manifest["revision"]
    ):
        with scoped_settings(spark, max_split_size_settings(spark, TABLE_SPLIT_BYTES)):
            replace(table, gathers=False).replace_partitions(
                _staging_table(table).read(spark), manifest["partitions"]
            )
        storage.write_note(
            spark, _revision_path(table, "published"), manifest["revision"]
        )
        _staging_table(table).replace(
            create_empty_df(spark, table.schema), gather=False
        )
    return manifest["revision"]


def get_published_revision(spark: SparkSession, table: Table) -> str | None:
    """Return the latest revision ID for readers, raising `RuntimeError` if that revision is unfinished."""
    if not (manifest := _read_staged_manifest(spark, table)):
        return None
    if (
        storage.read_text_file(spark, _revision_path(table, "published"))
        != manifest["revision"]
    ):
        raise RuntimeError(
            f"{table.path} has an unfinished revision. Run the job that writes it to the end."
        )
    return manifest["revision"]


def merge_rows(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    revision: str | None = None,
) -> None:
    """Upsert rows into a table whose keys never move between partitions.

    `merge_fn` receives the union of the changes and the existing rows in the affected partitions, and
    returns one row per key.
    """

    def merge_changes(existing_df: DataFrame) -> tuple[set[str], DataFrame]:
        partitions = table.partitions_of(changes_df)
        return partitions, merge_fn(
            existing_df.filter(table.within(partitions)).unionByName(changes_df)
        )

    apply_revision(changes_df.sparkSession, table, merge_changes, revision)


def _read_staged_manifest(spark: SparkSession, table: Table) -> dict | None:
    try:
        return json.loads(
            storage.read_text_file(spark, _revision_path(table, "staged")) or ""
        )
    except json.JSONDecodeError:
        # The table is not modified until the manifest is fully written, so the last published revision is still valid.
        published_revision = storage.read_text_file(
            spark, _revision_path(table, "published")
        )
        return {"revision": published_revision} if published_revision else None


def _revision_path(table: Table, name: str) -> str:
    return f"{table.path}.revision/{name}"


def _staging_table(table: Table) -> Table:
    return Table(_revision_path(table, "rows"), table.schema, table.partition_by)
