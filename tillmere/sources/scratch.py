"""Intermediate data stored in the cluster's shared checkpoint directory, so it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tillmere.functions.columns import to_aliased_columns
from tillmere.session import scoped_settings
from tillmere.sources import storage

# Unlike Spark's default INT96, this encoding has column statistics and decodes without conversion.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_scoped_scratch_folders: ContextVar[list[storage.TemporaryFolder]] = ContextVar(
    "scratch folders"
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmere-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when its scratch scope or the application ends."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/tillmere-{label}-{uuid.uuid4().hex}"
    temp_folder = storage.TemporaryFolder(spark, path)
    _scoped_scratch_folders.get([]).append(temp_folder)
    return path


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Streams must do this after each micro-batch.

    With `keep_last`, the last folder holds the block's result and is transferred to the enclosing scope.
    """
    folders: list[storage.TemporaryFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        if keep_last and folders:
            _scoped_scratch_folders.get([]).append(folders.pop())
        for folder in folders:
            folder.remove()


def cleanup_previous_iterations() -> None:
    """Delete all but the latest scratch folder in the current scope. The calling loop must have its own scope."""
    folders = _scoped_scratch_folders.get()
    while len(folders) > 1:
        folders.pop(0).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, computing it once and truncating its lineage.

    Parquet also gives the planner an accurate size for choosing join strategies, and enables column pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    with scoped_settings(spark, PARQUET_TIMESTAMP_SETTINGS):
        rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *to_aliased_columns(**metrics))
    )
    return materialized, observation.get
