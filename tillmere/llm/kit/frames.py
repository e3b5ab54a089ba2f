"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.operators.keyed import (
    filter_definite_non_matches,
    filter_possible_matches,
)
from tillmere.session import scoped_settings
from tillmere.sources.scratch import materialize_measured

# Composite join key that distinguishes rows with null or duplicate IDs. Struct fields compare null-safely in joins.
ROW_KEY_EXPR = (
    "named_struct('doc_id', CAST(doc_id AS LONG), 'text_hash', xxhash64(text))"
)

# Spark's defaults assume small rows. With full texts and packets, each task would hold several 64-128 MB buffers,
# many of them off-heap, which the executor retains long after the task finishes.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 20
ROW_GROUP_BYTES = 8 << 20
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size.row.check.min": "1",
}


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. The setting is not restored because evaluation is lazy."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted on job completion instead of at garbage collection."""
    return scoped_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows to shared storage, collect metrics during the write and clean up upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession), scoped_settings(
        rows.sparkSession, _SMALL_ROW_GROUP_OPTIONS
    ):
        return materialize_measured(rows, **metric_exprs)


def store(rows: DataFrame) -> DataFrame:
    return checkpoint_with_metrics(rows, rows="count(*)")[0]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Add a row `key` and nest the input columns in a `doc` struct to avoid collisions with intermediate columns."""
    return docs.selectExpr(f"{ROW_KEY_EXPR} AS key", "struct(*) AS doc")


def unwrap_documents(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the `doc` struct and append `output_cols`, replacing any fields with the same name."""
    doc = F.col("doc").dropFields(*output_cols) if output_cols else F.col("doc")
    return rows.select(doc.alias("doc"), *output_cols).select("doc.*", *output_cols)


def filter_matching_rows(
    docs: DataFrame, keys: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` to the `wrap_documents` rows that may match the checkpointed `keys`.

    Most non-matching rows bypass `filter_fn` and its shuffle.
    """
    rows = wrap_documents(docs)
    return unwrap_documents(
        filter_definite_non_matches(rows, keys, ["key"]).union(
            filter_fn(filter_possible_matches(rows, keys, ["key"]))
        )
    )
