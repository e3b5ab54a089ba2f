"""Shared utilities for linear text classifiers: sparse matrix products, gradient descent, sampling and scoring."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.llm.kit.arrays import Groups, lengths_to_offsets, sum_ranges
from tillmere.llm.kit.frames import use_small_batches
from tillmere.llm.kit.texts import ROW_OVERHEAD_BYTES, iter_slices
from tillmere.operators.keyed import aggregate_by_key


@dataclass(frozen=True)
class Bags:
    """A sparse document-feature matrix. Row `i` has `sizes[i]` stored entries."""

    sizes: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, row_ids: np.ndarray, features: np.ndarray, divisors: np.ndarray
    ) -> "Bags":
        """Count feature occurrences per row and normalize by the row's divisor."""
        groups = Groups(row_ids, features)
        row_ids = row_ids[groups.firsts]
        features = features[groups.firsts]
        return cls(
            np.bincount(row_ids, minlength=len(divisors)),
            features,
            groups.sizes / divisors[row_ids],
        )

    @classmethod
    def stacked(cls, parts: Iterable["Bags"]) -> "Bags":
        return cls(
            *map(
                np.concatenate,
                zip(*((part.sizes, part.features, part.weights) for part in parts)),
            )
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        offsets = lengths_to_offsets(self.sizes)
        return np.stack(
            [
                sum_ranges(column[self.features] * self.weights, offsets)
                for column in matrix.T
            ],
            axis=1,
        )

    def transposed_times(self, matrix: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transpose by a dense matrix with one row per document."""
        weighted = (np.repeat(column, self.sizes) * self.weights for column in matrix.T)
        return np.stack(
            [np.bincount(self.features, weights, num_features) for weights in weighted],
            axis=1,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def run_adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[float | np.ndarray],
    num_steps: int,
) -> None:
    """Optimize parameters in place with Adam (Kingma and Ba, 2015), using per-parameter learning rates."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        for param, gradient, m, v, lr in zip(
            params, gradient_fn(), first_moments, second_moments, learning_rates
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)


def text_scores(docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a score column computed by applying `score_fn` to `text` in small batches."""
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_fn(texts[rows]) for rows in iter_slices(texts))]
            )
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
    return score_texts.asNondeterministic()(F.make_valid_utf8("text"))


def sample_training_texts(
    docs: DataFrame, max_rows: int, max_bytes: int, labels: DataFrame | None = None
) -> pa.Table:
    """Sample distinct, non-empty training texts, up to `max_rows` and `max_bytes`.

    Both limits hold regardless of text length or duplication. Sampling is hash-based, so it is independent
    of row order and partitioning. If `labels` (`doc_id`, `label`) is provided, only labelled texts are
    sampled, each with the mean of its labels.
    """
    candidates = docs.selectExpr(
        "doc_id",
        "xxhash64(text) AS draw",
        f"octet_length(text) + {ROW_OVERHEAD_BYTES} AS size",
    )
    candidates = candidates.filter(
        F.col("size").between(ROW_OVERHEAD_BYTES + 1, max_bytes)
    )
    if labels is None:
        candidates = candidates.withColumn("label", F.lit(0))
    else:
        mean_labels = aggregate_by_key(
            labels.select("doc_id", "label").dropna(), ["doc_id"], label="avg(label)"
        )
        candidates = candidates.distinct().join(mean_labels, "doc_id")
    sample = (
        candidates.groupBy("draw", "size")
        .agg(F.avg("label").alias("label"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample = sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_bytes)
    if not len(sample):
        return pa.table(
            {"text": pa.array([], pa.string()), "label": pa.array([], pa.float64())}
        )
    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    texts = (
        docs.selectExpr("xxhash64(text) AS draw", "text")
        .join(sample_df, "draw")
        .dropDuplicates(["draw"])
    )
    return (
        texts.selectExpr("draw", "make_valid_utf8(text) AS text", "label")
        .toArrow()
        .sort_by("draw")
    )
