"""Exact top-k inner product search using a pivot table.

Each candidate stores its distances to a common set of pivots. By the triangle inequality, the largest difference
between these and the query's pivot distances is a lower bound on the query-candidate distance, which gives an
upper bound on their inner product. Candidates are scored in descending order of upper bound until the bound falls
below the k-th best score (Mico, Oncina and Vidal, 1994). Pruning depends on the data: clustered vectors terminate
early, while uniformly distributed high-dimensional vectors need nearly a full scan. The result is exact either way.

Candidates and queries are both partitioned into blocks of bounded size, and each task searches one block of
candidates for one block of queries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.llm.kit.frames import checkpoint_with_metrics
from tillmere.session import get_shuffle_partitions

PIVOT_SAMPLE_ROWS = 2_048
# Distances are quantised to fit in 16 bits, with the largest distance mapped to this many steps.
DISTANCE_STEPS = 30_000


def quantise_vector(vector_col: str, scale: int) -> Column:
    """Apply `floor(scale * x)` to each component. Return null for a null vector or a null or non-finite component."""
    all_finite = f"forall({vector_col}, x -> abs(x) < double('inf'))"
    return F.expr(
        f"CASE WHEN {all_finite} THEN transform({vector_col}, x -> floor({scale} * double(x))) END"
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or `min_width`, whichever is greater."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    points = points.astype(float)
    pivots = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
    return np.stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in pivots], axis=1
    )


def choose_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(pivot_count - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, _compute_pivot_distances(sample, pivots[-1][None])[:, 0]
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


class PivotTable:
    """In-memory index over one block of candidates, built for one block of queries."""

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        distances: np.ndarray,
        max_query_distance: float,
    ):
        self.ids, self.points = ids, points
        self.squares = (points.astype(float) ** 2).sum(axis=1)
        self.step = max(distances.max(), max_query_distance, 1) / DISTANCE_STEPS
        self.table = np.ascontiguousarray(distances.T // self.step, np.int16)

    def ceilings(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score, allowing just over one step for rounding error."""
        diffs = self.table - (distances // self.step).astype(np.int16)[:, None]
        min_distances = (
            np.maximum(np.abs(diffs, out=diffs).max(axis=0) - 1.001, 0) * self.step
        )
        return (
            (self.squares + (query.astype(float) ** 2).sum()) * (1 + 1e-12)
            - min_distances**2
        ) / 2

    def search(
        self, query: np.ndarray, distances: np.ndarray, k: int, excluded_id: int | None
    ):
        """Return the ids and scores of the top `k` candidates, and the number of candidates scored."""
        upper_bounds = self.ceilings(query, distances)
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != excluded_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        scored_count = 0
        while scored_count < len(order) and (
            len(scores) < k or upper_bounds[order[scored_count]] >= scores[-1]
        ):
            batch = order[scored_count : 2 * scored_count + 4 * k]
            scored_count += len(batch)
            batch_scores = np.einsum("ij,j->i", self.points.take(batch, axis=0), query)
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate([scores, batch_scores])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores, scored_count


def _checkpoint_with_salt(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count rows, adding a salt column (`draw`) that distributes even identical rows across blocks."""
    salted_df, metrics = checkpoint_with_metrics(
        vectors.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS draw"),
        rows="count(*)",
    )
    return salted_df, metrics["rows"]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS LONG) AS vec_id", "CAST(vector AS ARRAY<LONG>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


@dataclass(frozen=True)
class PivotIndex:
    """Index of integer vectors (`vec_id`, `vector`) and their `distances` to the pivots.

    Candidates and queries with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Other columns are ignored. Inner products must fit in 64 bits.
    """

    rows: DataFrame
    count: int
    pivots: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, pivot_count: int = 32) -> "PivotIndex":
        """Index all valid rows. Pivots are chosen from `PIVOT_SAMPLE_ROWS` sampled rows and only affect performance."""
        valid_df = _filter_valid_vectors(vectors)
        sample = (
            valid_df.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(PIVOT_SAMPLE_ROWS)
            .toArrow()
        )
        pivots = choose_pivots(_to_padded_matrix(sample["vector"]), pivot_count)

        def add_distances(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = _compute_pivot_distances(
                    _to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
                )
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
                yield batch.append_column(
                    "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
                )

        indexed_df = valid_df.mapInArrow(
            add_distances, "vec_id long, vector array<long>, distances array<double>"
        )
        return cls(*_checkpoint_with_salt(indexed_df), pivots)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id`, `score`.

        Ties are broken by ascending `vec_id`. Duplicate candidate rows are ranked separately. Queries are
        deduplicated by id, keeping the greatest vector. The result is empty if there are no queries or no candidates.
        """
        pivots = self.pivots
        query_df, query_count = _checkpoint_with_salt(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        block_counts = {
            "queries": max(-(-query_count // block_rows), 1),
            "candidates": max(-(-self.count // block_rows), 1),
        }
        # The search is CPU-heavy on little data, so fix the partition count to stop Spark coalescing by size.
        num_partitions = get_shuffle_partitions(queries.sparkSession)

        def group_by_tile(df: DataFrame, side: str, other_side: str):
            replicated_df = df.selectExpr(
                "*",
                f"pmod(draw, {block_counts[side]}) AS {side}",
                f"explode(sequence(0L, {block_counts[other_side] - 1}L)) AS {other_side}",
            )
            return replicated_df.repartition(num_partitions, *block_counts).groupBy(
                *block_counts
            )

        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            if len(left) and len(right):
                max_lengths = (
                    pc.max(pc.list_value_length(side["vector"])).as_py()
                    for side in (left, right)
                )
                width = max(pivots.shape[1], *max_lengths)
                points = _to_padded_matrix(left["vector"], width)
                distances = _compute_pivot_distances(points, pivots)
                candidate_distances = (
                    pc.list_flatten(right["distances"])
                    .to_numpy()
                    .reshape(len(right), -1)
                )
                table = PivotTable(
                    right["vec_id"].to_numpy(),
                    _to_padded_matrix(right["vector"], width),
                    candidate_distances,
                    distances.max(),
                )
                for query_id, point, query_distances in zip(
                    left["vec_id"].to_pylist(), points, distances
                ):
                    ids, scores, _ = table.search(
                        point, query_distances, k, query_id if skip_own_id else None
                    )
                    results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
            return pa.table(
                list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
            )

        tiles = group_by_tile(query_df, "queries", "candidates").cogroup(
            group_by_tile(self.rows, "candidates", "queries")
        )
        local_top_k_df = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return local_top_k_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
