import numpy as np
import pytest

from tillmere.llm.top_k import PivotIndex, PivotTable, choose_pivots, quantise_vector


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr(
        "*", "1 AS draw", "2 AS score"
    )


def find_top_k_brute_force(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 3), (3, 10**8), (40, 30)])
def test_matches_brute_force_across_blocks(spark, dimensions, spread):
    points = np.random.default_rng(9).integers(-spread, spread, (600, dimensions))
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist()),
        (600, []),
        (610, [0] * dimensions),
        (620, [5] * (dimensions + 2)),
        (630, [1]),
    ]
    rows.append(rows[1])
    invalid_rows = [(700, None), (710, [1, None]), (None, [spread] * dimensions)]
    df = create_vectors_df(spark, rows + invalid_rows)
    result_df = PivotIndex.build(df).search(
        df.filter("vec_id % 10 = 0"), 7, skip_own_id=True, block_rows=50
    )
    assert sorted(result_df.collect()) == list(
        find_top_k_brute_force(rows, [row for row in rows if row[0] % 10 == 0], 7)
    )


def test_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(10)
    points = rng.integers(-900, 900, (20, 16)).repeat(250, axis=0) + rng.integers(
        -20, 20, (5_000, 16)
    )
    distances = np.linalg.norm(points[:, None] - choose_pivots(points[::7], 32), axis=2)
    table = PivotTable(np.arange(len(points)), points, distances, 0)
    for query_idx in range(0, 5_000, 500):
        ids, _, num_scored = table.search(
            points[query_idx], distances[query_idx], 10, None
        )
        assert (
            ids.tolist()
            == np.argsort(-(points @ points[query_idx]), kind="stable")[:10].tolist()
        )
        assert num_scored < len(points) / 8


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = create_vectors_df(spark, [])
    result_df = PivotIndex.build(vectors_df).search(
        create_vectors_df(spark, [(1, [1])] * 2), 5
    )
    assert sorted(result_df.collect()) == [(1, 1, 1, 2), (1, 2, 2, -3)]
    assert (
        PivotIndex.build(empty_df).search(vectors_df, 5).count()
        == PivotIndex.build(vectors_df).search(empty_df, 5).count()
        == 0
    )


def test_quantise_vector_floors_values_and_returns_null_for_non_finite_input(spark):
    rows = [
        ([0.5, -0.001, 0.999],),
        ([1.0, float("nan")],),
        ([float("-inf")],),
        ([None, 1.0],),
        (None,),
    ]
    results = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantise_vector("embedding", 64))
        .collect()
    )
    assert [row[0] for row in results] == [[32, -1, 63], None, None, None, None]
