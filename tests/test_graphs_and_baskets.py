import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.rows import collect_multiset, create_df
from tillmere.analytics.baskets import find_frequent_pairs, find_frequent_itemsets
from tillmere.operators.graph import connected_components, page_rank


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1100)),
        (1500, 1000),
        (7000, 7000),
    ]
    expected = {(node, 0): 1 for node in range(1, 200)} | {
        (node, 1000): 1 for node in [*range(1001, 1100), 1500]
    }
    assert (
        collect_multiset(
            connected_components(create_df(spark, "node int, other int", edges))
        )
        == expected
    )


@pytest.mark.parametrize("task_edges", [1, 100])
def test_page_rank_matches_matrix_power_iteration(spark, task_edges):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 5)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected_scores = np.full(5, 0.2)
    for _ in range(4):
        expected_scores = 0.15 / 5 + 0.85 * expected_scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = create_df(spark, "source long, target long, weight long", edges)
    ranks_df = page_rank(
        spark.range(5).toDF("node"),
        edges_df,
        iterations=4,
        damping=0.85,
        task_edges=task_edges,
    )
    assert [score for _, score in sorted(collect_multiset(ranks_df))] == pytest.approx(
        expected_scores
    )


@pytest.fixture
def baskets(spark):
    rng = random.Random(4)
    transactions = [
        rng.sample("abcdefghijkl", size)
        for size in [12, 12, 11, 11, 9, 7, 7, 5] + [1, 2, 3] * 15
    ]
    lines = [
        (f"O{i}", product)
        for i, basket in enumerate(transactions)
        for product in basket
    ]
    lines += [*lines[::3], (None, "a"), ("O0", None)]
    return [sorted(basket) for basket in transactions], create_df(
        spark, "order_id string, product_id string", lines
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_products"), [(3, 256), (3, 2), (1, 3), (6, 4)]
)
def test_frequent_pair_counts_are_exact_for_any_tile_size(
    baskets, min_baskets, tile_products
):
    transactions, lines_df = baskets
    item_counts = Counter(product for basket in transactions for product in basket)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    expected = {
        (a, b, n, item_counts[a], item_counts[b]): 1
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    }
    assert (
        collect_multiset(
            find_frequent_pairs(lines_df, min_baskets, tile_products).drop(
                "confidence", "lift"
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_products", [256, 8])
def test_frequent_itemsets_match_brute_force_counts(baskets, tile_products):
    transactions, lines_df = baskets
    itemset_counts = Counter(
        s
        for basket in transactions
        for size in range(2, 13)
        for s in combinations(basket, size)
    )
    expected = {
        (",".join(s), len(s), n, n / len(transactions)): 1
        for s, n in itemset_counts.items()
        if n >= 5
    }
    assert max(size for _, size, _, _ in expected) >= 5
    assert (
        collect_multiset(find_frequent_itemsets(lines_df, tile_products=tile_products))
        == expected
    )
