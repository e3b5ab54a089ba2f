import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

from tests.llm.corpus import (
    Prose,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    tokenize,
)
from tillmere.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from tillmere.operators.ordered import SLICE_ROWS_SETTING
from tillmere.session import scoped_settings


def collect_budgets(spark, token_counts, config, total_budget):
    leaves = spark.createDataFrame(
        list(token_counts.items()), "leaf array<string>, tokens long"
    )
    return {
        tuple(row.leaf): row.budget
        for row in plan_budgets(leaves, config, total_budget).collect()
    }


def compute_reference_budgets(token_counts, config, budget, depth=0):
    """Recursively allocate the budget by weight, redistributing any excess over a child's capacity to its siblings."""
    if depth == 3:
        return dict.fromkeys(token_counts, budget)
    weights = (config.domain_weights, config.lang_weights, config.source_weights)[depth]
    children = defaultdict(dict)
    for leaf, count in token_counts.items():
        children[leaf[depth]][leaf] = count
    capacity = {
        name: config.max_epochs * sum(leaf_counts.values())
        for name, leaf_counts in children.items()
    }
    shares = dict.fromkeys(children, Fraction(0))
    while (remaining := budget - sum(shares.values())) and (
        unsaturated := [name for name in capacity if shares[name] < capacity[name]]
    ):
        for name in unsaturated:
            increment = (
                remaining
                * weights.get(name, 1)
                / sum(weights.get(child, 1) for child in unsaturated)
            )
            shares[name] = min(Fraction(capacity[name]), shares[name] + increment)
    child_budgets = (
        compute_reference_budgets(children[name], config, share, depth + 1)
        for name, share in shares.items()
    )
    return {
        leaf: share
        for leaf_budgets in child_budgets
        for leaf, share in leaf_budgets.items()
    }


def test_unused_budget_is_redistributed_to_siblings_before_ancestors(spark):
    token_counts = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 1_000,
        ("web", "de", "c"): 1_000,
        ("books", "en", "d"): 20,
        ("books", "de", "e"): 1_000,
        ("code", "en", "f"): 50,
        ("code", "en", "banned"): 1_000,
    }
    config = MixtureConfig(
        domain_weights={"web": 2},
        lang_weights={"en": 3},
        source_weights={"banned": 0},
        max_epochs=2,
    )
    assert list(
        map(collect_budgets(spark, token_counts, config, 1_000).get, token_counts)
    ) == [20, 430, 150, 40, 260, 100, None]


def test_budgets_match_reference_and_sum_to_total(spark):
    rng = random.Random(16)
    leaves = (
        (rng.choice("abcd"), rng.choice(["x", "y", None]), f"s{i}") for i in range(60)
    )
    token_counts = {leaf: int(3 ** rng.uniform(0, 8)) for leaf in leaves}
    config = MixtureConfig(
        domain_weights={"a": 7, "b": 3},
        lang_weights={"x": 5},
        source_weights={"s1": 9},
        max_epochs=3,
    )
    total_budget = 2 * sum(token_counts.values())
    actual = collect_budgets(spark, token_counts, config, total_budget)
    expected = compute_reference_budgets(token_counts, config, total_budget)
    assert sum(actual.values()) == total_budget
    assert all(abs(actual[leaf] - share) < 1 for leaf, share in expected.items())


def create_documents_with_sources(spark, rows, n_partitions=3):
    source_expr = "CASE WHEN doc_id % 10 < 7 THEN 'crawl' WHEN doc_id % 10 < 9 THEN 'novels' END AS source"
    lang_expr = "if(doc_id % 3 = 0, NULL, 'en') AS lang"
    return create_documents_df(spark, rows, n_partitions).selectExpr(
        "*", lang_expr, source_expr, "'x' AS epoch"
    )


def test_each_source_fills_budget_with_full_epochs_then_minimal_partial_epoch(spark):
    text_gen = Prose(17)
    rows = [
        (doc_id, text_gen.line(text_gen.random.randint(1, 30))) for doc_id in range(600)
    ]
    config = MixtureConfig(
        domains={"novels": "books"},
        lang_weights={"en": 2},
        total_tokens=8_000,
        max_epochs=3,
        seed=5,
    )
    with scoped_settings(spark, {SLICE_ROWS_SETTING: "40"}):
        actual = mix_sources(
            create_documents_with_sources(spark, rows), config
        ).collect()

    draw_exprs = ", ".join(config.draw(epoch) for epoch in "012")
    docs_with_draws = create_documents_with_sources(spark, rows, 1).selectExpr(
        "*", "xxhash64(doc_id, text) AS identity", f"array({draw_exprs}) AS draws"
    )
    rows_by_leaf = defaultdict(list)
    for row in docs_with_draws.collect():
        rows_by_leaf[
            config.domains.get(row.source, "web"), row.lang, row.source
        ].append(row)
    token_counts = {
        leaf: sum(len(tokenize(row.text)) for row in leaf_rows)
        for leaf, leaf_rows in rows_by_leaf.items()
    }
    expected = []
    for leaf, budget in collect_budgets(spark, token_counts, config, 8_000).items():
        for epoch, draw, row in sorted(
            (epoch, row.draws[epoch], row)
            for row in rows_by_leaf[leaf]
            for epoch in range(3)
        ):
            if budget > 0:
                expected.append(
                    (row.doc_id, leaf[0], len(tokenize(row.text)), epoch, draw)
                )
                budget -= len(tokenize(row.text))
    assert sort_rows(
        (row.doc_id, row.domain, row.n_tokens, row.epoch, row.draw) for row in actual
    ) == sort_rows(expected)
    assert {row.epoch for row in actual} == {0, 1, 2}
    assert config.draw("0") != replace(config, seed=6).draw("0")


def test_handles_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    rows = make_edge_case_rows(Prose(18))
    actual = mix_sources(
        create_documents_with_sources(spark, rows),
        MixtureConfig(corpus_share=9, max_epochs=2),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        2 * [row for row in rows if tokenize(row[1])]
    )
    assert {(row["leaf"], row["a.b"], row["doc"]) for row in actual} == {
        ("leaf", "a.b", "doc")
    }
    assert (
        mix_sources(create_documents_with_sources(spark, []), MixtureConfig()).count()
        == 0
    )
