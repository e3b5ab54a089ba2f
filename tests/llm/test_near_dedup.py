from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    Prose,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    rank,
    tokenize,
)
from tillmere.llm import near_dedup
from tillmere.llm.near_dedup import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def group_duplicates_brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for words in (tokenize(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min(
            (row[0] for row, row_group in zip(rows, groups) if row_group == group),
            key=rank,
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def make_near_duplicates(text_gen):
    """Generate copies above and below the similarity threshold, an edit chain, and pages sharing only a template."""
    texts = []
    template = text_gen.line(120)
    chain_text = text_gen.line(200)
    for length in (60, 120, 126, 130, 300):
        original = text_gen.line(length)
        texts += [
            original,
            original.upper(),
            *(text_gen.edited(original, 1 + n % (length // 20)) for n in range(25)),
        ]
    for _ in range(25):
        texts.append(chain_text := text_gen.edited(chain_text, 3))
    texts += [f"{template} {text_gen.line(8 + n % 20)}" for n in range(60)]
    return list(zip(text_gen.random.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("method", [MinMaxHash(3, 85, tile_rows=8), MinMaxHash()])
def test_groups_match_brute_force(spark, method):
    text_gen = Prose(4)
    rows = make_near_duplicates(text_gen) + make_edge_case_rows(text_gen)
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows), method
    ).collect()
    assert sort_rows(actual) == sort_rows(
        group_duplicates_brute_force(rows, method.shingle_words, method.percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(102)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:87])), (3, " ".join(words[16:]))]
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinMaxHash(3, 85)
    ).collect()
    assert sort_rows(actual) == [(1, 100, 1, True), (2, 85, 1, False), (3, 84, 3, True)]


def test_large_duplicate_group_needs_about_one_comparison_per_member(
    spark, monkeypatch
):
    text_gen = Prose(5)
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", record_pair_count)
    original = text_gen.line(150)
    rows = [(doc_id, text_gen.edited(original, 2)) for doc_id in range(1_500)] + [
        (1_500, original)
    ]
    rows += [(2_000, "twice the same row")] * 2 + [(2_001, None)]
    deduped_rows = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert sort_rows(deduped_rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in (rows[0], rows[-2], rows[-1])
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_skips_pairwise_comparison_of_pages_sharing_only_a_template(spark, monkeypatch):
    text_gen = Prose(21)
    slice_counts = []
    original_unsettled_pairs = near_dedup._unsettled_pairs

    def record_slice_count(members, *args):
        slice_counts.append(members.selectExpr("max(outer_slices)").first()[0])
        return original_unsettled_pairs(members, *args)

    monkeypatch.setattr(near_dedup, "_unsettled_pairs", record_slice_count)
    # Disable comparisons against bucket representatives, so every match must be found in the unresolved buckets.
    monkeypatch.setattr(
        near_dedup,
        "_stars",
        lambda buckets: buckets.selectExpr("node", "node AS other").limit(0),
    )
    template = text_gen.line(300)
    texts = [f"{template} {text_gen.line(60)}" for _ in range(280)]
    rows = list(enumerate(texts + [text_gen.edited(text, 2) for text in texts[:20]]))
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        MinMaxHash(bands=4, band_permutations=1, tile_rows=20),
    )
    assert sort_rows(actual.collect()) == sort_rows(
        group_duplicates_brute_force(rows, 5, 80)
    )
    assert slice_counts == [1]


def test_min_and_max_hashes_estimate_jaccard_similarity_without_bias():
    method = MinMaxHash(shingle_words=1)
    text_gen = Prose(6)
    texts = []
    for _ in range(300):
        words = text_gen.random.sample(text_gen.vocabulary, 100)
        texts += [" ".join(words[:80]), " ".join(words[20:])]
    signatures = method.signatures(*method.shingles(pa.array(texts)))
    hash_matches = signatures[::2] == signatures[1::2]
    assert hash_matches.mean(axis=(0, 1)) == pytest.approx([0.6, 0.6], abs=0.01)
    assert np.var(hash_matches.mean(axis=(1, 2))) < 0.65 * np.var(
        hash_matches[:, :, 0].mean(axis=1)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
