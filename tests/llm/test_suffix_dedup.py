import random
import re

import pytest

from tests.llm.corpus import (
    Prose,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    rank,
)
from tillmere.llm.suffix_dedup import remove_repeated_substrings


def dedup_substrings_brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen_rank = {}
    for doc_id, text in sorted(encoded_docs, key=lambda row: rank(row[0])):
        for start in range(len(text) - length + 1):
            first_seen_rank.setdefault(text[start : start + length], rank(doc_id))
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen_rank[text[start : start + length]] < rank(doc_id):
                duplicate_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def collect_dedup_results(docs_df, **kwargs):
    results = remove_repeated_substrings(docs_df, **kwargs).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


def test_matches_brute_force(spark, layout):
    generator = Prose(1)
    sources = [generator.text(150) for _ in range(8)]
    rows = [
        (2000, "ab" * 200),
        (2001, "ba" * 90),
        (2002, "x" * 49),
        (2003, "x" * 50),
        (2004, "x" * 49),
    ]
    rows += make_edge_case_rows(generator)
    for doc_id in generator.random.sample(range(1000), 300):
        source = generator.random.choice(sources)
        start = generator.random.randrange(600)
        excerpt = source[
            start : start + generator.random.choice([30, 45, 48, 49, 50, 51, 60, 200])
        ]
        parts = [
            generator.line(generator.random.randrange(8)),
            excerpt,
            generator.line(generator.random.randrange(8)),
        ]
        rows.append(
            (doc_id, generator.edited(source, 6) if doc_id % 5 == 0 else "".join(parts))
        )
    assert collect_dedup_results(create_documents_df(spark, rows)) == sort_rows(
        dedup_substrings_brute_force(rows, 50)
    )


@pytest.mark.parametrize("crowd", [0, 3, 10**6])
def test_anchor_skew_threshold_does_not_affect_results(spark, crowd):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randrange(400))))
        for doc_id in range(300)
    ]
    assert collect_dedup_results(
        create_documents_df(spark, rows), length=19, crowd=crowd
    ) == sort_rows(dedup_substrings_brute_force(rows, 19))


def test_matches_do_not_span_documents_and_may_split_multibyte_characters(spark):
    text = "".join(f"{number:03}," for number in range(30))
    rows = [
        (1, text[:40]),
        (2, text[40:80]),
        (3, text[:80]),
        (4, text[:49] + "é"),
        (5, text[:49] + "è"),
    ]
    assert collect_dedup_results(create_documents_df(spark, rows, 1))[2:] == [
        (3, 80, [], text[:80].encode()),
        (4, 51, [], rows[3][1].encode()),
        (5, 51, [(0, 50)], b"\xa8"),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    row = remove_repeated_substrings(create_documents_df(spark, [(1, "text")])).first()
    assert (row["doc"], row["a.b"], row["rows"], row["removed"]) == (
        "doc",
        "a.b",
        "rows",
        [],
    )
    assert collect_dedup_results(create_documents_df(spark, [])) == []
