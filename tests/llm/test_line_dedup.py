from tests.llm.corpus import (
    Prose,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    rank,
    tokenize,
)
from tillmere.llm.line_dedup import remove_repeated_lines


def split_into_units(text, window_size):
    """Yield each non-blank line and sliding window with the range of word positions it covers."""
    words = []
    for line in (text or "").lower().split("\n"):
        if line_words := tokenize(line):
            yield ("line", *line_words), range(len(words), len(words) + len(line_words))
            words += line_words
    for start in range(len(words) - window_size + 1):
        yield ("window", *words[start : start + window_size]), range(
            start, start + window_size
        )


def dedup_lines_brute_force(rows, window_size):
    min_rank_by_unit = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for unit, _ in split_into_units(text, window_size):
            min_rank_by_unit.setdefault(unit, rank(doc_id))
    for doc_id, text in rows:
        first_span_by_unit, removed_positions = {}, set()
        for unit, span in split_into_units(text, window_size):
            if first_span_by_unit.setdefault(
                unit, span
            ).stop <= span.start or min_rank_by_unit[unit] < rank(doc_id):
                removed_positions.update(span)
        yield doc_id, [
            word for i, word in enumerate(tokenize(text)) if i not in removed_positions
        ], len(removed_positions)


def test_matches_brute_force_and_removed_spans_index_original_text(spark, layout):
    text_gen = Prose(3)
    lines = [text_gen.line(6) for _ in range(5)]
    passages = [text_gen.line(n_words) for n_words in (11, 12, 13, 40)]
    rows = [(2000, "again " * 60), *make_edge_case_rows(text_gen)]
    for doc_id in text_gen.random.sample(range(1000), 300):
        parts = [
            text_gen.text(25),
            text_gen.random.choice(lines).upper(),
            text_gen.random.choice(lines),
            "",
        ]
        parts.append(
            f"{text_gen.line(4)} {text_gen.random.choice(passages)} {text_gen.line(4)}"
        )
        rows.append((doc_id, "\n".join(text_gen.random.sample(parts, 4))))
    docs = create_documents_df(spark, rows).selectExpr("*", "text AS original")
    actual = remove_repeated_lines(docs, passage_words=12).collect()
    assert sort_rows(
        (row.doc_id, tokenize(row.text), row.n_removed_words) for row in actual
    ) == sort_rows(dedup_lines_brute_force(rows, 12))
    for row in actual:
        remaining_text = row.original
        for start, end in reversed(row.removed):
            remaining_text = remaining_text[:start] + remaining_text[end:]
        assert (remaining_text, row["a.b"], row["doc"]) == (row.text, "a.b", "doc")


def test_removes_duplicate_lines_and_embedded_passages(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [
        (1, f"Café menu\n{passage}\nThe end"),
        (2, "  CAFÉ   menu \nfresh\n\nthe end"),
        (3, f"before {passage} after\nfresh words\nfresh words\nlast"),
        (4, "the end"),
        (5, "only " + passage.rpartition(" ")[0]),
        (6, None),
    ]
    actual = remove_repeated_lines(create_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, list(map(tuple, row.removed))) for row in actual
    } == {
        1: (rows[0][1], []),
        2: ("fresh", [(0, 15), (20, 29)]),
        3: ("before after\nfresh words\nlast", [(6, 196), (215, 227)]),
        4: ("", [(0, 7)]),
        5: (rows[4][1], []),
        6: (None, []),
    }


def test_keeps_lines_below_min_line_words_and_handles_empty_input(spark):
    docs = create_documents_df(spark, [(1, "yes\nit is so"), (2, "yes\nit is so")])
    deduped = remove_repeated_lines(docs, min_line_words=2, passage_words=None)
    assert sort_rows(deduped.select("doc_id", "text").collect()) == [
        (1, "yes\nit is so"),
        (2, "yes"),
    ]
    assert (
        remove_repeated_lines(create_documents_df(spark, [(1, None)])).first().text
        is None
    )
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0


def test_removes_duplicates_across_slices_of_one_block(spark):
    first_text, second_text = (
        " ".join(f"{prefix}{i}" for i in range(80_000))
        for prefix in ("first", "second")
    )
    rows = [
        (3, f"shared line\n{first_text}"),
        (1, f"{second_text}\nShared  line"),
        (2, "own words\nshared line\nown words"),
    ]
    actual = (
        remove_repeated_lines(create_documents_df(spark, rows, 1))
        .select("doc_id", "text", "n_removed_words")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, rows[1][1], 0),
        (2, "own words", 4),
        (3, first_text, 2),
    ]
