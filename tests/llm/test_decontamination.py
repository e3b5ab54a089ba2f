import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    Prose,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
)
from tillmere.llm.decontamination import (
    SpacedSeeds,
    report_contamination,
    drop_contaminated,
    find_overlaps,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS seed", "1 AS start"
    )


def tokens(text):
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
    )


def find_overlaps_brute_force(rows, items):
    for doc_id, text in rows:
        doc_tokens, matches = tokens(text), set()
        for item_id, item_tokens in (
            (item_id, tokens(item_text)) for item_id, item_text in items
        ):
            width = min(len(item_tokens), 13)
            for window in (
                sliding_window_view(item_tokens, width)
                if 8 <= width <= len(doc_tokens)
                else ()
            ):
                n_mismatches = (sliding_window_view(doc_tokens, width) != window).sum(
                    axis=1
                )
                matches.update(
                    (int(start), item_id)
                    for start in np.flatnonzero(n_mismatches <= 2 * (width == 13))
                )
        starts = {start for start, _ in matches}
        yield doc_id, bool(matches), len(starts), min(starts, default=None), sorted(
            {item_id for _, item_id in matches}
        )


def test_contamination_report_matches_brute_force(spark):
    text_gen = Prose(15)
    items = list(
        enumerate(text_gen.text(n_words) for n_words in (5, 8, 12, 13, 14, 30, 60))
    )
    rows = make_edge_case_rows(text_gen)
    for doc_id in range(300):
        item_text = text_gen.random.choice(items)[1]
        excerpt = text_gen.edited(
            item_text, text_gen.random.randrange(item_text.count(" ") // 3 + 1)
        )
        excerpt = (
            excerpt.upper().replace(".", " ;")
            if doc_id % 2
            else excerpt[text_gen.random.randrange(20) :]
        )
        rows.append(
            (
                doc_id,
                f"{text_gen.line(doc_id % 3 * 9)} {excerpt} {text_gen.line(doc_id % 4 * 2)}",
            )
        )
    items += [items[-1], (20, None), (21, "")]
    actual = report_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert sort_rows(actual) == sort_rows(find_overlaps_brute_force(rows, items))
    assert 60 < sum(row.contaminated for row in actual) < 240


def test_detects_overlaps_with_two_substitutions_but_not_three(spark):
    words = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    )
    rows = list(enumerate(texts))
    clean_rows = drop_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(None, " ".join(words))]),
    ).collect()
    assert sorted(map(tuple, clean_rows)) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[78:]
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("111111",))


def test_handles_empty_inputs_and_plan_has_no_python_udfs(spark):
    docs = create_documents_df(spark, [(1, "a b c d e f g h")])
    benchmark = create_benchmark_df(spark, [(1, "a b c d e f g h")])
    assert report_contamination(docs, create_benchmark_df(spark, [])).collect() == [
        (1, False, 0, None, [])
    ]
    assert report_contamination(create_documents_df(spark, []), benchmark).count() == 0
    plan = (
        find_overlaps(docs, benchmark, SpacedSeeds(), 8)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
