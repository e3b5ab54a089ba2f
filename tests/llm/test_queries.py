"""Integration tests for the full-table queries and the end-to-end corpus pipeline."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import Prose, create_documents_df, sort_rows, make_edge_case_rows
from tests.llm.test_classifiers import make_low_quality_text
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_suffix_dedup import dedup_substrings_brute_force
from tillmere.llm import queries, statements
from tillmere.llm.kit.frames import store


@pytest.fixture
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


def read_parquet_rows(sf_dir, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sf_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query",
    [queries.top_inner_products, queries.near_duplicates, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, small, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
        expected = connection.sql(getattr(statements, query.__name__.upper()))
        actual = query(spark, small)
        assert (actual.columns, sort_rows(actual.collect())) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


def test_substring_dedup_matches_brute_force(spark, small):
    rows = read_parquet_rows(small, "documents", "doc_id", "text")
    expected = (
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in dedup_substrings_brute_force(rows, 50)
    )
    assert sort_rows(
        queries.deduplicate_substrings(spark, small).collect()
    ) == sort_rows(expected)


def test_language_model_trains_on_90_percent_split(spark, small):
    texts = dict(read_parquet_rows(small, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference_model = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3
    )
    actual = queries.score_with_language_model(spark, small).collect()
    assert (
        len(actual) == len(texts)
        and {row.doc_id for row in actual if row.held_out} == held_out_ids
    )
    for row in actual:
        assert row[2:] == pytest.approx(reference_model.describe(texts[row.doc_id]))


def test_classifier_predictions_match_held_out_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels = queries.read_table(spark, sf_dir, "labels")
    quality_scores = queries.score_quality(spark, sf_dir).join(labels, "doc_id")
    recall, false_positive_rate = quality_scores.selectExpr(
        *(f"avg(int(kept)) FILTER (WHERE quality = {label})" for label in (1, 0))
    ).first()
    assert recall > 0.995 and false_positive_rate < 0.05
    toxicity_scores = (
        queries.score_toxicity(spark, sf_dir).filter("held_out").join(labels, "doc_id")
    )
    recall_and_precision = toxicity_scores.selectExpr(
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
    )
    assert min(recall_and_precision.first()) > 0.9


def test_pipeline_stages_clean_documents_and_preserve_schema(spark, tmp_path):
    text_gen = Prose(20)
    clean_rows = [(doc_id, text_gen.text(150)) for doc_id in range(100)]
    passage = text_gen.line(60)
    benchmark_text = text_gen.text(30)
    dirty_rows = [
        *(
            (100 + defect_type, make_low_quality_text(text_gen, defect_type))
            for defect_type in range(24)
        ),
        (200, clean_rows[5][1]),
        (201, text_gen.edited(clean_rows[6][1], 1)),
        (300, f"{text_gen.text(99)} {passage} {text_gen.text(99)}"),
        (301, f"{text_gen.text(99)} {passage} {text_gen.text(99)}"),
        (400, f"{text_gen.text(99)} {text_gen.edited(benchmark_text, 2)}"),
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    docs = create_documents_df(
        spark, clean_rows + dirty_rows + make_edge_case_rows(text_gen)
    ).selectExpr(
        "*",
        "if(doc_id % 2 = 0, 'en', NULL) AS lang",
        "'src' || doc_id % 3 AS source",
        "0L + length(text) AS n_chars",
    )
    expected_dtypes, texts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        texts_by_stage.append(
            dict(
                docs.filter("doc_id BETWEEN 0 AND 999")
                .select("doc_id", "text")
                .collect()
            )
        )

    assert [sorted(texts_by_id)[100:] for texts_by_id in texts_by_stage] == [
        [200, 201, 300, 301, 400],
        *[[300, 301, 400]] * 2,
        [300, 301],
    ]
    assert texts_by_stage[-1].items() >= set(clean_rows)
    assert (
        passage in texts_by_stage[-1][300]
        and passage[:40] not in texts_by_stage[-1][301]
    )
    assert docs.selectExpr(
        "count_if(doc_id = 9008)", "every(n_chars = length(text))"
    ).first() == (1, True)
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row.domain for row in mixed.collect()} == {"web", "news"}


def test_pipeline_handles_empty_corpus(spark, small, tmp_path):
    for table in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small}/{table}.parquet")[:0], tmp_path / f"{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
