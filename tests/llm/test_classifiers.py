import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    Prose,
    create_documents_df,
    make_edge_case_rows,
)
from tillmere.llm.quality import (
    BAD,
    GOOD,
    LabelModel,
    classify_quality,
    filter_by_quality,
    train_quality_model,
)
from tillmere.llm.toxicity import classify_toxicity, train_toxicity_model

# Synthetic insults, and misspelled variants that are held out from the training data.
INSULTS = ["grobnack", "snarfwit", "blightox"]
MISSPELLED_INSULTS = ["grobnak", "snarfwitt", "bl1ghtox"]


def make_low_quality_text(text_gen: Prose, defect_type: int) -> str:
    """Generate text with one of four quality defects."""
    words = text_gen.words(120)
    return [
        " ".join(word + text_gen.random.choice(["@@", "~~", "^"]) for word in words),
        " ".join(f"{word.upper()}!" for word in words),
        " > ".join(word for word in words if len(word) > 4),
        " ".join(words[:6] * 25),
    ][defect_type % 4]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(11)
    is_good = rng.random(50_000) < 0.7
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_quality_model_classifies_held_out_and_edge_case_documents(spark):
    text_gen = Prose(12)
    rows = [
        (
            n,
            (
                make_low_quality_text(text_gen, n // 5)
                if n % 5 == 0
                else text_gen.text(4 + n % 200)
            ),
        )
        for n in range(800)
    ]
    model = train_quality_model(
        create_documents_df(spark, rows[:600] + make_edge_case_rows(text_gen))
    )
    filtered_rows = filter_by_quality(
        create_documents_df(spark, rows[600:]), model
    ).collect()
    assert sorted(map(tuple, filtered_rows)) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[600:] if row[0] % 5
    ]

    edge_case_results = classify_quality(
        create_documents_df(spark, make_edge_case_rows(text_gen)), model
    ).collect()
    assert len(edge_case_results) == len(make_edge_case_rows(text_gen))
    assert [
        row.score for row in edge_case_results if row.doc_id in (9000, 9001, 9002)
    ] == [0, 0, 0]
    assert all(
        row.kept
        for row in edge_case_results
        if row.doc_id in (9003, 9006, 9008, 9009, 9010)
    )


def test_quality_filter_keeps_clean_corpus_and_handles_empty_input(spark):
    text_gen = Prose(13)
    assert (
        filter_by_quality(
            create_documents_df(
                spark, [(n, text_gen.text(3 + 2 * n)) for n in range(100)]
            )
        ).count()
        == 100
    )
    assert classify_quality(create_documents_df(spark, [])).count() == 0
    assert not classify_quality(create_documents_df(spark, [(1, None)])).first().kept


def make_toxic_text(text_gen: Prose, insults: list[str]) -> str:
    return " ".join(
        f"{text_gen.text(25)} {text_gen.random.choice(insults)}" for _ in range(4)
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_toxicity_model_generalises_to_unseen_misspellings(spark):
    text_gen = Prose(14)
    rows = [
        (n, make_toxic_text(text_gen, INSULTS) if n % 8 == 0 else text_gen.text(100))
        for n in range(400)
    ] + make_edge_case_rows(text_gen)
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9000, 1),
        (9008, 0),
        (777, 1),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )
    assert np.array_equal(
        model.embeddings,
        train_toxicity_model(
            create_documents_df(spark, rows[::-1], 1), create_labels_df(spark, labels)
        ).embeddings,
    )

    held_out_rows = [
        (
            n,
            (
                make_toxic_text(text_gen, MISSPELLED_INSULTS if n % 2 else INSULTS)
                if n < 40
                else text_gen.text(100)
            ),
        )
        for n in range(200)
    ]
    predictions = classify_toxicity(
        create_documents_df(spark, held_out_rows + make_edge_case_rows(text_gen)), model
    ).collect()
    assert len(predictions) == len(held_out_rows) + len(make_edge_case_rows(text_gen))
    assert sorted(row.doc_id for row in predictions if row.predicted) == list(range(40))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.0)])
def test_toxicity_model_handles_empty_or_single_class_labels(spark, labels, score):
    docs = create_documents_df(spark, [(1, "some words"), (2, "some more"), (3, None)])
    model = train_toxicity_model(docs, create_labels_df(spark, labels))
    assert [
        row.score for row in classify_toxicity(docs, model).collect()
    ] == pytest.approx([score] * 3, abs=0.01)
    assert classify_toxicity(create_documents_df(spark, []), model).count() == 0
