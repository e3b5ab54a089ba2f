import math
from collections import Counter

import pytest

from tests.llm.corpus import Prose, create_documents_df, make_edge_case_rows, tokenize
from tillmere.llm.language_model import STEPS_PER_DECADE, NgramModel


class ReferenceModel:
    """Dictionary-based n-gram model with the same smoothing and quantisation as `NgramModel`."""

    def __init__(self, texts, order, discount=0.9):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def ngrams(self, text):
        tokens = ["start"] * (self.order - 1) + tokenize(text) + ["end"]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        n_successors = self.followers[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / (total + 0.1 * (n_successors + 1))
        if not total:
            return self.probability(ngram[1:])
        discounted_prob = (
            quantise_probability((count - self.discount) / total) if count else 0
        )
        return discounted_prob + quantise_probability(
            self.discount * n_successors / total
        ) * self.probability(ngram[1:])

    def describe(self, text):
        ngrams = self.ngrams(text)
        scores = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.totals[()],
            *scores,
        )


def quantise_probability(probability):
    return 10 ** (
        -math.ceil(-math.log10(probability) * STEPS_PER_DECADE) / STEPS_PER_DECADE
    )


def assert_scores(model, docs, reference_model):
    scored_rows = model.score(docs.selectExpr("*", "text AS original")).collect()
    assert len(scored_rows) == docs.count()
    for row in scored_rows:
        actual = row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score
        assert actual == pytest.approx(reference_model.describe(row.original), rel=1e-9)
        assert (row["a.b"], row["words"]) == ("a.b", "words")


def test_scores_match_reference_model_in_any_shard_layout(spark, layout, tmp_path):
    text_gen = Prose(7)
    train_rows = [
        (doc_id, " of the ".join(text_gen.line(3) for _ in range(20)))
        for doc_id in range(300)
    ] + make_edge_case_rows(text_gen)
    held_out_rows = [
        (1000, "of the unheard-of word"),
        (1001, text_gen.text(300)),
        (1002, None),
    ]
    NgramModel.train(create_documents_df(spark, train_rows), str(tmp_path))
    reference_model = ReferenceModel([text for _, text in train_rows], 3)
    assert_scores(
        NgramModel.load(spark, str(tmp_path)),
        create_documents_df(spark, train_rows + held_out_rows, 2),
        reference_model,
    )


def test_learns_word_order_and_probabilities_sum_to_about_one(spark, tmp_path):
    text_gen = Prose(8)
    phrases = [text_gen.line(5) for _ in range(40)]
    texts = [" ".join(text_gen.random.choices(phrases, k=10)) for _ in range(101)]
    model = NgramModel.train(
        create_documents_df(spark, list(enumerate(texts[1:]))),
        str(tmp_path),
        order=4,
        discount=0.7,
    )
    held_out = create_documents_df(
        spark, [(1, texts[0]), (2, " ".join(reversed(texts[0].split())))]
    )
    reference_model = ReferenceModel(texts[1:], 4, 0.7)
    assert_scores(model, held_out, reference_model)
    original_row, reversed_row = model.score(held_out).orderBy("doc_id").collect()
    assert reversed_row.score < original_row.base_score < 3 * original_row.score

    unigrams = [ngram for ngram in reference_model.counts if len(ngram) == 1] + [
        ("unknown",)
    ]
    assert (
        0.95
        < sum(
            reference_model.probability((*tokenize(phrases[0])[:3], *unigram))
            for unigram in unigrams
        )
        <= 1
    )


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    model = NgramModel.train(create_documents_df(spark, []), str(tmp_path))
    assert_scores(
        model, create_documents_df(spark, [(1, "two words")]), ReferenceModel([], 3)
    )
    assert model.score(create_documents_df(spark, [])).count() == 0
