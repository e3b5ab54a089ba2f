"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document or abstain. Expectation-maximisation over the vote
patterns of the whole corpus estimates each function's accuracy (Dawid and Skene, 1979), which maps a pattern
to a probability. These soft labels train a linear classifier on hashed words and word shapes. Only the
classifier is used at inference time, so it also scores documents that no labelling function covers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.llm.kit.arrays import (
    Groups,
    assign_buckets,
    hash_rows,
    offsets_to_range_ids,
    sum_ranges,
)
from tillmere.llm.kit.frames import use_small_batches
from tillmere.llm.kit.learning import (
    Bags,
    sample_training_texts,
    run_adam,
    sigmoid,
    text_scores,
)
from tillmere.llm.kit.texts import Texts, iter_slices

# Word shape bit flags: the character classes in the word, whether it exceeds four bytes (LONG), whether it repeats
# the previous word (STUTTER), and whether it ends a trigram seen earlier in the text (ECHO).
(
    LOWER,
    UPPER,
    NON_ASCII,
    DIGIT,
    STOP,
    PAUSE,
    EXCLAMATION,
    SYMBOL,
    LONG,
    STUTTER,
    ECHO,
) = (1 << bit for bit in range(11))
LETTER = LOWER | UPPER | NON_ASCII

_CHAR_CLASSES = np.full(256, SYMBOL, np.uint8)
for _characters, _kind in (
    (b" \t\n\v\f\r", 0),
    (range(ord("a"), ord("z") + 1), LOWER),
    (range(ord("A"), ord("Z") + 1), UPPER),
    (range(128, 256), NON_ASCII),
    (b"0123456789", DIGIT),
    (b".?", STOP),
    (b",;:'\"()-", PAUSE),
    (b"!", EXCLAMATION),
):
    _CHAR_CLASSES[list(_characters)] = _kind

BAD, ABSTAIN, GOOD = -1, 0, 1
NUM_FEATURES = 1 << 18
# Smoothing term added to the word count when averaging features, so that very short texts score close to the prior.
DAMPING_WORDS = 10


@dataclass(frozen=True)
class LabellingFunction:
    """Votes based on the fraction of words whose shape has any flag in `some` (if given) and no flag in `none`."""

    name: str
    good: tuple[float, float]
    bad: tuple[float, float]
    some: int = 0
    none: int = 0
    min_words: int = 10

    def vote(self, words: "_ShapedWords") -> np.ndarray:
        matches = ((words.shapes & self.some > 0) | (self.some == 0)) & (
            words.shapes & self.none == 0
        )
        fraction = sum_ranges(matches, words.offsets) / np.maximum(words.counts, 1)
        is_good, is_bad = (
            (low <= fraction) & (fraction <= high)
            for low, high in (self.good, self.bad)
        )
        return np.select(
            [words.counts < self.min_words, is_bad, is_good],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", good=(0, 0.03), bad=(0.2, 1), some=SYMBOL),
    LabellingFunction(
        "garbled words", good=(0, 0.08), bad=(0.3, 1), some=SYMBOL | DIGIT | EXCLAMATION
    ),
    LabellingFunction(
        "words without letters", good=(0, 0.05), bad=(0.3, 1), none=LETTER
    ),
    LabellingFunction("capitals", good=(0, 0.08), bad=(0.4, 1), some=UPPER, none=LOWER),
    LabellingFunction("exclamations", good=(0, 0.02), bad=(0.25, 1), some=EXCLAMATION),
    LabellingFunction("repeated words", good=(0, 0.05), bad=(0.3, 1), some=STUTTER),
    LabellingFunction("repeated phrases", good=(0, 0.15), bad=(0.5, 1), some=ECHO),
    LabellingFunction(
        "function words",
        good=(0.15, 0.75),
        bad=(0, 0.04),
        none=LONG | UPPER | DIGIT | SYMBOL,
        min_words=30,
    ),
    LabellingFunction(
        "sentence ends", good=(0.03, 0.3), bad=(0, 0.005), some=STOP, min_words=100
    ),
)


class _ShapedWords:
    def __init__(self, column: pa.Array):
        texts = Texts.of(column)
        words = texts.words()
        self.offsets = words.offsets
        self.counts = np.diff(words.offsets)
        self.rows = offsets_to_range_ids(words.offsets)
        self.hashes = Texts.of(pc.ascii_lower(column)).hashes(words)
        previous = self._previous(self.hashes)
        repeats_trigram = np.ones(len(self.hashes), bool)
        repeats_trigram[
            Groups(
                self.rows,
                hash_rows(self.hashes, previous, self._previous(previous)) >> 28,
            ).firsts
        ] = False
        self.shapes = (
            np.bitwise_or.reduceat(_CHAR_CLASSES[texts.data], words.starts)
            | (words.ends - words.starts > 4) * LONG
            | (self.hashes == previous) * STUTTER
            | repeats_trigram * ECHO
        ).astype(np.uint16)

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.pad(values, (1, 0))
        shifted[self.offsets] = 0
        return shifted[:-1]

    def votes(self) -> np.ndarray:
        return np.stack(
            [labelling_fn.vote(self) for labelling_fn in LABELLING_FUNCTIONS], axis=1
        )

    def features(self) -> list[np.ndarray]:
        """Return three hashed features per word: the word, its shape, and the shape bigram ending at it."""
        feature_hashes = (
            self.hashes,
            hash_rows(self.shapes),
            hash_rows(self._previous(self.shapes), self.shapes),
        )
        return [assign_buckets(hashes, NUM_FEATURES) for hashes in feature_hashes]

    def bags(self) -> Bags:
        return Bags.of(
            np.tile(self.rows, 3),
            np.concatenate(self.features()),
            self.counts + DAMPING_WORDS,
        )


@dataclass(frozen=True)
class LabelModel:
    """The prior that a document is good, and the accuracy of each labelling function's votes on good and bad ones."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, num_iterations: int = 100
    ) -> "LabelModel":
        """Fit the model to the distinct patterns in `votes`, weighted by their document `counts`.

        The initial estimate treats one `BAD` vote as uncertain and two as bad. The pseudocounts assume that
        labelling functions rarely reject good text, which prevents a fit on a small corpus from treating
        votes against low-quality text as noise.
        """
        p_good = sigmoid(4.0 - 4 * (votes == BAD).sum(axis=1))
        for _ in range(num_iterations):
            accuracies = (
                ((counts * p_class) @ (votes == label) + 1)
                / ((counts * p_class) @ (votes != ABSTAIN) + 1 + error_pseudocount)
                for p_class, label, error_pseudocount in (
                    (p_good, GOOD, 0.1),
                    (1 - p_good, BAD, 1),
                )
            )
            model = cls((counts @ p_good + 1) / (counts.sum() + 2), *accuracies)
            p_good = model.posterior(votes)
        return model

    @property
    def prior_logit(self) -> float:
        return np.log(self.prior / (1 - self.prior))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return sigmoid(
            self.prior_logit
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = _ShapedWords(texts)
        weight_sums = sum_ranges(
            sum(self.weights[feature_ids] for feature_ids in words.features()),
            words.offsets,
        )
        return sigmoid(
            self.labels.prior_logit + weight_sums / (words.counts + DAMPING_WORDS)
        ) * (words.counts > 0)


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Estimate labelling function accuracies from votes on all documents. Collects at most 3^9 patterns to the driver."""
    use_small_batches(docs.sparkSession)
    place_values = 3 ** np.arange(len(LABELLING_FUNCTIONS))

    def count_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            patterns, counts = np.unique(
                (_ShapedWords(texts).votes() - BAD) @ place_values, return_counts=True
            )
            yield pa.record_batch({"pattern": patterns, "docs": counts})

    patterns = docs.select("text").mapInArrow(count_patterns, "pattern long, docs long")
    totals = (
        patterns.groupBy("pattern")
        .agg(F.sum("docs").alias("docs"))
        .toArrow()
        .sort_by("pattern")
    )
    return LabelModel.fit(
        totals["pattern"].to_numpy()[:, None] // place_values % 3 + BAD,
        totals["docs"].to_numpy(),
    )


def train_quality_model(
    docs: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 8 << 20,
    steps: int = 80,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on a sample capped by `sample_rows` and `sample_bytes`.

    If there is no training text, every text that contains words gets the prior as its score.
    """
    label_model = fit_label_model(docs)
    weights = np.zeros((NUM_FEATURES, 1))
    texts = sample_training_texts(docs, sample_rows, sample_bytes)[
        "text"
    ].combine_chunks()
    if len(texts):
        batches = [_ShapedWords(texts[rows]) for rows in iter_slices(texts)]
        targets = label_model.posterior(
            np.concatenate([batch.votes() for batch in batches])
        )[:, None]
        features = Bags.stacked(batch.bags() for batch in batches)

        def compute_gradients() -> list[np.ndarray]:
            errors = (
                sigmoid(label_model.prior_logit + features.times(weights)) - targets
            )
            return [
                features.transposed_times(errors, NUM_FEATURES) / len(targets)
                + 1e-5 * weights
            ]

        run_adam([weights], compute_gradients, [0.5], steps)
    return QualityModel(label_model, weights[:, 0])


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add the columns `score` (the probability that the full text is good) and `kept` (`score` >= `threshold`).

    If `model` is omitted, one is trained on `docs`. Null, empty and blank texts score 0. Short texts are not
    penalised. Scores depend only on the text, so duplicate rows get the same score and null ids have no effect.
    Existing `score` and `kept` columns are overwritten. Empty input returns no rows.
    """
    model = model or train_quality_model(docs)
    return docs.withColumn("score", text_scores(docs, model.scores)).withColumn(
        "kept", F.col("score") >= threshold
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `classify_quality` marks as `kept`, with all columns unchanged."""
    model = model or train_quality_model(docs)
    return docs.filter(text_scores(docs, model.scores) >= threshold)
