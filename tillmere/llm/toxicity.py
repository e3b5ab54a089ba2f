"""Toxicity classifier based on bags of character n-grams.

Each n-gram of a word has an embedding. A text is represented by its mean embedding and classified by a linear
softmax layer; both are trained jointly (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
A misspelt insult still shares most of its n-grams with the spellings seen in training.

A few words can make a long text toxic, so naive training tends to overfit to the remaining words. Each embedding's
learning rate is therefore scaled by its n-gram's association with the label, and uninformative n-grams stay at zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.llm.kit.arrays import (
    find_run_boundaries,
    lengths_to_offsets,
    offsets_to_range_ids,
    sum_ranges,
)
from tillmere.llm.kit.learning import (
    Bags,
    sample_training_texts,
    run_adam,
    softmax,
    text_scores,
)
from tillmere.llm.kit.texts import Texts, iter_slices

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 22
MAX_EMBEDDINGS = 50_000
# Likelihood-ratio threshold for training an n-gram, and the document frequency at which its association is halved.
MIN_EVIDENCE = 6.0
SHRINKAGE_PSEUDOCOUNT = 20
# Means are computed per 100 n-grams to keep embeddings of rare n-grams near the scale of the softmax layer.
MEAN_SCALE = 100

_SEPARATORS = b'\t\n\v\f\r.,;:!?"()'
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _Subwords:
    """Character n-grams of lower-cased words, including each word's leading and trailing space."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
        )
        self.offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        joined = (
            Texts.of(padded).data.tobytes().translate(_TO_SPACES).decode()
            + " " * LONGEST
        )
        self.characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash bucket at every position and a mask of n-grams within one word."""
        size = self.offsets[-1]
        in_word = self.characters != ord(" ")
        hashes = self.characters[:size] * _HASH_MULTIPLIER
        is_valid = np.ones(size, bool)
        for offset in range(1, LONGEST):
            hashes = (
                (hashes ^ hashes >> 15) + self.characters[offset : offset + size]
            ) * _HASH_MULTIPLIER
            if offset + 1 >= SHORTEST:
                yield hashes >> 32 - BUCKET_BITS, is_valid
            is_valid = is_valid & in_word[offset : offset + size]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs as two arrays."""
        rows = offsets_to_range_ids(self.offsets) << BUCKET_BITS
        pairs = np.sort(
            np.concatenate(
                [(rows | buckets)[is_valid] for buckets, is_valid in self.by_length()]
            )
        )
        pairs = pairs[find_run_boundaries(pairs)[:-1]]
        return pairs >> BUCKET_BITS, pairs & (1 << BUCKET_BITS) - 1

    def bags(self, slots: np.ndarray) -> Bags:
        """Return normalised feature counts per text. `slots` maps buckets to 1-based embedding indices, 0 if none."""
        rows, features, ngram_counts = [], [], 0
        for buckets, is_valid in self.by_length():
            ngram_slots = slots[buckets] * is_valid
            positions = np.flatnonzero(ngram_slots)
            rows.append(offsets_to_range_ids(np.searchsorted(positions, self.offsets)))
            features.append(ngram_slots[positions].astype(np.int64) - 1)
            ngram_counts += sum_ranges(is_valid, self.offsets)
        return Bags.of(
            np.concatenate(rows), np.concatenate(features), ngram_counts / MEAN_SCALE
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Learned `embeddings` for selected n-gram `buckets` (others are zero) and a softmax layer over (clean, toxic)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _slots(self) -> np.ndarray:
        return _slots(self.buckets)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return softmax(
            _Subwords(texts).bags(self._slots).times(self.embeddings @ self.output)
            + self.bias
        )[:, 1]


def _slots(buckets: np.ndarray) -> np.ndarray:
    slots = np.zeros(1 << BUCKET_BITS, np.uint16)
    slots[buckets] = np.arange(len(buckets)) + 1
    return slots


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by likelihood-ratio test and return them with their label association, scaled to a maximum of 1."""
    doc_counts, toxic_doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for batch in iter_slices(texts):
        rows, buckets = _Subwords(texts[batch]).distinct()
        np.add.at(doc_counts, buckets, np.float32(1))
        np.add.at(toxic_doc_counts, buckets, labels[batch].astype(np.float32)[rows])
    buckets = np.flatnonzero(doc_counts > 1)
    doc_freq = doc_counts[buckets].astype(float)
    toxic_freq = toxic_doc_counts[buckets].astype(float)

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1e-9) / np.maximum(trials, 1))
            for n in (successes, trials - successes)
        )

    n_docs, n_toxic = len(labels), labels.sum()
    g_stats = 2 * (
        log_likelihood(toxic_freq, doc_freq)
        + log_likelihood(n_toxic - toxic_freq, n_docs - doc_freq)
        - log_likelihood(n_toxic, n_docs)
    )
    selected = np.argsort(-g_stats, kind="stable")[
        : min(MAX_EMBEDDINGS, np.count_nonzero(g_stats > MIN_EVIDENCE))
    ]
    associations = (
        np.abs(toxic_freq - doc_freq * n_toxic / n_docs)
        / (doc_freq + SHRINKAGE_PSEUDOCOUNT)
    )[selected]
    return buckets[selected], (associations / associations.max(initial=1e-9)) ** 2


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    sample_bytes: int = 32 << 20,
    embedding_dim: int = 8,
    steps: int = 100,
) -> ToxicityModel:
    """Train on a sample capped at `sample_rows` texts and `sample_bytes` bytes. `labels` has `doc_id` and a 0/1 `label`.

    Null labels, null ids and empty texts are ignored. A text with several labels is used once, with its mean
    label. If there is no training data, the model scores every text 0.5.
    """
    sample = sample_training_texts(docs, sample_rows, sample_bytes, labels)
    texts = sample["text"].combine_chunks()
    sample_labels = sample["label"].to_numpy()
    output = np.random.default_rng(0).normal(0, 0.3, (embedding_dim, 2))
    bias = np.zeros(2)
    if not len(texts):
        return ToxicityModel(
            np.empty(0, np.int64), np.empty((0, embedding_dim)), output, bias
        )

    buckets, lr_scales = _select_informative_buckets(texts, sample_labels)
    slots = _slots(buckets)
    embeddings = np.zeros((len(buckets), embedding_dim))
    bags = Bags.stacked(
        _Subwords(texts[batch]).bags(slots) for batch in iter_slices(texts)
    )
    targets = np.stack([1 - sample_labels, sample_labels], axis=1)
    # Weight both classes equally to correct for class imbalance.
    weights = (targets @ (1 / np.maximum(targets.sum(axis=0), 1)))[:, None]

    def compute_gradients() -> list[np.ndarray]:
        errors = (softmax(bags.times(embeddings @ output) + bias) - targets) * weights
        bucket_errors = bags.transposed_times(errors, len(buckets))
        return [
            bucket_errors @ output.T,
            embeddings.T @ bucket_errors,
            errors.sum(axis=0),
        ]

    run_adam(
        [embeddings, output, bias],
        compute_gradients,
        [0.1 * lr_scales[:, None], 0.1, 0.1],
        steps,
    )
    return ToxicityModel(buckets, embeddings, output, bias)


def classify_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (document-level toxicity probability) and `predicted` (1 if `score` >= `threshold`, else 0).

    Null and empty texts have a zero embedding and score the same as any text with no informative n-grams.
    Scores depend only on the text, so duplicate rows get the same score and null ids have no effect. Existing
    `score` and `predicted` columns are overwritten. Empty input returns no rows.
    """
    scored_df = docs.withColumn("score", text_scores(docs, model.scores))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
