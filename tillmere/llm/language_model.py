"""An n-gram language model trained on a full corpus and stored as sharded Elias-Fano tries.

Each text is tokenised into ASCII-lowercased words followed by an end token. N-grams are not pruned, and are
smoothed by interpolated absolute discounting (Ney, Essen and Kneser, 1994) down to an add-0.1 unigram model:

    P(w | h) = (c(hw) - D) / c(h)  +  D * followers(h) / c(h) * P(w | h without its first word)

Here followers(h) is the number of distinct words seen after context h. The tries store the first term and
the backoff weight as quantised logarithms, rounded down so that no distribution sums to more than 1. Words
are identified by 62-bit hashes.

The model grows with the corpus and is never broadcast: the documents' distinct n-grams are shuffled to the
shards instead. N-grams are partitioned by context, so each shard can normalise locally. Hot contexts, which
are too frequent for one shard, are salted by the next word, and their totals are kept in a separate index.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.kit.arrays import (
    GOLDEN_GAMMA,
    Groups,
    assign_buckets,
    find_run_boundaries,
    hash_rows,
    lengths_to_offsets,
    sum_ranges,
)
from tillmere.llm.kit.blocks import Block, Blocks
from tillmere.llm.kit.files import SharedFolder, create_folder, open_folder
from tillmere.llm.kit.frames import eager_shuffle_cleanup
from tillmere.llm.kit.packets import Records
from tillmere.llm.kit.texts import hash_words
from tillmere.llm.ngram_trie import Trie, encode_trie
from tillmere.sources.scratch import scratch_scope

UNKNOWN_ID, START_ID, FIRST_WORD_ID = range(3)
END_TOKEN_HASH = 0
SMOOTHING_PSEUDOCOUNT = 0.1
STEPS_PER_DECADE = 128
CODE_BITS = 16

# Salt a context once it exceeds 1 / PARTS_PER_SHARD of a shard. MAX_HOT_CONTEXTS caps the index size.
PARTS_PER_SHARD = 8
MAX_HOT_CONTEXTS = 1 << 20
SAMPLES_PER_PART = 16

SUMMARY_FILE = "model.json"


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to log-scale codes starting at 1. Code 0 is reserved for missing values."""
    return np.ceil(np.log10(probabilities) * -STEPS_PER_DECADE).astype(np.int64) + 1


def _dequantise(codes: np.ndarray, default: float) -> np.ndarray:
    return np.append(
        default, 10 ** (np.arange(codes.max(initial=0)) / -STEPS_PER_DECADE)
    )[codes]


def _tokenise_block(block: Block) -> Block:
    """Dictionary-encode the texts, replacing them with distinct word hashes (`words`) and indices (`tokens`)."""
    hashes, counts = hash_words(block.texts)
    encoded = pc.dictionary_encode(
        np.insert(hashes >> 2, np.cumsum(counts), END_TOKEN_HASH)
    )
    arrays = {
        "words": encoded.dictionary.to_numpy(),
        "tokens": encoded.indices.to_numpy(),
        "lengths": counts + 1,
    }
    return Block(block.rows.drop_columns("text"), arrays)


def _extract_ngrams(block: Block, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, in text order, as indices into the block's `ids`."""
    words = [block.arrays["tokens"]]
    doc_starts = lengths_to_offsets(block.arrays["lengths"])[:-1]
    for _ in range(order - 1):
        words.insert(0, np.roll(words[0], 1))
        words[0][doc_starts] = START_ID
    return words


def _combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns, one per word position, into a single hash per context."""
    return reduce(lambda acc, column: acc * GOLDEN_GAMMA + column, hashes)


def _hash_contexts(block: Block, words: list[np.ndarray]) -> np.ndarray:
    hashes = hash_rows(block.arrays["ids"])
    return _combine_hashes(hashes[column] for column in words[:-1])


@dataclass(frozen=True)
class _Vocabulary:
    """Single-level tries that map a word hash to its exact count and id. Frequent words get small ids."""

    folder: SharedFolder
    shards: int

    def _placed(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        sort_order = np.argsort(block.arrays["words"])
        return sort_order, assign_buckets(
            block.arrays["words"][sort_order].view(np.uint64) << 2, self.shards
        )

    def counts(self, block: Block) -> Records:
        sort_order, shard_ids = self._placed(block)
        return {
            "to": shard_ids,
            "word": block.arrays["words"][sort_order],
            "count": np.bincount(block.arrays["tokens"])[sort_order],
        }

    def write_shard(self, shard_id: int, words: Records) -> pa.Table:
        groups = Groups(words["word"])
        counts = groups.reduce(np.add, words["count"])
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            FIRST_WORD_ID + shard_id + self.shards * np.arange(len(counts))
        )
        labels = self._labels(shard_id, words["word"][groups.firsts])
        self.folder.write_arrays(
            f"1-grams-{shard_id}", encode_trie([labels], id=ids, count=counts)
        )
        return pa.table({"tokens": [int(counts.sum())], "words": [len(counts)]})

    def _labels(self, shard_id: int, hashes: np.ndarray) -> np.ndarray:
        return hashes - ((shard_id << 32) // self.shards << 30)

    def question(self, block: Block) -> Records:
        sort_order, shard_ids = self._placed(block)
        return {"to": shard_ids, "word": block.arrays["words"][sort_order]}

    def answer(self, shard_id: int, words: Records) -> Records:
        trie = Trie(self.folder.map_arrays(f"1-grams-{shard_id}"))
        (nodes,) = trie.find([self._labels(shard_id, words["word"])])
        return {"ids": trie.values("id", nodes), "counts": trie.values("count", nodes)}

    def with_ids(self, block: Block, answers: Records) -> Block:
        """Replace a block's word hashes with their vocabulary `ids`, sorted ascending, and their `counts`."""
        (ids,) = Groups(np.append([UNKNOWN_ID, START_ID], answers["ids"])).keys
        index_map = np.empty(len(answers["ids"]), np.int64)
        counts = np.zeros(len(ids), np.int64)
        index_map[self._placed(block)[0]] = id_indices = np.searchsorted(
            ids, answers["ids"]
        )
        counts[id_indices] = answers["counts"]
        tokens = index_map[block.arrays["tokens"]]
        lengths = block.arrays["lengths"]
        return Block(
            block.rows,
            {"ids": ids, "counts": counts, "tokens": tokens, "lengths": lengths},
        )


def _add_token_ids(blocks: Blocks, vocabulary: _Vocabulary) -> Blocks:
    return blocks.updated(
        vocabulary.with_ids, blocks.ask(vocabulary.question, vocabulary.answer)
    )


@dataclass(frozen=True)
class _HotContextIndex:
    """Hot context `hashes`, with their counts of salt buckets (`parts`), occurrences and distinct followers."""

    hashes: np.ndarray
    parts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray

    def find(self, context_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in the input and their positions in this index."""
        suffix_filter = np.zeros(1 << 16, bool)
        suffix_filter[self.hashes.astype(np.uint16)] = True
        candidates = np.flatnonzero(suffix_filter[context_hashes.astype(np.uint16)])
        positions = (
            pc.index_in(context_hashes[candidates], value_set=pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return candidates[positions >= 0], positions[positions >= 0]


def _sum_by_context(amounts: DataFrame, hot_index: _HotContextIndex) -> np.ndarray:
    """Sum `amount` by `place`, the context's position in the hot context index."""
    aggregated = amounts.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros(len(hot_index.hashes), np.int64)
    totals[aggregated["place"].to_numpy()] = aggregated["amount"].to_numpy()
    return totals


def _find_hot_contexts(blocks: Blocks, order: int, tokens: int) -> _HotContextIndex:
    """Detect hot contexts from a sample, then count them exactly. Sampling only affects partitioning."""
    if blocks.shards == 1:
        return _HotContextIndex(np.empty(0, np.uint64), *np.empty((3, 0), np.int64))
    sample_rate = (
        SAMPLES_PER_PART
        * min(PARTS_PER_SHARD * blocks.shards, MAX_HOT_CONTEXTS)
        / tokens
    )

    def sample_contexts(block_id: int, block: Block) -> pa.Table:
        is_sampled = (
            np.random.default_rng(block_id).random(len(block.arrays["tokens"]))
            < sample_rate
        )
        return pa.table(
            {
                "hash": _hash_contexts(
                    block,
                    [words[is_sampled] for words in _extract_ngrams(block, order)],
                ).view(np.int64)
            }
        )

    def count_hot_contexts(_: int, block: Block) -> pa.Table:
        positions, counts = np.unique(
            hot_index.find(_hash_contexts(block, _extract_ngrams(block, order)))[1],
            return_counts=True,
        )
        return pa.table({"place": positions, "amount": counts})

    frequent = (
        blocks.each(sample_contexts, "hash long")
        .groupBy("hash")
        .count()
        .filter(F.col("count") > SAMPLES_PER_PART)
    )
    frequent = frequent.toArrow().sort_by("hash")
    num_salts = np.minimum(
        -(-frequent["count"].to_numpy() // SAMPLES_PER_PART), blocks.shards
    )
    hot_index = _HotContextIndex(
        frequent["hash"].to_numpy().view(np.uint64),
        num_salts,
        *np.zeros((2, len(num_salts)), np.int64),
    )
    return replace(
        hot_index,
        totals=_sum_by_context(
            blocks.each(count_hot_contexts, "place int, amount long"), hot_index
        ),
    )


@dataclass(frozen=True)
class _NgramTable:
    """A sharded table of the n-grams of a single order."""

    folder: SharedFolder
    shards: int
    order: int
    discount: float
    directory: _HotContextIndex

    def _grouped(self, block: Block) -> Groups:
        """Group a block's tokens by target shard and n-gram."""
        words = _extract_ngrams(block, self.order)
        context_hashes = _hash_contexts(block, words)
        shard_ids = assign_buckets(context_hashes, self.shards)
        hot_rows, positions = self.directory.find(context_hashes)
        salts = assign_buckets(
            hash_rows(block.arrays["ids"])[words[-1][hot_rows]],
            self.directory.parts[positions],
        )
        shard_ids[hot_rows] = (shard_ids[hot_rows] + salts) % self.shards
        return Groups(shard_ids, *words)

    def _received(self, ngrams: Records) -> Groups:
        return Groups(
            *(
                ngrams.pop(f"word{level}", np.empty(0, int))
                for level in range(self.order)
            )
        )

    def counts(self, block: Block) -> Records:
        groups = self._grouped(block)
        shard_ids, *words = groups.keys
        word_columns = {
            f"word{level}": block.arrays["ids"][column]
            for level, column in enumerate(words)
        }
        return {"to": shard_ids, **word_columns, "count": groups.sizes}

    def write_shard(self, shard_id: int, ngrams: Records) -> pa.Table:
        """Write a shard's trie and return the shard's distinct follower count for each hot context."""
        groups = self._received(ngrams)
        words = groups.keys
        counts = groups.reduce(np.add, ngrams["count"])
        del groups
        ngrams.clear()
        context_bounds = find_run_boundaries(*words[:-1])
        totals = sum_ranges(counts, context_bounds)
        followers = np.diff(context_bounds)
        hot_rows, positions = self.directory.find(
            _combine_hashes(
                hash_rows(column[context_bounds[:-1]]) for column in words[:-1]
            )
        )
        totals[hot_rows] = self.directory.totals[positions]
        trie = encode_trie(
            words,
            probability=_quantise(
                (counts - self.discount) / np.repeat(totals, followers)
            ),
            backoff=_quantise(self.discount * followers / totals),
        )
        self.folder.write_arrays(f"{self.order}-grams-{shard_id}", trie)
        return pa.table({"place": positions, "amount": followers[hot_rows]})

    def question(self, block: Block) -> Records:
        return {
            name: column
            for name, column in self.counts(block).items()
            if name != "count"
        }

    def answer(self, shard_id: int, ngrams: Records) -> Records:
        trie = Trie(self.folder.map_arrays(f"{self.order}-grams-{shard_id}"))
        groups = self._received(ngrams)
        *_, context_nodes, leaf_nodes = trie.find(words := groups.keys)
        context_bounds = find_run_boundaries(*words[:-1])
        backoff = trie.values("backoff", context_nodes[context_bounds[:-1]])
        hot_rows, positions = self.directory.find(
            _combine_hashes(
                hash_rows(column[context_bounds[:-1]]) for column in words[:-1]
            )
        )
        backoff[hot_rows] = _quantise(
            self.discount * self.directory.followers / self.directory.totals
        )[positions]
        codes = np.repeat(backoff, np.diff(context_bounds)) << CODE_BITS | trie.values(
            "probability", leaf_nodes
        )
        return {"codes": groups.to_rows(codes.astype(np.int32))}

    def interpolate(
        self, block: Block, answers: Records, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability, interpolated with the next lower order."""
        codes = self._grouped(block).to_rows(answers["codes"].astype(np.int32))
        return (
            _dequantise(codes & (1 << CODE_BITS) - 1, 0.0)
            + _dequantise(codes >> CODE_BITS, 1.0) * lower_order_probs
        )


def _score_block(
    tokens: int, words: int, tables: list[_NgramTable], block: Block, *answers: Records
) -> dict:
    lengths = block.arrays["lengths"]
    counts = block.arrays["counts"][block.arrays["tokens"]]
    unigram_probs = probs = (counts + SMOOTHING_PSEUDOCOUNT) / (
        tokens + SMOOTHING_PSEUDOCOUNT * (words + 1)
    )
    for table, table_answers in zip(tables, answers):
        probs = table.interpolate(block, table_answers, probs)
    offsets = lengths_to_offsets(lengths)
    return {
        "n_tokens": lengths,
        "n_known": sum_ranges(counts > 0, offsets),
        "train_tokens": np.full(len(lengths), tokens),
        "base_score": sum_ranges(np.log10(unigram_probs), offsets),
        "score": sum_ranges(np.log10(probs), offsets),
    }


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. `tokens` is the training token count and `words` is the vocabulary size."""

    folder: SharedFolder
    shards: int
    order: int
    discount: float
    tokens: int
    words: int

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, order: int = 3, discount: float = 0.9
    ) -> "NgramModel":
        """Count all n-grams in `docs` and write the model to `path`, which all executors must be able to access.

        Null text is treated as empty and yields a single end token. Duplicate rows are each counted, and
        document ids are ignored. Empty input produces a model with an empty vocabulary.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "order must be at least 2, and the discount between 0 and 1"
            )
        folder = create_folder(docs.sparkSession, path)
        with scratch_scope(), eager_shuffle_cleanup(docs.sparkSession):
            blocks = Blocks.of(docs.select("doc_id", "text"), _tokenise_block)
            vocabulary = _Vocabulary(folder, blocks.shards)
            shard_sizes = blocks.gather(
                vocabulary.counts, vocabulary.write_shard, "tokens long, words long"
            )
            n_tokens, vocab_size = shard_sizes.agg(
                F.sum("tokens"), F.sum("words")
            ).first()
            blocks = _add_token_ids(blocks, vocabulary)
            for n in range(2, order + 1):
                hot_index = _find_hot_contexts(blocks, n, n_tokens)
                table = _NgramTable(folder, blocks.shards, n, discount, hot_index)
                followers = _sum_by_context(
                    blocks.gather(
                        table.counts, table.write_shard, "place int, amount long"
                    ),
                    hot_index,
                )
                folder.write_arrays(
                    f"{n}-grams-directory",
                    vars(replace(hot_index, followers=followers)),
                )
        summary = {
            "shards": blocks.shards,
            "order": order,
            "discount": discount,
            "tokens": n_tokens,
            "words": vocab_size,
        }
        folder.write(SUMMARY_FILE, [json.dumps(summary).encode()])
        return cls(folder, **summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        folder = open_folder(spark, path)
        with folder.open(SUMMARY_FILE) as summary_file:
            return cls(folder, **json.load(summary_file))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, replacing `text` with `score`, its log10 probability under the model.

        Also adds `base_score` (the unigram-only log10 probability), `n_tokens`, `n_known` (the in-vocabulary
        token count) and `train_tokens`. Null text is treated as empty, duplicate rows get the same score, and
        ids are ignored. Other columns pass through unless they share an output name. Empty input returns no rows.
        """
        with scratch_scope(keep_last=True):
            blocks = Blocks.of(docs, _tokenise_block).sharded(self.shards)
            blocks = _add_token_ids(blocks, _Vocabulary(self.folder, self.shards))
        tables = [self._table(order) for order in range(2, self.order + 1)]
        return blocks.to_docs(
            partial(_score_block, self.tokens, self.words, tables),
            "n_tokens long, n_known long, train_tokens long, base_score double, score double",
            *(blocks.ask(table.question, table.answer) for table in tables),
        )

    def _table(self, order: int) -> _NgramTable:
        hot_index = _HotContextIndex(
            **self.folder.map_arrays(f"{order}-grams-directory")
        )
        return _NgramTable(self.folder, self.shards, order, self.discount, hot_index)
