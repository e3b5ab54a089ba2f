"""Exact substring deduplication using a distributed merge sort of suffixes.

Each block sorts its suffixes and sends them as front-coded runs to shards partitioned by prefix.
Each shard merges its runs with a loser tree, which also yields the longest common prefix (LCP) of adjacent
suffixes. Duplicate substrings are then adjacent, and the occurrence in the earliest document is kept.

Sorting every suffix would shuffle dozens of times the corpus size. Two filters reduce this without losing matches:

1. Only suffixes at *anchors* are sorted. Every substring of the match length contains an anchor determined by
   its content (a minimiser), so equal substrings have an anchor at the same offset. Each anchored suffix also
   includes its preceding bytes, so a match can be extended in both directions.
2. An initial shuffle of short fingerprints drops anchors that occur in only one document (Bingmann, Sanders
   and Schimek, "Communication-Efficient String Sorting", 2020). Hash collisions only affect performance.

All suffixes of an anchor go to the same shard. To avoid skew when the fingerprints show that an anchor is too
frequent, the suffixes at every position around it are sorted instead, partitioned by a hash of all their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillmere.llm.kit.arrays import (
    GOLDEN_GAMMA,
    Groups,
    assign_buckets,
    ranges_to_mask,
    find_run_boundaries,
    hash_rows,
    mix64,
    radix_argsort,
    find_true_runs,
    view_unaligned_uint64,
)
from tillmere.llm.kit.blocks import Block, Blocks
from tillmere.llm.kit.packets import Records
from tillmere.llm.kit.spans import SPANS_TYPE, build_span_lists, remove_spans
from tillmere.llm.kit.texts import Texts
from tillmere.llm.loser_tree import front_encode, merge_runs, compute_lcp_lengths

MIN_LENGTH = 18
SUFFIXES_PER_RUN = 1 << 18
SCAN_BYTES = 1 << 16
# Sentinel for positions outside a document. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

UNIQUE, SHARED, CROWDED = range(3)


def _argsort_strings(strings: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix by `group_ids`, then lexicographically."""
    rows = np.hstack([group_ids.astype(">u4").view(np.uint8).reshape(-1, 4), strings])
    return np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")


@dataclass(frozen=True)
class _SortedRun:
    """Sorted suffixes from one block. `bounds` delimits groups with the same key, and each group is sent once."""

    positions: np.ndarray
    ranks: np.ndarray
    shards: np.ndarray
    keys: np.ndarray
    before: np.ndarray
    after: np.ndarray
    bounds: np.ndarray

    @property
    def least_ranks(self) -> np.ndarray:
        return np.minimum.reduceat(self.ranks, self.bounds[:-1])


@dataclass(frozen=True)
class _SuffixSortJob:
    """Stages of the suffix sort. A suffix's key is its first `length` bytes plus the previous `reach` bytes reversed."""

    length: int
    shards: int
    crowd: int

    @property
    def anchor_length(self) -> int:
        return self.length // 2 - 1

    @property
    def reach(self) -> int:
        return self.length - self.anchor_length

    def _anchors(
        self, texts: Texts, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and rows of minimisers: the lowest 8-byte hashes in each window of `reach` + 1."""
        position_chunks = [np.empty(0, np.int64)]
        for start in range(0, len(texts.data), SCAN_BYTES):
            context_start = max(start - self.reach, 0)
            end = min(start + SCAN_BYTES, len(texts.data))
            hashes = np.zeros(end - start + 2 * self.reach, np.uint32)
            chunk_words = words[context_start : end + self.reach]
            hashes[context_start - start + self.reach :][: len(chunk_words)] = (
                chunk_words * GOLDEN_GAMMA >> 32
            )
            min_hashes = self._sliding(np.maximum, self._sliding(np.minimum, hashes))
            position_chunks.append(
                np.flatnonzero(min_hashes == hashes[self.reach : -self.reach]) + start
            )
        positions = np.concatenate(position_chunks)
        rows = np.searchsorted(texts.offsets, positions, "right") - 1
        ends = texts.offsets[rows + 1]
        is_valid = (positions + self.anchor_length <= ends) & (
            ends - texts.offsets[rows] >= self.length
        )
        return positions[is_valid], rows[is_valid]

    def _sliding(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            values = reducer(values[:-step], values[step:])
            width = width + step
        return values

    @staticmethod
    def _hashes(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = mix64(hashes + words[positions + offset])
        return hashes

    def _fingerprinted(self, texts: Texts, words: np.ndarray):
        positions, rows = self._anchors(texts, words)
        hashes = self._hashes(words, positions, self.anchor_length)
        shards = assign_buckets(hashes, self.shards)
        fingerprints = hashes.astype(np.uint32) >> 2
        return positions, rows, shards, fingerprints, Groups(shards, fingerprints)

    def fingerprints(self, block: Block) -> Records:
        texts = Texts.of(block.texts)
        _, rows, shards, fingerprints, groups = self._fingerprinted(
            texts, view_unaligned_uint64(np.pad(texts.data, (0, 8)))
        )
        is_multi_doc = groups.reduce(np.maximum, rows) > rows[groups.firsts]
        return {
            "to": shards[groups.firsts],
            "print": fingerprints[groups.firsts],
            "docs": 1 + is_multi_doc,
            "uses": groups.sizes,
        }

    def judge_anchors(self, _: int, anchors: Records) -> Records:
        groups = Groups(anchors["print"])
        doc_counts = groups.reduce(np.add, anchors["docs"])
        occurrences = groups.reduce(np.add, anchors["uses"])
        return {
            "state": groups.to_rows(
                np.select(
                    [doc_counts == 1, occurrences > self.crowd],
                    [UNIQUE, CROWDED],
                    SHARED,
                )
            )
        }

    def _suffixes(
        self, texts: Texts, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, anchor flag and shard of each suffix to sort, with potential duplicates adjacent."""
        words = view_unaligned_uint64(np.pad(texts.data, (0, 8)))
        positions, rows, shards, fingerprints, groups = self._fingerprinted(
            texts, words
        )
        states = groups.to_rows(states)
        is_shared = states == SHARED
        is_skewed = states == CROWDED
        skew_positions = np.empty(0, np.int64)
        if is_skewed.any():
            first = np.maximum(
                positions[is_skewed] - self.reach, texts.offsets[rows[is_skewed]]
            )
            last = np.minimum(
                positions[is_skewed], texts.offsets[rows[is_skewed] + 1] - self.length
            )
            skew_positions = np.flatnonzero(
                ranges_to_mask(first, last + 1, len(texts.data))
            )
        hashes = hash_rows(self._hashes(words, skew_positions, self.length))
        shards = np.append(shards[is_shared], assign_buckets(hashes, self.shards))
        order = radix_argsort(
            shards, np.append(fingerprints[is_shared], hashes.astype(np.uint32))
        )
        return (
            np.append(positions[is_shared], skew_positions)[order],
            order < np.count_nonzero(is_shared),
            shards[order],
        )

    def _runs(self, block: Block, states: np.ndarray) -> Iterator[_SortedRun]:
        texts, ranks = Texts.of(block.texts), block.ranks
        windows = sliding_window_view(
            np.pad(texts.data, (self.reach, self.length)), self.reach + self.length
        )
        suffixes = self._suffixes(texts, states)
        for start in range(0, len(suffixes[0]), SUFFIXES_PER_RUN):
            positions, is_anchor, shards = (
                column[start : start + SUFFIXES_PER_RUN] for column in suffixes
            )
            rows = np.searchsorted(texts.offsets, positions, "right") - 1
            before = np.minimum(positions - texts.offsets[rows], self.reach) * is_anchor
            after = np.minimum(texts.offsets[rows + 1] - positions, self.length)
            contexts = windows[positions]
            keys = np.hstack(
                [contexts[:, self.reach :], contexts[:, self.reach - 1 :: -1]]
            )
            for side, lengths in (
                (keys[:, : self.length], after),
                (keys[:, self.length :], before),
            ):
                to_pad = np.flatnonzero(lengths < side.shape[1])
                side[to_pad] = np.where(
                    np.arange(side.shape[1]) < lengths[to_pad, None],
                    side[to_pad],
                    PADDING_BYTE,
                )
            order = _argsort_strings(keys, shards)
            keys, shards = keys[order], shards[order]
            bounds = find_run_boundaries(
                shards, np.cumsum(compute_lcp_lengths(keys) < keys.shape[1])
            )
            yield _SortedRun(
                positions[order],
                ranks[rows[order]],
                shards,
                keys,
                before[order],
                after[order],
                bounds,
            )

    def coded_runs(self, block: Block, anchors: Records) -> Records:
        parts = [
            dict.fromkeys(
                ("to", "run", "rank", "shared", "tail"), np.empty(0, np.int64)
            )
        ]
        for run_id, run in enumerate(self._runs(block, anchors["state"])):
            shards = run.shards[run.bounds[:-1]]
            lcp, tails = front_encode(
                run.keys[run.bounds[:-1]], find_run_boundaries(shards)[:-1]
            )
            run_ids = np.full_like(shards, run_id)
            parts.append(
                {
                    "to": shards,
                    "run": run_ids,
                    "rank": run.least_ranks,
                    "shared": lcp,
                    "tail": tails,
                }
            )
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    def merge(self, _: int, runs: Records) -> Records:
        """Merge runs and return how many bytes `before` and `after` each suffix's start match an earlier document."""
        bounds = find_run_boundaries(runs["origin"], runs["run"]).tolist()
        order, lcp, keys = merge_runs(
            runs["shared"].tolist(), runs["tail"].tolist(), bounds
        )
        order = np.array(order, np.int64)
        lcp = np.array(lcp, np.int64)
        ranks = runs["rank"][order]
        width = self.length + self.reach

        group_starts = np.flatnonzero(lcp < width)
        distinct_keys = np.frombuffer(
            b"".join([keys[i] for i in group_starts.tolist()]), np.uint8
        ).reshape(-1, width)
        min_ranks = np.minimum.reduceat(ranks, group_starts)
        in_doc = distinct_keys != PADDING_BYTE
        extents = np.stack(
            [in_doc[:, self.length :].sum(axis=1), in_doc[:, : self.length].sum(axis=1)]
        )
        match_lengths = self._partial_matches(
            distinct_keys[:, self.length :], lcp[group_starts], min_ranks, extents
        )

        key_ids = np.cumsum(lcp < width) - 1
        results = np.empty((2, len(order)), np.int64)
        results[:, order] = np.where(
            ranks > min_ranks[key_ids], extents[:, key_ids], match_lengths[:, key_ids]
        )
        return {"before": results[0], "after": results[1]}

    def _partial_matches(
        self,
        left_keys: np.ndarray,
        lcp: np.ndarray,
        ranks: np.ndarray,
        extents: np.ndarray,
    ):
        """Match distinct keys that share an anchor, trying every alignment of a substring that covers the anchor."""
        match_lengths = np.zeros_like(extents)
        same_anchor = lcp >= self.anchor_length
        members = np.flatnonzero(same_anchor | np.roll(same_anchor, -1))
        left_keys, lcp, ranks, (before, after) = (
            left_keys[members],
            lcp[members],
            ranks[members],
            extents[:, members],
        )
        left_order = _argsort_strings(left_keys, np.cumsum(~same_anchor[members]))
        left_lcp = compute_lcp_lengths(left_keys[left_order])
        left_group_ids = np.empty(len(members), np.int64)
        for left_length in range(self.reach + 1):
            right_length = self.length - left_length
            left_group_ids[left_order] = np.cumsum(left_lcp < left_length)
            min_ranks = Groups(np.cumsum(lcp < right_length), left_group_ids).over(
                np.minimum, ranks
            )
            hits = members[
                (ranks > min_ranks) & (before >= left_length) & (after >= right_length)
            ]
            match_lengths[:, hits] = np.maximum(
                match_lengths[:, hits], [[left_length], [right_length]]
            )
        return match_lengths

    def cut(self, block: Block, anchors: Records, matches: Records) -> dict:
        texts, match_offset = Texts.of(block.texts), 0
        removal_mask = np.zeros(len(texts.data), bool)
        for run in self._runs(block, anchors["state"]):
            sizes = np.diff(run.bounds)
            run_slice = slice(match_offset, match_offset + len(sizes))
            match_offset = match_offset + len(sizes)
            is_duplicate = run.ranks > np.repeat(run.least_ranks, sizes)
            before = np.where(
                is_duplicate, run.before, np.repeat(matches["before"][run_slice], sizes)
            )
            after = np.where(
                is_duplicate, run.after, np.repeat(matches["after"][run_slice], sizes)
            )
            removal_mask |= ranges_to_mask(
                run.positions - before, run.positions + after, len(removal_mask)
            )
        spans = find_true_runs(removal_mask, texts.offsets)
        return {
            "n_bytes": np.diff(texts.offsets),
            "removed": build_span_lists(texts.offsets, *spans),
            "kept": remove_spans(texts, *spans),
        }


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, crowd: int = 50_000
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    The text column is replaced by `n_bytes`, the `removed` spans (zero-based byte offsets, `start` inclusive
    and `end` exclusive) and the `kept` bytes. `kept` is binary because a span may split a multi-byte character.
    Substrings are matched against the original input and never cross document boundaries. An anchor with more
    than `crowd` occurrences is spread across shards to avoid skew, which does not affect the result.

    Null text is treated as empty and null ids sort last. Rows with the same id are not deduplicated against each
    other. Other columns pass through unless they clash with an output column. Empty input returns no rows.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH} bytes")
    blocks = Blocks.of(docs)
    job = _SuffixSortJob(length, blocks.shards, crowd)
    anchors = blocks.ask(job.fingerprints, job.judge_anchors)
    matches = blocks.ask(job.coded_runs, job.merge, anchors)
    return blocks.to_docs(
        job.cut, f"n_bytes long, removed {SPANS_TYPE}, kept binary", anchors, matches
    )
