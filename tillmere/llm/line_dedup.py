"""Hash-based deduplication of lines and passages.

A dedup unit is a line or a sliding window of `passage_words` words. Windows are needed because copied
passages are often pasted mid-line. Units are normalised to lowercase words, hashed and shuffled so that
duplicates land in the same shard. The first occurrence in the document with the smallest id is kept.

Units are partitioned by a second hash, so a false positive requires both hashes to collide. This keeps the
collision probability at about one in ten million per shard, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.llm.kit.arrays import (
    Groups,
    assign_buckets,
    ranges_to_mask,
    find_run_boundaries,
    hash_ranges,
    hash_windows,
    offsets_to_range_ids,
    sum_ranges,
    radix_argsort,
    expand_ranges,
    find_true_runs,
)
from tillmere.llm.kit.blocks import BLOCK_BYTES, Block, Blocks
from tillmere.llm.kit.packets import Records
from tillmere.llm.kit.spans import SPANS_TYPE, build_span_lists, remove_spans
from tillmere.llm.kit.texts import Texts, WordSpans, iter_slices, hash_words


def _mark_line_starts(texts: Texts, words: WordSpans) -> np.ndarray:
    """Return a mask of the words that start a line, with a True sentinel after the last word."""
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_line_start[words.offsets] = True
    return is_line_start


def _hash_units(
    column: pa.Array, shards: int, min_line_words: int, passage_words: int | None
) -> Iterator[tuple]:
    """Yield the digest, shard, row and column-wide word range of each line and window, one slice at a time."""
    word_offset = 0
    for row_slice in iter_slices(column):
        texts = Texts.of(column[row_slice])
        words = texts.words()
        hashes, counts = hash_words(pc.utf8_lower(column[row_slice]))

        line_bounds = np.flatnonzero(_mark_line_starts(texts, words))
        meets_min_length = np.diff(line_bounds) >= min_line_words
        starts = line_bounds[:-1][meets_min_length]
        ends = line_bounds[1:][meets_min_length]
        digests = hash_ranges(hashes.view(np.uint8), 8 * starts, 8 * (ends - starts))
        if passage_words:
            window_starts = expand_ranges(
                words.offsets[:-1], np.maximum(counts - passage_words + 1, 0)
            )
            digests = np.append(
                digests,
                hash_windows(hashes, window_starts, window_starts + passage_words),
            )
            starts = np.append(starts, window_starts)
            ends = np.append(ends, window_starts + passage_words)

        shard_ids = assign_buckets(hash_windows(hashes, starts, ends, seed=1), shards)
        locations = (
            shard_ids,
            row_slice.start + offsets_to_range_ids(words.offsets)[starts],
            word_offset + starts,
            word_offset + ends,
        )
        yield digests, *(indices.astype(np.int32) for indices in locations)
        word_offset += len(hashes)


class _DedupUnits:
    """A block's dedup units, sorted by shard and digest. Duplicates form a run, in order of occurrence."""

    def __init__(
        self, block: Block, shards: int, min_line_words: int, passage_words: int | None
    ):
        columns = list(
            map(
                np.concatenate,
                zip(*_hash_units(block.texts, shards, min_line_words, passage_words)),
            )
        )
        sort_order = radix_argsort(columns[1], columns[0])
        self.digests, self.shards, self.rows, self.starts, self.ends = (
            column[sort_order] for column in columns
        )
        self.runs = find_run_boundaries(self.shards, self.digests)
        self.row_ranks = block.ranks
        self.best_ranks = np.minimum.reduceat(self.row_ranks[self.rows], self.runs[:-1])

    def question(self) -> Records:
        return {
            "to": self.shards[self.runs[:-1]],
            "digest": self.digests[self.runs[:-1]],
            "rank": self.best_ranks,
        }

    def repeats(self, seen_earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of units already seen in another block, this block or the same document."""
        run_lengths = np.diff(self.runs)
        doc_run_bounds = find_run_boundaries(self.shards, self.digests, self.rows)
        is_duplicate = np.repeat(seen_earlier > 0, run_lengths) | (
            self.row_ranks[self.rows] > np.repeat(self.best_ranks, run_lengths)
        )
        is_duplicate |= (
            np.repeat(self.ends[doc_run_bounds[:-1]], np.diff(doc_run_bounds))
            <= self.starts
        )
        return self.starts[is_duplicate], self.ends[is_duplicate]


def _flag_duplicates(_: int, units: Records) -> Records:
    return {
        "seen_earlier": units["rank"]
        > Groups(units["digest"]).over(np.minimum, units["rank"])
    }


def _get_removed_byte_spans(
    texts: Texts, words: WordSpans, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte spans for runs of removed words, including whitespace on one side so lines are not merged."""
    run_starts, run_ends = find_true_runs(is_removed, words.offsets)
    rows = np.searchsorted(words.offsets, run_starts, "right") - 1
    at_text_start = run_starts == words.offsets[rows]
    at_text_end = run_ends == words.offsets[rows + 1]
    strip_trailing = _mark_line_starts(texts, words)[run_starts] & ~at_text_end
    starts = np.where(
        strip_trailing, words.starts[run_starts], words.ends[run_starts - 1]
    )
    ends = np.where(
        strip_trailing,
        words.starts.take(run_ends, mode="clip"),
        words.ends[run_ends - 1],
    )
    starts = np.where(at_text_start, texts.offsets[rows], starts)
    return starts, np.where(at_text_start & at_text_end, texts.offsets[rows + 1], ends)


def _remove_duplicate_spans(
    column: pa.Array, duplicate_ranges: tuple[np.ndarray, np.ndarray]
) -> dict:
    texts = Texts.of(column)
    words = texts.words()
    is_removed = ranges_to_mask(*duplicate_ranges, len(words.starts))
    starts, ends = _get_removed_byte_spans(texts, words, is_removed)
    utf8_continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    char_offsets = (
        offsets - np.searchsorted(utf8_continuations, offsets)
        for offsets in (texts.offsets, starts, ends)
    )
    return {
        "text": pc.if_else(
            column.is_valid(), remove_spans(texts, starts, ends).view(pa.string()), None
        ),
        "n_removed_words": sum_ranges(is_removed, words.offsets),
        "removed": build_span_lists(*char_offsets),
    }


def remove_repeated_lines(
    docs: DataFrame, min_line_words: int = 1, passage_words: int | None = 50
) -> DataFrame:
    """Remove duplicate lines and passages from `text`, adding `n_removed_words` and the `removed` spans.

    Spans are zero-based, half-open character ranges (`start`, `end`) in the original text. Blank lines and lines
    with fewer than `min_line_words` words are not dedup units. Set `passage_words=None` to deduplicate lines only.
    A window that overlaps its own first occurrence is kept. Duplicates are detected before any text is removed.

    Null text stays null, and fully removed text becomes an empty string. Null ids rank last. Rows with the
    same id are not deduplicated against each other. Other columns pass through unless they share an output
    name. Empty input returns no rows.
    """
    # Halve the block size because each word starts a unit that needs about 100 bytes of working memory.
    blocks = Blocks.of(
        docs.withColumn("text", F.make_valid_utf8("text")), block_bytes=BLOCK_BYTES // 2
    )
    build_units = partial(
        _DedupUnits,
        shards=blocks.shards,
        min_line_words=min_line_words,
        passage_words=passage_words,
    )

    def deduplicate_block(block: Block, flags: Records) -> dict:
        return _remove_duplicate_spans(
            block.texts, build_units(block).repeats(flags["seen_earlier"])
        )

    duplicate_flags = blocks.ask(
        lambda block: build_units(block).question(), _flag_duplicates
    )
    return blocks.to_docs(
        deduplicate_block,
        f"text string, n_removed_words long, removed {SPANS_TYPE}",
        duplicate_flags,
    )
