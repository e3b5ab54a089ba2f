"""Vectorized tokenization of a text column in one byte buffer, without per-text or per-word Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmere.llm.kit.arrays import find_run_boundaries, hash_ranges, find_true_runs

# Process text in slices of this size so intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a `Texts` buffer. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one byte buffer. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def words(self) -> WordSpans:
        """Split each text on ASCII whitespace (bytes 9-13 and 32) and return the word spans."""
        starts, ends = find_true_runs(
            (self.data != 32) & (self.data - 9 > 4), self.offsets
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, words: WordSpans) -> np.ndarray:
        return hash_ranges(self.data, words.starts, words.ends - words.starts)


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes. A fixed overhead bounds the rows per batch even for null or empty texts."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of at most `target_bytes`, not counting the last row of each slice."""
    row_bytes = estimate_row_bytes(texts)
    bounds = find_run_boundaries(
        (np.cumsum(row_bytes) - row_bytes) // target_bytes
    ).tolist()
    return map(slice, bounds, bounds[1:])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the word count of each text."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for row_slice in iter_slices(texts):
        lowercased = Texts.of(pc.ascii_lower(texts[row_slice]))
        words = lowercased.words()
        hashes.append(lowercased.hashes(words))
        counts.append(np.diff(words.offsets))
    return np.concatenate(hashes), np.concatenate(counts)
