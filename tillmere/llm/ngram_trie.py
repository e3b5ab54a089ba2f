"""Elias-Fano trie for one shard of an n-gram table, based on Pibiri and Venturini (2017).

Level `i` holds the `i`-th word of every distinct prefix, in sorted order. Pointers give the range of each
node's children, so they are non-decreasing. Word ids increase within a range, and adding the last value of the
previous range makes the whole level non-decreasing too. Both are stored as Elias-Fano sequences. To find a
child, add the same base offset to its word id and run a successor search.
"""

from collections.abc import Sequence

import numpy as np

from tillmere.llm.kit.arrays import (
    Groups,
    find_run_boundaries,
    lengths_to_offsets,
    expand_ranges,
    view_unaligned_uint64,
)

Arrays = dict[str, np.ndarray]

# A single unaligned 8-byte read covers this many bits from any bit offset.
MAX_BIT_WIDTH = 56
NOT_FOUND = -1
# Batch searches so that their working arrays fit in the CPU cache.
SEARCH_BATCH_SIZE = 1 << 16


def pack_bits(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """Pack the low `width` bits of each value after a one-byte width header. The default width is lossless."""
    width = int(values.max(initial=0)).bit_length() if width is None else width
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    return np.concatenate(
        [
            np.uint8([width]),
            np.packbits(bits.ravel(), bitorder="little"),
            np.zeros(8, np.uint8),
        ]
    )


class PackedBits:
    def __init__(self, packed: np.ndarray):
        self.width = int(packed[0])
        self._words = view_unaligned_uint64(packed[1:])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        values = self._words[bit_offsets >> 3].view(np.int64)
        values >>= np.bitwise_and(bit_offsets, 7, out=bit_offsets)
        values &= (1 << self.width) - 1
        return values


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Return the number of zero bits before each set bit."""
    positions = np.flatnonzero(bits).astype(np.int32)
    return positions - np.arange(len(positions), dtype=np.int32)


class EliasFano:
    """A non-decreasing sequence that stores the low bits of each value verbatim and the high bits in unary.

    The low bits account for most of the size and are read in place. The select index for the high bits is
    built on load, since a task opens a shard once and runs roughly as many searches as it has entries.
    """

    @staticmethod
    def encode(name: str, values: np.ndarray) -> Arrays:
        width = min(
            max(int(values[-1]) // len(values), 1).bit_length() - 1, MAX_BIT_WIDTH
        )
        set_positions = (values >> width) + np.arange(len(values))
        unary = np.zeros(set_positions[-1] + 2, bool)
        unary[set_positions] = True
        return {
            f"{name}.high": np.packbits(unary),
            f"{name}.low": pack_bits(values, width),
        }

    def __init__(self, arrays: Arrays, name: str):
        unary = np.unpackbits(arrays[f"{name}.high"]).view(bool)
        self._low = PackedBits(arrays[f"{name}.low"])
        self._high = _count_preceding_zeros(unary)
        self._bucket_starts = np.pad(_count_preceding_zeros(~unary), (1, 0))

    def __len__(self) -> int:
        return len(self._high)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._high[indices].astype(np.int64) << self._low.width | self._low[indices]
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if there is none.

        The high bits select a bucket, and only the requested buckets are decoded. Sorted input is fastest.
        """
        buckets = np.minimum(values >> self._low.width, len(self._bucket_starts) - 1)
        min_bucket = buckets.min()
        bounds = self._bucket_starts.take(
            np.arange(min_bucket, buckets.max() + 2), mode="clip"
        )
        sizes = np.diff(bounds) * (np.bincount(buckets - min_bucket) > 0)
        skipped_counts = bounds[:-1] - lengths_to_offsets(sizes)[:-1]
        return (
            np.searchsorted(self[expand_ranges(bounds[:-1], sizes)], values)
            + skipped_counts[buckets - min_bucket]
        )


def _encode_values(name: str, values: np.ndarray) -> Arrays:
    """Encode values as the mode followed by the exceptions, plus a bitmap marking the nodes with an exception."""
    groups = Groups(values := np.append(values, 0))
    mode = groups.keys[0][groups.sizes.argmax()]
    return {
        name: pack_bits(np.append(mode, values[values != mode])),
        f"{name}.unusual": np.packbits(values != mode),
    }


def encode_trie(words: Sequence[np.ndarray], **values: np.ndarray) -> Arrays:
    """Encode distinct, sorted n-grams as trie arrays. `words` holds one column per level.

    Each array in `values` has one entry for every node of a single level.
    """
    arrays = {
        key: part
        for name, column in values.items()
        for key, part in _encode_values(name, column).items()
    }
    parents = np.array([0, len(words[0])])
    for level, column in enumerate(words):
        nodes = find_run_boundaries(*words[: level + 1])
        pointers = np.searchsorted(nodes, parents)
        labels = np.pad(column[nodes[:-1]].astype(np.int64), (1, 0))
        labels[1:] += np.repeat(
            lengths_to_offsets(labels[pointers[1:]])[:-1], np.diff(pointers)
        )
        arrays |= EliasFano.encode(f"pointers{level}", pointers) | EliasFano.encode(
            f"labels{level}", labels
        )
        parents = nodes
    return arrays


class Trie:
    def __init__(self, arrays: Arrays):
        self._arrays = arrays

    def find(self, words: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each n-gram's node at every level, or `NOT_FOUND` from the first missing word onward."""
        path = [np.zeros(len(words[0]), np.int64)]
        for level, column in enumerate(words):
            pointers, labels = (
                EliasFano(self._arrays, f"{part}{level}")
                for part in ("pointers", "labels")
            )
            path.append(np.full(len(column), NOT_FOUND))
            matched_rows = np.flatnonzero(path[-2] != NOT_FOUND)
            for start in range(0, len(matched_rows), SEARCH_BATCH_SIZE):
                batch = matched_rows[start : start + SEARCH_BATCH_SIZE]
                path[-1][batch] = _find_children(
                    pointers, labels, path[-2][batch], column[batch]
                )
        return path[1:]

    def values(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Return the stored value of each node, or 0 for `NOT_FOUND`."""
        is_exception = np.unpackbits(self._arrays[f"{name}.unusual"]).view(bool)
        return PackedBits(self._arrays[name])[
            (np.cumsum(is_exception) * is_exception)[nodes]
        ] * (nodes != NOT_FOUND)


def _find_children(
    pointers: EliasFano, labels: EliasFano, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    # Labels have a leading zero, so node `i` has its label at index `i + 1` and a range's base is the label at its start.
    run_bounds = find_run_boundaries(parents, words)
    parents = parents[run_bounds[:-1]]
    words = words[run_bounds[:-1]]
    starts = pointers[parents]
    ends = pointers[parents + 1]
    target_labels = labels[starts] + words
    nodes = np.maximum(labels.successor(target_labels) - 1, starts)
    found = (nodes < ends) & (labels[np.minimum(nodes + 1, ends)] == target_labels)
    return np.repeat(np.where(found, nodes, NOT_FOUND), np.diff(run_bounds))
