"""Hashing, sorting and ranges on NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _to_uint64(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint64) if column.itemsize == 8 else column.astype(np.uint64)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + _to_uint64(column) + GOLDEN_GAMMA)
    return hashes


def assign_buckets(hashes: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """Deal hashes evenly over fewer than 2^31 buckets."""
    return (hashes >> 32).view(np.int64) * buckets >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of ranges that are laid end to end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Every index of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_range_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the range that each element lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each range; 0 for an empty one."""
    filled = offsets[:-1] < offsets[1:]
    found = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one range."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of set flags that cross none of the `offsets`."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[:-1] & flags[1:]
    joined[offsets] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = False
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows of non-negative integers, first column first.

    This is a radix sort whose digits share a 64-bit word with the row number, because NumPy sorts
    values several times faster than it sorts indices.
    """
    places = np.arange(len(columns[0]), dtype=np.uint64)
    place_bits = len(places).bit_length()
    order = None
    for keys in _iter_radix_digits(columns, 64 - place_bits):
        keys = keys if order is None else keys[order]
        keys <<= place_bits
        keys |= places
        keys.sort()
        keys &= (1 << place_bits) - 1
        order = keys.view(np.int64) if order is None else order[keys.view(np.int64)]
    return order


def _iter_radix_digits(
    columns: tuple[np.ndarray, ...], room: int
) -> Iterator[np.ndarray]:
    digit = np.zeros(len(columns[0]), np.uint64)
    used = 0
    for column in reversed(columns):
        column = column.astype(np.uint64)
        width = int(column.max(initial=0)).bit_length()
        while used + width > room:
            yield digit | column << used
            column >>= room - used
            digit = np.zeros_like(digit)
            width = width - (room - used)
            used = 0
        digit |= column << used
        used += width
    yield digit


class Groups:
    """Rows grouped by some non-negative integer columns. Groups are numbered in sorted order."""

    def __init__(self, *columns: np.ndarray):
        # Columns share as few 64-bit words as their values allow. A single word can be sorted without indices.
        self._words, self._fields, used = [], [], 0
        for column in map(_to_uint64, reversed(columns)):
            width = int(column.max(initial=0)).bit_length()
            if not self._words or used + width > 64:
                self._words, used = [column, *self._words], 0
            else:
                self._words[0] = column << used | self._words[0]
            self._fields.insert(0, (-len(self._words), used, width))
            used += width
        self._sorted = [
            np.sort(word) if len(self._words) == 1 else word[self.order]
            for word in self._words
        ]
        self.offsets = find_run_boundaries(*self._sorted)

    @cached_property
    def order(self) -> np.ndarray:
        return radix_argsort(*self._words)

    @property
    def keys(self) -> list[np.ndarray]:
        """The columns, with one row for each group."""
        words = [word[self.offsets[:-1]] for word in self._sorted]
        return [
            (words[word] >> shift & (1 << width) - 1).view(np.int64)
            for word, shift, width in self._fields
        ]

    @property
    def firsts(self) -> np.ndarray:
        """The first row of each group."""
        return self.order[self.offsets[:-1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def reduce(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        return function.reduceat(values[self.order], self.offsets[:-1])

    def to_rows(self, values: np.ndarray) -> np.ndarray:
        """Give each row the value of its group."""
        rows = np.empty(len(self.order), values.dtype)
        rows[self.order] = np.repeat(values, self.sizes)
        return rows

    def over(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Give each row the reduction of its group's values."""
        return self.to_rows(self.reduce(function, values))


def view_unaligned_uint64(padded: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position of a byte array, as one number."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of a byte array, taken eight bytes at a time."""
    pieces = lengths + 7 >> 3
    skipped = expand_ranges(0, pieces) << 3
    remaining = np.repeat(lengths, pieces) - skipped
    values = view_unaligned_uint64(np.pad(data, (0, 8)))[
        np.repeat(starts, pieces) + skipped
    ]
    values &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    values += remaining.view(np.uint64) * GOLDEN_GAMMA
    return sum_ranges(mix64(values), lengths_to_offsets(pieces))


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A polynomial hash of each range of a sequence of hashes, at a cost that is independent of its length."""
    base = int(hash_rows(np.array([seed]))[0]) & ~7 | 5
    powers, inverses = (
        np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverses[starts])
