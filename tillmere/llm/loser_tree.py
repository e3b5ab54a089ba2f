"""K-way merge of sorted string runs with an LCP-aware loser tree, which never compares a prefix twice.

Runs are front-coded: each string is stored as the length of its longest common prefix (LCP) with the previous
string, plus the remaining suffix. Each tree node stores a loser and its LCP with the winner of that match. On
the previous winner's path, all LCPs are relative to that winner, so a longer LCP means a smaller string. Bytes
are compared only when the LCPs tie, starting at that offset (Bingmann, Eberle and Sanders, "Engineering
Parallel String Sorting", 2017).
"""

import numpy as np

from tillmere.llm.kit.arrays import lengths_to_offsets
from tillmere.llm.kit.texts import Texts

_EXHAUSTED = -1


def compute_lcp_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(
    strings: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the rows of a byte matrix as LCP lengths and suffixes. Rows must be sorted within each run."""
    lcps = compute_lcp_lengths(strings)
    width = strings.shape[1]
    lcps[run_starts] = 0
    suffixes = Texts(
        strings[np.arange(width) >= lcps[:, None]], lengths_to_offsets(width - lcps)
    )
    return lcps, suffixes.to_arrow().to_numpy(zero_copy_only=False)


def merge_runs(
    lcps: list[int], suffixes: list[bytes], bounds: list[int]
) -> tuple[list[int], list[int], list[bytes]]:
    """Merge the front-coded runs delimited by `bounds`. All strings must have the same length.

    Returns the input indices, LCP lengths and decoded strings, all in sorted order.
    """
    num_leaves = 1 << max(len(bounds) - 2, 0).bit_length()
    bounds = bounds + bounds[-1:] * (num_leaves + 1 - len(bounds))
    cursors, ends = bounds[:-1], bounds[1:]
    heads = [
        suffixes[cursor] if cursor < end else b"" for cursor, end in zip(cursors, ends)
    ]
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        """Sift a run's head up to the root or an empty node. `lcp` is relative to the previous winner."""
        node = run + num_leaves >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                head = heads[run]
                other_head = heads[other_run]
                offset = lcp
                if head[offset:] == other_head[offset:]:
                    offset = len(head)
                else:
                    while head[offset] == other_head[offset]:
                        offset += 1
                    if other_head[offset] < head[offset]:
                        losers[node], run = run, other_run
                loser_lcps[node] = offset
            node >>= 1
        return run, lcp

    for leaf in range(num_leaves):
        winner, lcp = sift_up(leaf, 0 if cursors[leaf] < ends[leaf] else _EXHAUSTED)

    sort_order = []
    merged_lcps = []
    merged_strings = []
    while lcp != _EXHAUSTED:
        sort_order.append(cursors[winner])
        merged_lcps.append(lcp)
        merged_strings.append(heads[winner])
        cursor = cursors[winner] = cursors[winner] + 1
        lcp = lcps[cursor] if cursor < ends[winner] else _EXHAUSTED
        if lcp != _EXHAUSTED:
            heads[winner] = heads[winner][:lcp] + suffixes[cursor]
        winner, lcp = sift_up(winner, lcp)
    return sort_order, merged_lcps, merged_strings
