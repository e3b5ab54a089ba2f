"""Span removal for concatenated texts. Spans must be sorted, non-empty, disjoint and each within a single text."""

import numpy as np
import pyarrow as pa

from tillmere.llm.kit.arrays import sum_ranges
from tillmere.llm.kit.texts import Texts

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the bytes of each text with the given spans removed."""
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_bytes = sum_ranges(ends - starts, np.searchsorted(starts, texts.offsets))
    return Texts(
        texts.data[keep_mask], texts.offsets - np.pad(np.cumsum(removed_bytes), (1, 0))
    ).to_arrow()


def build_span_lists(
    text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a list of spans per text, with positions relative to the start of that text."""
    list_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)
