"""Near-duplicate detection using min-max hashing and locality-sensitive hashing (LSH).

Each permutation of a document's shingles gives two signature values, the minimum and the maximum (Ji et al.,
"Min-Max Hash for Jaccard Similarity", 2013). Documents that match on an entire band share an LSH bucket.
Two documents are linked by an edge if they share a bucket and their full shingle sets meet the Jaccard
similarity threshold. Near-duplicate groups are the connected components of the resulting graph.

Finding the components does not require every edge, so buckets are never expanded into all their pairs:

1. Identical shingle sets are deduplicated into a single node.
2. Each bucket's leader is the member with the largest total bucket size, usually the original that the others
   were copied from. Every node is compared with its most frequent leaders, which connects nearly all of them.
3. If a bucket still spans multiple groups, the nodes outside the leader's group are compared with all others in
   tiles of bounded size. Parity bitmaps prune most of these pairs with no false negatives (Sandes, Teodoro and
   Melo, "Bitmap Filter", 2020). Only the remaining candidates are verified.
4. A bucket with more such nodes than fit in a tile, e.g. pages that share a template, is not tiled. Its members
   are re-bucketed by prefix filtering: any linked pair must share one of their rarest shingles (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns
from tillmere.llm.kit.arrays import (
    Groups,
    assign_buckets,
    hash_rows,
    hash_windows,
    mix64,
    lengths_to_offsets,
    offsets_to_range_ids,
    sum_ranges,
    radix_argsort,
    expand_ranges,
)
from tillmere.llm.kit.blocks import Block, Blocks
from tillmere.llm.kit.frames import (
    ROW_KEY_EXPR,
    store,
    checkpoint_with_metrics,
    filter_matching_rows,
    use_small_batches,
)
from tillmere.llm.kit.packets import Records
from tillmere.llm.kit.texts import Texts, iter_slices, hash_words
from tillmere.operators.graph import connected_components
from tillmere.operators.keyed import filter_possible_matches, aggregate_by_key

MIN_PARITY_BITS, MAX_PARITY_BITS = 1 << 8, 1 << 16


@dataclass(frozen=True)
class MinMaxHash:
    """Links documents whose sets of word shingles have a Jaccard similarity of at least `percent` / 100.

    Each band holds two values per permutation. With the defaults, the false negative rate is about
    1 in 16,000 at a similarity of exactly 0.8, and 1 in 4 million at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_permutations: int = 3
    tile_rows: int = 1_024

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        word_hashes, word_counts = hash_words(texts)
        widths = np.minimum(word_counts, self.shingle_words)
        sizes = (word_counts - widths + 1) * (word_counts > 0)
        starts = expand_ranges(lengths_to_offsets(word_counts)[:-1], sizes)
        offsets = lengths_to_offsets(sizes)
        shingles = hash_windows(word_hashes, starts, starts + np.repeat(widths, sizes))
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], lengths_to_offsets(sum_ranges(is_first, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum hash for each set and permutation. Empty sets get zeros."""
        multipliers = (
            hash_rows(np.arange(self.bands * self.band_permutations)).astype(np.uint32)
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        min_max = np.zeros((len(offsets) - 1, len(multipliers), 2), np.uint32)
        for index, multiplier in enumerate(multipliers):
            permuted = values * multiplier
            min_max[non_empty, index, 0] = np.minimum.reduceat(permuted, starts)
            min_max[non_empty, index, 1] = np.maximum.reduceat(permuted, starts)
        return min_max

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            shingles, offsets = self.shingles(docs["text"])
            band_values = self.signatures(shingles, offsets).reshape(
                -1, 2 * self.band_permutations
            )
            buckets = hash_rows(
                np.tile(np.arange(self.bands), len(docs)), *band_values.T
            ).view(np.int64)
            digests = np.column_stack(
                [sum_ranges(shingles, offsets), sum_ranges(mix64(shingles), offsets)]
            )
            row_offsets = np.arange(len(docs) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "key": docs["key"],
                    "size": np.diff(offsets),
                    "digest": Texts(
                        digests.view(np.uint8).ravel(), 16 * row_offsets
                    ).to_arrow(),
                    "buckets": pa.ListArray.from_arrays(
                        self.bands * row_offsets, buckets
                    ),
                    "parity": _build_parity_bitmaps(shingles, offsets),
                }
            )

    def is_link(self, shared, total_size):
        """Check the Jaccard threshold given two sets' overlap and summed sizes, as scalars, arrays or Columns."""
        return 100 * shared >= self.percent * (total_size - shared)

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            sides = (self.shingles(pairs[name]) for name in ("text", "other_text"))
            is_match = [
                self.is_link(
                    len(np.intersect1d(left, right, assume_unique=True)),
                    len(left) + len(right),
                )
                for left, right in zip(
                    *(np.split(shingles, offsets[1:-1]) for shingles, offsets in sides)
                )
            ]
            yield pairs.select(["node", "other"]).filter(is_match)

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.empty((2, 0), np.int64)]
            for first, second, members in zip(
                batch["first"], batch["second"], batch["members"]
            ):
                pairs.extend(
                    self._plausible_pairs(first.as_py(), second.as_py(), members.values)
                )
            yield pa.record_batch(
                list(np.concatenate(pairs, axis=1)), names=["node", "other"]
            )

    def _plausible_pairs(
        self, first: int, second: int, members: pa.StructArray
    ) -> Iterator[np.ndarray]:
        """Yield cross-group pairs between two slices of a bucket that pass the size and bitmap filters."""
        nodes, groups, sizes, slice_ids = (
            members.field(name).to_numpy()
            for name in ("node", "group", "size", "slice")
        )
        bitmaps = _ParityBitmaps(Texts.of(members.field("parity")))
        for row in np.flatnonzero(slice_ids == first):
            is_eligible = (
                (slice_ids == second)
                & (groups != groups[row])
                & ((first != second) | (nodes > nodes[row]))
            )
            candidates = np.flatnonzero(
                is_eligible
                & self.is_link(np.minimum(sizes, sizes[row]), sizes + sizes[row])
            )
            if len(candidates):
                total_sizes = sizes[candidates] + sizes[row]
                candidates = candidates[
                    self.is_link(
                        (total_sizes - bitmaps.differences(row, candidates)) // 2,
                        total_sizes,
                    )
                ]
                yield np.stack(
                    [
                        np.maximum(nodes[candidates], nodes[row]),
                        np.minimum(nodes[candidates], nodes[row]),
                    ]
                )


def _build_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap for each set, sized at two to four bits per shingle, in which every shingle flips one bit."""
    sizes = np.diff(offsets)
    widths = np.clip(
        2 << np.ceil(np.log2(sizes + 1)).astype(np.int64),
        MIN_PARITY_BITS,
        MAX_PARITY_BITS,
    )
    bounds = lengths_to_offsets(widths)
    bits = np.repeat(bounds[:-1], sizes) + (
        shingles.view(np.int64) >> 32 & np.repeat(widths - 1, sizes)
    )
    return Texts(
        np.packbits(np.bincount(bits, minlength=bounds[-1]).astype(np.uint8) & 1),
        bounds // 8,
    ).to_arrow()


class _ParityBitmaps:
    """Parity bitmaps for one tile. Widths are powers of two, so a bitmap can be XOR-folded to a smaller width."""

    def __init__(self, parities: Texts):
        self.words = parities.data.view(np.uint64)
        self.offsets = parities.offsets // 8
        self.widths = np.diff(self.offsets)
        self.folded: dict[int, np.ndarray] = {}

    def differences(self, own: int, others: np.ndarray) -> np.ndarray:
        """Return a lower bound on each pair's symmetric difference size, since shared shingles cancel under XOR."""
        width = min(self.widths[own], self.widths[others].min())
        if width not in self.folded:
            folds = np.maximum(self.widths // width, 1)
            chunks = self.words.take(
                expand_ranges(self.offsets[:-1], folds * width), mode="clip"
            ).reshape(-1, width)
            self.folded[width] = np.bitwise_xor.reduceat(
                chunks, lengths_to_offsets(folds)[:-1]
            )
        bitmaps = self.folded[width]
        return np.bitwise_count(bitmaps[others] ^ bitmaps[own]).sum(
            axis=1, dtype=np.int64
        )


def _build_lsh_buckets(sets: DataFrame) -> DataFrame:
    """Return each `node` of every `bucket` with multiple members, along with the bucket's `leader`."""
    entries = sets.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = store(
        entries.groupBy("bucket")
        .agg(*to_aliased_columns(members="count(*)"))
        .filter("members > 1")
    )
    members = store(
        filter_possible_matches(entries, shared_buckets, ["bucket"]).join(
            shared_buckets, "bucket"
        )
    )
    scored = members.join(
        aggregate_by_key(members, ["node"], company="sum(members)"), "node"
    )
    return store(
        members.join(
            aggregate_by_key(
                scored, ["bucket"], leader="max(struct(company, node)).node"
            ),
            "bucket",
        )
    )


def _stars(buckets: DataFrame) -> DataFrame:
    """Pair each node with the leaders that occur at least a third as often as its most frequent leader.

    A node has one bucket per band.
    """
    leader_counts = (
        buckets.filter("node <> leader")
        .groupBy("node", *to_aliased_columns(other="leader"))
        .count()
    )
    with_max_count = leader_counts.selectExpr(
        "*", "max(count) OVER (PARTITION BY node) AS most"
    )
    return with_max_count.filter("3 * count >= most").select("node", "other")


def _confirmed(pairs: DataFrame, texts: DataFrame, method: MinMaxHash) -> DataFrame:
    # Join on the skewed key `other` last, once rows include text, so Spark detects the skew by byte size and splits it.
    text_pairs = pairs.join(texts, "node").join(
        texts.selectExpr("node AS other", "text AS other_text"), "other"
    )
    return store(text_pairs.mapInArrow(method.confirm, "node long, other long"))


def _add_component_id(
    rows: DataFrame, components: DataFrame, node: str, output_col: str
) -> DataFrame:
    joined = rows.join(
        components.selectExpr(f"node AS {node}", f"component AS {output_col}"),
        node,
        "left",
    )
    return joined.withColumn(output_col, F.coalesce(output_col, node))


def _build_rare_shingle_buckets(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Apply prefix filtering: emit a `bucket` for each shingle that could be the rarest a `node` shares with a match."""
    blocks = Blocks.of(texts.selectExpr("node AS doc_id", "text"))
    num_shards = blocks.shards

    def request_doc_freqs(block: Block) -> Records:
        groups = Groups(method.shingles(block.texts)[0])
        (shingles,) = groups.keys
        return {
            "to": assign_buckets(shingles.view(np.uint64), num_shards),
            "shingle": shingles,
            "holders": groups.sizes,
        }

    def sum_doc_freqs(_: int, requests: Records) -> Records:
        return {
            "holders": Groups(requests["shingle"]).over(np.add, requests["holders"])
        }

    def select_prefix_shingles(_: int, block: Block, responses: Records) -> pa.Table:
        shingles, offsets = method.shingles(block.texts)
        rows = offsets_to_range_ids(offsets)
        doc_freqs = Groups(shingles).to_rows(responses["holders"])
        sizes = np.diff(offsets)
        order = radix_argsort(rows, doc_freqs)
        remaining = sizes[rows] - expand_ranges(0, sizes)
        entries = {
            "bucket": shingles[order].view(np.int64),
            "node": block.ranks[rows],
            "size": sizes[rows],
        }
        is_candidate = (doc_freqs[order] > 1) & method.is_link(
            remaining, sizes[rows] + remaining
        )
        return pa.table(entries | {"remaining": remaining}).filter(is_candidate)

    responses = blocks.ask(request_doc_freqs, sum_doc_freqs)
    entries = store(
        blocks.each(
            select_prefix_shingles,
            "bucket long, node long, size long, remaining long",
            responses,
        )
    )
    entries = entries.join(
        aggregate_by_key(entries, ["bucket"], smallest="min(size)"), "bucket"
    )
    return entries.filter(
        method.is_link(F.col("remaining"), F.expr("size + smallest"))
    ).select("bucket", "node")


def _filter_unresolved_buckets(assignments: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return the members of buckets with any `outside` node, adding slice counts for outside and inside nodes."""
    slice_counts = aggregate_by_key(
        assignments,
        ["bucket"],
        outer_slices=f"ceil(count_if(outside) / {method.tile_rows})",
        inner_slices=f"ceil(count_if(NOT outside) / {method.tile_rows})",
    )
    return assignments.select("bucket", "node", "group", "outside").join(
        slice_counts.filter("outer_slices > 0"), "bucket"
    )


def _refine_unresolved_buckets(
    buckets: DataFrame, components: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    assignments = _add_component_id(
        _add_component_id(buckets, components, "node", "group"),
        components,
        "leader",
        "led_group",
    )
    assignments = store(
        assignments.selectExpr(
            "bucket", "node", "group", "group <> led_group AS outside"
        )
    )
    members, metrics = checkpoint_with_metrics(
        _filter_unresolved_buckets(assignments, method),
        crowded="count_if(outer_slices > 1)",
    )
    if not metrics["crowded"]:
        return members
    nodes_to_rebucket = store(
        members.filter("outer_slices > 1").select("node", "group").distinct()
    )
    refined = store(
        _build_rare_shingle_buckets(texts.join(nodes_to_rebucket, "node"), method).join(
            nodes_to_rebucket, "node"
        )
    )
    largest = aggregate_by_key(
        refined.groupBy("bucket", "group").count(),
        ["bucket"],
        largest="max(struct(count, group)).group",
    )
    refined = store(
        refined.join(largest, "bucket").selectExpr("*", "group <> largest AS outside")
    )
    return members.filter("outer_slices = 1").unionByName(
        _filter_unresolved_buckets(refined, method)
    )


def _unsettled_pairs(
    members: DataFrame, sets: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return candidate pairs in unresolved buckets that could merge two groups. `outside` slices are numbered first."""
    slice_expr = "if(outside, 0, outer_slices) + pmod(xxhash64(node), if(outside, outer_slices, inner_slices))"
    paired_slices_expr = "sequence(0, outer_slices + if(outside, inner_slices, 0) - 1)"
    tiles = (
        members.join(sets.select("node", "size", "parity"), "node")
        .selectExpr(
            "*", f"{slice_expr} AS slice", f"explode({paired_slices_expr}) AS met"
        )
        .groupBy(
            "bucket",
            *to_aliased_columns(
                first="least(slice, met)", second="greatest(slice, met)"
            ),
        )
        .agg(
            *to_aliased_columns(
                members="collect_list(struct(node, group, size, slice, parity))"
            )
        )
    )
    return tiles.mapInArrow(method.screen, "node long, other long").distinct()


def _grouped(docs: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return each row's `key` and `size`, and the key of the `first` row in its group."""
    use_small_batches(docs.sparkSession)
    keyed = docs.selectExpr(f"{ROW_KEY_EXPR} AS key", "text")
    key_type = keyed.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, size long, digest binary, buckets array<long>, parity binary"
    )
    sketches = store(
        keyed.withColumn("key", F.col("key").cast(key_type)).mapInArrow(
            method.sketch, schema
        )
    )
    order_expr = "struct(key.doc_id IS NULL AS last, key, size, buckets, parity)"
    sets = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(*to_aliased_columns(first=f"min({order_expr})"))
    )
    sets = store(
        sets.selectExpr("digest", "first.*", "monotonically_increasing_id() AS node")
    )

    buckets = _build_lsh_buckets(sets)
    candidate_sets = filter_possible_matches(
        sets.select("node", "key", "size", "parity"), buckets, ["node"]
    )
    candidate_sets = store(
        candidate_sets.join(buckets.select("node").distinct(), "node")
    )
    texts = filter_possible_matches(keyed, candidate_sets, ["key"]).join(
        candidate_sets, "key"
    )
    texts = store(texts.select("node", "text").dropDuplicates(["node"]))
    components = connected_components(_confirmed(_stars(buckets), texts, method))
    groups = _add_component_id(
        sets.select("digest", "node", "last", "key"), components, "node", "group"
    )

    candidate_pairs = _unsettled_pairs(
        _refine_unresolved_buckets(buckets, components, texts, method),
        candidate_sets,
        method,
    )
    candidate_pairs, metrics = checkpoint_with_metrics(
        candidate_pairs, pairs="count(*)"
    )
    if metrics["pairs"]:
        edges = _add_component_id(
            _confirmed(candidate_pairs, texts, method), components, "node", "group"
        )
        edges = _add_component_id(edges, components, "other", "other_group")
        merged = connected_components(
            edges.selectExpr("group AS node", "other_group AS other")
        )
        groups = _add_component_id(
            groups.withColumnRenamed("group", "star"), merged, "star", "group"
        )

    first_keys = groups.join(
        aggregate_by_key(groups, ["group"], first="min(struct(last, key)).key"), "group"
    )
    assignments = sketches.select("key", "size", "digest").join(
        first_keys.select("digest", "first"), "digest", "left"
    )
    return assignments.selectExpr("key", "size", "coalesce(first, key) AS first")


def find_near_duplicate_groups(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and a `kept` flag for every row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle counts as a
    single shingle. Null, empty and blank texts have no shingles and never match. Null ids sort last.
    Rows with the same id are grouped independently by their text, and `kept` is true for every row whose id
    equals its `component_id`. Other columns are ignored. Empty input returns no rows.
    """
    return _grouped(docs, method).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id, with all columns."""
    keys = (
        _grouped(docs, method)
        .groupBy("key")
        .agg(*to_aliased_columns(is_copy="any(key <> first)", rows="count(*)"))
    )
    duplicate_keys = store(keys.filter("is_copy OR rows > 1"))
    keys_to_drop = duplicate_keys.filter("is_copy")
    return filter_matching_rows(
        docs,
        duplicate_keys,
        lambda rows: rows.dropDuplicates(["key"]).join(
            keys_to_drop, "key", "left_anti"
        ),
    )
