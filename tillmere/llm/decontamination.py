"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and skips its 0 positions, so it tolerates substitutions
at the skipped positions (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined with benchmark
seeds, and the window around each match is then compared word by word.

Most corpus seeds have no match. A Bloom filter of the benchmark seeds drops them before any shuffle;
it has at most 2^20 rows, regardless of benchmark size. The implementation uses only Spark SQL.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns
from tillmere.llm.kit.frames import ROW_KEY_EXPR, store, filter_matching_rows

WORD_HASHES_EXPR = r"transform(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0), word -> xxhash64(word))"

BLOOM_SLOT_EXPR = "shiftrightunsigned(seed, 44)"
BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration.

    An overlap is `window` consecutive words with at most `substitutions` mismatches. The masks must
    detect every possible overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")

    def __post_init__(self):
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            padded_masks = (
                ("0" * shift + mask).ljust(self.window, "0")
                for mask, shift in self._placements()
            )
            if not any(
                all(padded_mask[pos] == "0" for pos in mismatch_positions)
                for padded_mask in padded_masks
            ):
                raise ValueError(
                    f"no mask avoids substitutions at {mismatch_positions}"
                )

    def _placements(self) -> list[tuple[str, int]]:
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]

    def of(self, df: DataFrame) -> DataFrame:
        """Explode into one row per mask and position in `words`, adding the `place` and `seed` columns."""
        seed_exprs = (
            f"xxhash64({mask_id}, {', '.join(f'get(words, place + {offset})' for offset, bit in enumerate(mask) if bit == '1')})"
            for mask_id, mask in enumerate(self.masks)
        )
        bounded_exprs = (
            f"if(place + {len(mask)} <= size(words), {expr}, NULL)"
            for mask, expr in zip(self.masks, seed_exprs)
        )
        positions_df = df.selectExpr("*", "explode(sequence(0, size(words))) AS place")
        seeds_df = positions_df.selectExpr(
            "*", f"stack({len(self.masks)}, {', '.join(bounded_exprs)}) AS seed"
        )
        return seeds_df.filter("seed IS NOT NULL")


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds, min_words: int
) -> DataFrame:
    """Return the row `key`, `start` word offset and `item_id` of each matching window, possibly with duplicates.

    A window shared by several benchmark items is compared once and attributed to the smallest `item_id`.
    """
    items_df = store(
        benchmark_df.selectExpr("item_id", f"{WORD_HASHES_EXPR} AS words")
    ).filter(f"size(words) >= {min_words}")
    windows_df = (
        items_df.selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {seeds.window - 1}, 1))) AS start",
        )
        .groupBy(*to_aliased_columns(words=f"slice(words, start, {seeds.window})"))
        .agg(*to_aliased_columns(item_id="min(item_id)"))
    )
    benchmark_seeds_df = store(
        seeds.of(windows_df).selectExpr(
            "seed", "place AS shift", "words AS expected", "item_id"
        )
    )
    bloom_df = benchmark_seeds_df.groupBy(
        *to_aliased_columns(slot=BLOOM_SLOT_EXPR)
    ).agg(*to_aliased_columns(bits=f"bit_or({BLOOM_MASK_EXPR})"))

    candidates_df = (
        seeds.of(
            docs_df.selectExpr(f"{ROW_KEY_EXPR} AS key", f"{WORD_HASHES_EXPR} AS words")
        )
        .withColumn("slot", F.expr(BLOOM_SLOT_EXPR))
        .join(F.broadcast(bloom_df), "slot")
        .filter(f"~bits & ({BLOOM_MASK_EXPR}) = 0")
        .selectExpr("*", f"greatest(place - {seeds.window}, 0) AS origin")
        .selectExpr(
            "key",
            "seed",
            "place",
            "origin",
            f"slice(words, origin + 1, {2 * seeds.window}) AS around",
        )
    )
    aligned_df = candidates_df.join(benchmark_seeds_df, "seed").selectExpr(
        "*", "place - shift AS start", "place - shift - origin AS skipped"
    )
    mismatch_count = " + ".join(
        f"if(get(around, skipped + {pos}) <> get(expected, {pos}), 1, 0)"
        for pos in range(seeds.window)
    )
    return aligned_df.filter(
        f"""start >= 0 AND skipped + size(expected) <= size(around)
        AND {mismatch_count} <= if(size(expected) = {seeds.window}, {seeds.substitutions}, 0)"""
    ).select("key", "start", "item_id")


def report_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 8,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, overlap count `n_windows` and matching `item_ids`.

    `benchmark_df` has `item_id` and `text` columns. Words are case-insensitive runs of letters and digits.
    Items shorter than a window must match exactly and in full; items with fewer than `min_words` words are
    ignored. `first_word` is the zero-based word offset of the first overlap, or null for a clean document.

    Null and empty texts in either input never match. Duplicate rows get the same result and duplicate items
    count once. Null IDs are treated like any other ID, but are excluded from `item_ids`. Other columns are
    ignored. An empty corpus returns no rows, and an empty benchmark marks every document as clean.
    """
    overlaps_df = (
        find_overlaps(docs_df, benchmark_df, seeds, min_words)
        .groupBy("key")
        .agg(
            *to_aliased_columns(
                n_windows="count(DISTINCT start)",
                first_word="min(start)",
                item_ids="sort_array(collect_set(item_id))",
            )
        )
    )
    return (
        docs_df.selectExpr(f"{ROW_KEY_EXPR} AS key")
        .join(store(overlaps_df), "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_windows IS NOT NULL AS contaminated",
            "coalesce(n_windows, 0) AS n_windows",
            "first_word",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 8,
) -> DataFrame:
    """Return the rows that `report_contamination` marks as clean, preserving all columns."""
    contaminated_df = store(
        find_overlaps(docs_df, benchmark_df, seeds, min_words).select("key").distinct()
    )
    return filter_matching_rows(
        docs_df,
        contaminated_df,
        lambda df: df.join(contaminated_df, "key", "left_anti"),
    )
