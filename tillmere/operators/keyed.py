"""Key-based aggregation, deduplication, joins and filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns
from tillmere.sources.sizing import with_hash_join_hint


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Return one row per key, with optional `agg_exprs`, as a lookup table for joins with skewed data.

    Spark splits a skewed join key only if both sides come directly from a shuffle, and a side that is
    grouped by exactly the join keys does not. Also grouping by the key hash restores that shuffle,
    at the cost of shuffling one row per key. It also makes sorting ids with long common prefixes cheap.
    """
    hashed_df = rows.selectExpr(
        f"xxhash64({', '.join(keys)}) AS _hash", *(["*"] if agg_exprs else keys)
    )
    return (
        hashed_df.groupBy("_hash", *keys).agg(*to_aliased_columns(**agg_exprs))
        if agg_exprs
        else hashed_df.distinct()
    ).drop("_hash")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, comparing the `order_by` expressions and then the remaining columns.

    Nulls sort lowest. This uses an aggregate rather than a window, so duplicates of a hot key are
    reduced map-side before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    sort_fields = [
        expr if expr in value_cols else f"{expr} AS _rank{index}"
        for index, expr in enumerate(order_by)
    ]
    struct_fields = ", ".join(
        [*sort_fields, *(name for name in value_cols if name not in order_by)]
    )
    deduplicated_df = aggregate_by_key(
        rows, keys, _best=f"max(struct({struct_fields}))"
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_best.{name}" for name in rows.columns)
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, as needed for nullable grouping columns."""

    def pack_keys(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            f"struct({', '.join(keys)}) AS _key",
            *(c for c in rows.columns if c not in keys),
        )

    return (
        pack_keys(left_df)
        .join(pack_keys(right_df), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def filter_possible_matches(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `existing_df` to the keys in `incoming_df` without shuffling existing rows. May return false positives."""
    return _filter_by_key_bitmap(existing_df, incoming_df, keys, "left_semi")


def filter_definite_non_matches(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows that `filter_possible_matches` excludes."""
    return _filter_by_key_bitmap(existing_df, incoming_df, keys, "left_anti")


def _filter_by_key_bitmap(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter against a broadcast bitmap of incoming key hashes, which has at most 2^20 rows for any input size."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({hash_expr}, 44)"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap_df = incoming_df.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    return existing_df.join(
        F.broadcast(bitmap_df),
        F.expr(f"_word = {word_index} AND _bits & {bit_mask} <> 0"),
        how,
    )


def flag_unmatched_keys(
    rows: DataFrame, master_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose key is null or missing from the master table. Duplicate master keys cause no fan-out."""
    known_keys_df = aggregate_by_key(master_df, [key]).selectExpr(key, "true AS _known")
    return rows.join(with_hash_join_hint(known_keys_df), key, "left").selectExpr(
        *rows.columns, f"_known IS NULL AS {flag_col}"
    )
