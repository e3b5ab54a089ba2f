"""As-of and time range joins. All avoid a per-key cross product, so cost stays linear for hot keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns
from tillmere.functions.times import period_number, add_duration
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.ordered import count_at_or_below, first_after, last_before, scan
from tillmere.session import get_broadcast_threshold
from tillmere.sources.sizing import MEMORY_EXPANSION_FACTOR, repartition_by_keys


def as_of_join(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    time: str,
    mark_order: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add a `nearest` struct: the latest record in `marks` with the same key at or before each row's `time`.

    `mark_order` lists the timestamp column of `marks`, followed by any tiebreaker columns. With `forward`,
    match the earliest record at or after `time` instead. Null keys and timestamps never match.
    """
    right_time_col, *tiebreakers = mark_order
    left_side, right_side = (0, 1) if forward else (1, 0)
    union_df = rows.selectExpr("*", f"{left_side} AS _side").unionByName(
        _drop_null_keys(marks, keys, right_time_col).selectExpr(
            *keys,
            f"{right_time_col} AS {time}",
            f"{right_side} AS _side",
            f"{_payload_struct_expr(marks, keys)} AS _mark",
        ),
        allowMissingColumns=True,
    )
    order_by = [time, "_side", *(f"_mark.{name}" for name in tiebreakers)]
    matched_df = scan(
        union_df,
        keys,
        order_by,
        nearest=(first_after if forward else last_before)("_mark"),
    )
    return matched_df.filter(f"_side = {left_side}").selectExpr(
        *rows.columns, f"CASE WHEN {time} IS NOT NULL THEN nearest END AS nearest"
    )


def as_of_lookup(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    time: str,
    mark_order: Sequence[str],
) -> DataFrame:
    """Run a backward `as_of_join` against a lookup table that is likely to be small, such as price changes.

    If the measured size of `marks` is within the session's broadcast threshold, matches are found by
    binary search and `rows` is never shuffled. Otherwise, fall back to `as_of_join`.
    """
    marks = _drop_null_keys(marks, keys, mark_order[0])
    row_size_expr = " + ".join(
        f"16 + coalesce(octet_length(CAST({name} AS STRING)), 0)"
        for name in marks.columns
    )
    key_stats_df = marks.groupBy(*keys).agg(
        *to_aliased_columns(marks="count(*)", size=f"sum({row_size_expr})")
    )
    max_rows_per_key, size_bytes = key_stats_df.selectExpr(
        "coalesce(max(marks), 0)", "coalesce(sum(size), 0)"
    ).first()
    if size_bytes > get_broadcast_threshold(rows.sparkSession):
        return as_of_join(rows, marks, keys, time, mark_order)

    entry_expr = (
        f"struct({', '.join(mark_order)}, {_payload_struct_expr(marks, keys)} AS _mark)"
    )
    lookup_df = (
        marks.groupBy(*keys)
        .agg(*to_aliased_columns(_entries=f"sort_array(collect_list({entry_expr}))"))
        .selectExpr(
            *keys, f"_entries.{mark_order[0]} AS _times", "_entries._mark AS _marks"
        )
    )
    indexed_df = count_at_or_below(
        rows.join(F.broadcast(lookup_df), list(keys), "left"),
        "_times",
        time,
        max_rows_per_key,
    )
    return indexed_df.selectExpr(*rows.columns, "get(_marks, _count - 1) AS nearest")


def flag_followed_within(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    time: str,
    right_time_col: str,
    window: timedelta,
) -> DataFrame:
    """Add `followed`: whether `marks` has a record with the same key from `time` to `time + window`, inclusive.

    Timestamps are bucketed into periods of length `window`. Each window then spans the end of one bucket and
    the start of the next, so only the former's latest timestamp and the latter's earliest need checking.
    """
    exploded_df = _drop_null_keys(marks, keys, right_time_col).selectExpr(
        "*", "explode(array(0, 1)) AS _back"
    )
    right_bucketed_df = exploded_df.selectExpr(
        "*", f"{period_number(right_time_col, window)} - _back AS _period"
    )
    bounds_df = aggregate_by_key(
        repartition_by_keys(
            right_bucketed_df, *keys, "_period", expansion=2 * MEMORY_EXPANSION_FACTOR
        ),
        [*keys, "_period"],
        _last=f"max({right_time_col}) FILTER (WHERE _back = 0)",
        _next=f"min({right_time_col}) FILTER (WHERE _back = 1)",
    )
    left_bucketed_df = rows.selectExpr("*", f"{period_number(time, window)} AS _period")
    # Force a sort-merge join: Spark sizes `bounds_df` from a few compressed columns and would broadcast 100x its estimate.
    return left_bucketed_df.join(
        bounds_df.hint("merge"), [*keys, "_period"], "left"
    ).selectExpr(
        *rows.columns,
        f"coalesce(_last >= {time} OR _next <= {add_duration(time, window)}, false) AS followed",
    )


def _drop_null_keys(marks: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    return marks.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, time)))


def _payload_struct_expr(marks: DataFrame, keys: Sequence[str]) -> str:
    return f"struct({', '.join(name for name in marks.columns if name not in keys)})"
