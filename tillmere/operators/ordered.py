"""Skew-tolerant running aggregates over ordered rows.

A window function sends all rows for a key to one task, and a hot key (a guest account, a crawler or the
main currency) can account for a third of a table. `scan` range-partitions hot keys into slices at sampled
boundaries, evaluates the window within each slice, and combines the results using one partial aggregate
per slice. Keys that fit in one slice are not split. Sampling affects only the boundaries, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.session import get_task_slots
from tillmere.sources.scratch import materialize_measured

# Session config that overrides the slice size, which is otherwise derived from the row count.
SLICE_ROWS_SETTING = "spark.tillmere.sliceRows"

MIN_SLICE_ROWS = 5_000
MAX_SLICE_ROWS = 2_000_000
# Takes precedence over MAX_SLICE_ROWS to bound the size of both broadcasts in `scan`.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or nearest non-null value over the rows preceding or following the current row."""

    value: str
    is_total: bool
    from_later_rows: bool = False

    def of_slice(self, sort_key: str) -> str:
        if self.is_total:
            return f"sum({self.value})"
        agg_func = "min_by" if self.from_later_rows else "max_by"
        return f"{agg_func}({self.value}, CASE WHEN {self.value} IS NOT NULL THEN {sort_key} END)"

    def over(self, value: str, keys: Sequence[str], order: Sequence[str]) -> str:
        # Reverse the sort to look ahead: Spark recomputes an UNBOUNDED FOLLOWING frame for every row.
        direction = "DESC" if self.from_later_rows else "ASC"
        agg_expr = f"sum({value})" if self.is_total else f"last({value}, true)"
        return f"""{agg_expr} OVER (
            PARTITION BY {", ".join(keys)} ORDER BY {", ".join(f"{name} {direction}" for name in order)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    def combined(self, current_slice: str, other_slices: str) -> str:
        if self.is_total:
            return f"coalesce({current_slice}, 0) + coalesce({other_slices}, 0)"
        return f"coalesce({current_slice}, {other_slices})"


def total_before(value: str) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, is_total=True)


def total_after(value: str) -> RunningAggregate:
    return RunningAggregate(value, is_total=True, from_later_rows=True)


def last_before(value: str) -> RunningAggregate:
    """Select the last non-null value from the preceding rows."""
    return RunningAggregate(value, is_total=False)


def first_after(value: str) -> RunningAggregate:
    return RunningAggregate(value, is_total=False, from_later_rows=True)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by the `order` expressions ascending with nulls first.

    Null keys are grouped like any other value. If `keys` is empty, all rows form one group. Ties are
    broken by a generated row ID.
    """
    indexed_df = rows.selectExpr("*", "monotonically_increasing_id() AS _row")
    materialized_df, metrics = materialize_measured(indexed_df, rows="count(*)")
    order = [*order, "_row"]
    sort_key = f"struct({', '.join(order)})"
    sliced_df = materialized_df.selectExpr(
        "*", f"struct({', '.join(keys) or 0}) AS _key", "0 AS _slice"
    )
    carry_exprs = dict.fromkeys(aggregates, "NULL")

    bounds_df, max_bounds = _compute_slice_boundaries(
        sliced_df, sort_key, metrics["rows"]
    )
    if max_bounds:
        sliced_df = count_at_or_below(
            sliced_df.join(F.broadcast(bounds_df), "_key", "left"),
            "_cuts",
            sort_key,
            max_bounds,
        )
        sliced_df = with_columns(sliced_df, _slice="_count")
        carry_df = (
            sliced_df.filter("_cuts IS NOT NULL")
            .groupBy("_key", "_slice")
            .agg(
                *to_aliased_columns(
                    **{name: agg.of_slice(sort_key) for name, agg in aggregates.items()}
                )
            )
            .selectExpr(
                "_key",
                "_slice",
                *(
                    f"{agg.over(name, ['_key'], ['_slice'])} AS _{name}"
                    for name, agg in aggregates.items()
                ),
            )
        )
        sliced_df = sliced_df.join(F.broadcast(carry_df), ["_key", "_slice"], "left")
        carry_exprs = {name: f"_{name}" for name in aggregates}

    return sliced_df.selectExpr(
        *rows.columns,
        *(
            f"{agg.combined(agg.over(agg.value, [*keys, '_slice'], order), carry_exprs[name])} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_columns(
        scan(rows, keys, order, **{name: total_before("1")}), **{name: f"{name} + 1"}
    )


def count_at_or_below(
    rows: DataFrame, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add `_count`, the number of array elements less than or equal to `value`, using binary search.

    Each step is a separate projection, which keeps the search within whole-stage codegen.
    """
    rows = with_columns(rows, _count="0")
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        is_at_or_below = f"get({sorted_array}, _count + {step - 1}) <= {value}"
        rows = with_columns(rows, _count=f"_count + if({is_at_or_below}, {step}, 0)")
    return rows


def _compute_slice_boundaries(
    rows: DataFrame, sort_key: str, row_count: int
) -> tuple[DataFrame | None, int]:
    """Return sorted boundaries for keys larger than one slice, and the maximum boundary count per key."""
    spark = rows.sparkSession
    default_slice_rows = max(
        MIN_SLICE_ROWS, min(MAX_SLICE_ROWS, row_count // (4 * get_task_slots(spark)))
    )
    slice_rows = max(
        int(spark.conf.get(SLICE_ROWS_SETTING, None) or default_slice_rows),
        row_count // MAX_SLICES,
    )
    if row_count <= slice_rows:
        return None, 0
    step = min(SAMPLES_PER_SLICE, slice_rows)
    bounds_df = (
        rows.sample(step / slice_rows, seed=1)
        .selectExpr("_key", f"{sort_key} AS _cut")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _key ORDER BY _cut) AS _place"
        )
        .filter(f"pmod(_place, {step}) = 0")
        .groupBy("_key")
        .agg(*to_aliased_columns(_cuts="sort_array(collect_list(_cut))"))
    )
    materialized_df, metrics = materialize_measured(
        bounds_df, most="coalesce(max(size(_cuts)), 0)"
    )
    return materialized_df, metrics["most"]
