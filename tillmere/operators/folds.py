"""Merge functions that reduce each journal's entries to its current state."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import cast_money, to_aliased_columns
from tillmere.operators.keyed import deduplicate_by_key
from tillmere.operators.masters import get_latest_versions
from tillmere.sources.sizing import MEMORY_EXPANSION_FACTOR, repartition_by_keys

# The raw string values of the typed fields break ties between versions of an order line.
_LINE_PRECEDENCE = (
    "landed_at",
    "timestamp_text",
    "customer_id",
    "quantity_text",
    "price_text",
    "currency",
    "payment_method",
    "channel",
)


def _aggregate_by_other_columns(
    entries: DataFrame, /, *sum_cols: str, **agg_exprs: str
) -> DataFrame:
    agg_exprs = {name: f"sum({name})" for name in sum_cols} | agg_exprs
    return entries.groupBy(
        *(name for name in entries.columns if name not in agg_exprs)
    ).agg(*to_aliased_columns(**agg_exprs))


def every_entry(entries: DataFrame) -> DataFrame:
    return entries


def latest_customers(entries: DataFrame) -> DataFrame:
    return get_latest_versions(entries, "customer_id")


def latest_order_lines(entries: DataFrame) -> DataFrame:
    """Return the latest version of each order line. Duplicates are rare, so a pre-shuffle sort would save nothing."""
    keys = ["order_id", "product_id"]
    return deduplicate_by_key(
        repartition_by_keys(entries, *keys, expansion=MEMORY_EXPANSION_FACTOR // 2),
        keys,
        _LINE_PRECEDENCE,
    )


def sales_sums(entries: DataFrame) -> DataFrame:
    count_cols = "order_count", "units_sold", "priced_lines"
    return _aggregate_by_other_columns(
        entries, *count_cols, gross_sales=cast_money("sum(gross_sales)")
    )


def customer_value(entries: DataFrame) -> DataFrame:
    return _aggregate_by_other_columns(
        entries,
        "order_count",
        "units_sold",
        lifetime_value=cast_money("sum(lifetime_value)"),
        first_order_at="min(first_order_at)",
        last_order_at="max(last_order_at)",
    )


def traffic(entries: DataFrame) -> DataFrame:
    return _aggregate_by_other_columns(
        entries, "row_count", "event_count", "session_count"
    )


def visits(entries: DataFrame) -> DataFrame:
    """Sum the counts for each visit, dropping visits retracted by an entry with negated counts."""
    return _aggregate_by_other_columns(entries, "row_count", "cart_rows").filter(
        "row_count <> 0"
    )


def visit_reach(entries: DataFrame) -> DataFrame:
    return _aggregate_by_other_columns(entries, last_day="max(last_day)")


def earliest_conversions(entries: DataFrame) -> DataFrame:
    earliest_expr = "min(struct(ordered_at, order_id))"
    return _aggregate_by_other_columns(
        entries,
        ordered_at=f"{earliest_expr}.ordered_at",
        order_id=f"{earliest_expr}.order_id",
    )
