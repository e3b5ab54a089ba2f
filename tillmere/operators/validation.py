"""Validation rules and type casting that prepare order lines for reporting."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmere.functions.columns import (
    with_columns_no_pushdown,
    to_aliased_columns,
    with_columns,
)
from tillmere.functions.text import is_blank
from tillmere.functions.typed import (
    Parser,
    is_unparseable,
    read_day_first_time,
    read_iso_time,
    read_price,
    read_quantity,
    read_time,
)
from tillmere.operators.enrichment import with_line_total, with_order_date
from tillmere.operators.keyed import flag_unmatched_keys

# Rejection conditions in reporting order; none evaluates to null. Zero or missing quantities,
# missing or negative prices, unknown IDs and unparseable timestamps are all accepted.
RULES = {
    "missing_customer": is_blank("customer_id"),
    "negative_quantity": "coalesce(_quantity < 0, false)",
    "bad_quantity": is_unparseable("quantity", "_quantity"),
    "bad_price": is_unparseable("unit_price", "_price"),
}
IS_REJECTED = f"({' OR '.join(RULES.values())})"

TIME_FORMATS = {"iso": read_iso_time, "day_first": read_day_first_time}


class ValidationResult(NamedTuple):
    """All input rows, split into two disjoint DataFrames with raw values preserved. Rejected rows include `reasons`."""

    accepted: DataFrame
    rejected: DataFrame


def with_numeric_columns(orders_df: DataFrame) -> DataFrame:
    """Add the parsed `_quantity` and `_price` used by the validation rules, keeping the raw columns."""
    return with_columns_no_pushdown(
        orders_df, _quantity=read_quantity("quantity"), _price=read_price("unit_price")
    )


def with_rejection_reasons(
    orders_df: DataFrame, rules: Sequence[str] = tuple(RULES)
) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed rules, or null if all rules pass."""
    reason_exprs = ", ".join(
        f"CASE WHEN {RULES[name]} THEN '{name}' END" for name in rules
    )
    any_failed = " OR ".join(RULES[name] for name in rules)
    needs_numeric_columns = set(rules) != {"missing_customer"}
    return (
        with_numeric_columns(orders_df) if needs_numeric_columns else orders_df
    ).selectExpr(
        *orders_df.columns,
        f"CASE WHEN {any_failed} THEN concat_ws(',', {reason_exprs}) END AS reasons",
    )


def validate(
    orders_df: DataFrame, rules: Sequence[str] = tuple(RULES)
) -> ValidationResult:
    checked_df = with_rejection_reasons(orders_df, rules)
    return ValidationResult(
        checked_df.filter("reasons IS NULL").drop("reasons"),
        checked_df.filter("reasons IS NOT NULL"),
    )


def reject_missing_customer(orders_df: DataFrame) -> ValidationResult:
    return validate(orders_df, ["missing_customer"])


def reject_negative_quantity(orders_df: DataFrame) -> ValidationResult:
    return validate(orders_df, ["negative_quantity"])


def flag_unknown_products(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add `unknown_product`, true when the product ID is null or not in the catalogue. No rows are dropped."""
    return flag_unmatched_keys(orders_df, products_df, "product_id", "unknown_product")


def standardize_timestamps(
    df: DataFrame, column: str, formats: Mapping[str, Parser] = TIME_FORMATS
) -> DataFrame:
    """Parse a string column, adding `standard_time` (UTC), the first matching `time_format` and `invalid_timestamp`."""
    df = with_columns(df, standard_time="NULL", time_format="NULL")
    for name, parser in formats.items():
        df = with_columns(
            df, standard_time=f"coalesce(standard_time, {parser(column)})"
        )
        df = with_columns(
            df,
            time_format=f"coalesce(time_format, if(standard_time IS NULL, NULL, '{name}'))",
        )
    return with_columns(df, invalid_timestamp="standard_time IS NULL")


def get_accepted_lines(orders_df: DataFrame) -> DataFrame:
    """Return valid order lines with typed columns and line totals. Day-first timestamps are supported."""
    valid_df = with_numeric_columns(orders_df).filter(f"NOT {IS_REJECTED}")
    typed_df = with_columns(
        valid_df,
        order_timestamp=read_time("order_timestamp"),
        quantity="_quantity",
        unit_price="_price",
    )
    return with_line_total(typed_df.drop("_quantity", "_price"))


def filter_timestamped_lines(lines_df: DataFrame) -> DataFrame:
    """Keep typed order lines with a non-null timestamp and add `order_date`."""
    timestamped_df = with_columns_no_pushdown(lines_df, _time="order_timestamp").filter(
        "_time IS NOT NULL"
    )
    return with_order_date(
        with_columns(timestamped_df, order_timestamp="_time").drop("_time")
    )


def aggregate_purchases(accepted_df: DataFrame, **measures: str) -> DataFrame:
    """Aggregate to one row per customer and order, with the earliest line timestamp as `purchased_at`."""
    return (
        filter_timestamped_lines(accepted_df.filter("order_id IS NOT NULL"))
        .groupBy("customer_id", "order_id")
        .agg(*to_aliased_columns(purchased_at="min(order_timestamp)", **measures))
    )
