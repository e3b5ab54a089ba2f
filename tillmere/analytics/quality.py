"""Data quality reports for source data and reconciliation across lake zones."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillmere.functions.columns import (
    cast_money,
    cast_money_or_zero,
    to_aliased_columns,
    safe_divide,
    with_columns,
)
from tillmere.functions.text import is_blank
from tillmere.functions.times import utc_date
from tillmere.functions.typed import read_flag, read_price, read_quantity, read_time
from tillmere.operators.keyed import flag_unmatched_keys
from tillmere.operators.validation import (
    IS_REJECTED,
    RULES,
    flag_unknown_products,
    with_numeric_columns,
)
from tillmere.schemas import ORDER_FIELDS
from tillmere.sources.sizing import repartition_by_keys

# Typed fields, grouped by the function that parses them.
FIELDS_BY_PARSER = {
    read_time: ("order_timestamp", "created_at", "event_timestamp"),
    read_quantity: ("quantity",),
    read_price: ("unit_price",),
    read_flag: ("active",),
}
DEFECT_TYPES = (
    "missing_customer",
    "unknown_customer",
    "unknown_product",
    "negative_quantity",
    "unreadable_number",
    "invalid_timestamp",
)


def union_dataset_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-dataset reports that share a schema, prepending a `dataset` name column."""
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS dataset", "*") for name, df in reports.items()),
    )


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile string columns in one scan: null, padded, distinct and unparseable counts, and maximum length.

    Values are counted first so that each distinct value is checked only once.
    """
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(fields)})) AS (field, value)"
    )
    value_counts = unpivoted.groupBy("field", "value").agg(
        *to_aliased_columns(copies="count(*)")
    )
    field_placeholders = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "CAST(id AS INT)", "NULL", "0L"
    )
    parse_failure_clauses = " ".join(
        f"WHEN {fields.index(name)} THEN if(value IS NOT NULL AND {parser('value')} IS NULL, copies, 0)"
        for parser, names in FIELDS_BY_PARSER.items()
        for name in names
        if name in fields
    )
    return (
        value_counts.union(field_placeholders)
        .groupBy(
            *to_aliased_columns(
                column_name=f"elt(field + 1, {', '.join(map(repr, fields))})"
            )
        )
        .agg(
            *to_aliased_columns(
                row_count="sum(copies)",
                null_count="sum(if(value IS NULL, copies, 0))",
                padded_count="sum(if(value <> trim(value), copies, 0))",
                distinct_count="count(value)",
                max_length="max(length(value))",
                unreadable_count=(
                    f"sum(CASE field {parse_failure_clauses} END)"
                    if parse_failure_clauses
                    else "CAST(NULL AS BIGINT)"
                ),
            )
        )
    )


def find_orphan_keys(df: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys in date-partitioned data with no master record. `masters` maps key columns to master tables."""
    stack_args = ", ".join(f"'{key}', {key}" for key in masters)
    referenced_keys = (
        df.selectExpr(
            "folder_date",
            f"stack({len(masters)}, {stack_args}) AS (key_name, key_value)",
        )
        .filter(f"NOT {is_blank('key_value')}")
        .groupBy("key_name", "key_value")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                first_folder_date="min(folder_date)",
                last_folder_date="max(folder_date)",
            )
        )
    )
    master_keys = (
        master.selectExpr(f"'{key}' AS key_name", f"{key} AS key_value")
        for key, master in masters.items()
    )
    return referenced_keys.join(
        reduce(DataFrame.union, master_keys).distinct(),
        ["key_name", "key_value"],
        "left_anti",
    )


def find_duplicate_master_keys(
    master: DataFrame, key: str, orders: DataFrame
) -> DataFrame:
    """Find duplicate keys in a master table and count the silver lines each adds through join fan-out."""
    versions = (
        master.filter(f"{key} IS NOT NULL")
        .groupBy(*master.columns)
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    key_counts = versions.groupBy(key).agg(
        *to_aliased_columns(master_rows="sum(copies)", distinct_rows="count(*)")
    )
    line_counts = orders.groupBy(key).agg(*to_aliased_columns(lines="count(*)"))
    return (
        key_counts.filter("master_rows > 1")
        .join(line_counts, key, "left")
        .selectExpr(
            f"{key} AS key_value",
            "master_rows",
            "distinct_rows",
            "coalesce(lines, 0) AS order_lines",
            "coalesce(lines, 0) * (master_rows - 1) AS extra_lines",
        )
    )


def build_daily_scorecard(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count defects by type for each date partition. A line can have multiple defects.

    Among identical lines, one in the earliest partition is the original and the rest count as duplicates.
    """
    row_checks = {
        "missing_customer": RULES["missing_customer"],
        "negative_quantity": RULES["negative_quantity"],
        "unreadable_number": f"{RULES['bad_quantity']} OR {RULES['bad_price']}",
        "invalid_timestamp": f"{read_time('order_timestamp')} IS NULL",
        "rejected": IS_REJECTED,
    }
    flags = with_numeric_columns(orders).select(
        "folder_date", "customer_id", "product_id", *to_aliased_columns(**row_checks)
    )
    flags = flag_unknown_products(
        flag_unmatched_keys(flags, customers, "customer_id", "unlisted"), products
    )
    flags = with_columns(flags, unknown_customer="unlisted AND NOT missing_customer")
    defect_counts = flags.groupBy("folder_date").agg(
        *to_aliased_columns(
            line_count="count(*)",
            **{name: f"count_if({name})" for name in (*DEFECT_TYPES, "rejected")},
        )
    )
    first_seen = (
        repartition_by_keys(orders, *ORDER_FIELDS)
        .groupBy(*ORDER_FIELDS)
        .agg(*to_aliased_columns(folder_date="min(folder_date)"))
    )
    first_seen_counts = first_seen.groupBy("folder_date").agg(
        *to_aliased_columns(originals="count(*)")
    )
    return with_columns(
        defect_counts.join(first_seen_counts, "folder_date", "left"),
        repeated_lines="line_count - coalesce(originals, 0)",
        reject_rate=safe_divide("rejected", "line_count"),
    ).drop("rejected", "originals")


def compute_arrival_lags(df: DataFrame, raw_timestamp_col: str) -> DataFrame:
    """Count rows by days from event date to landing date, with the cumulative share of timestamped rows."""
    dates = df.selectExpr(
        f"{utc_date(read_time(raw_timestamp_col))} AS day",
        f"{utc_date('landed_at')} AS landed",
    )
    daily_counts = dates.groupBy("day", "landed").agg(
        *to_aliased_columns(rows="count(*)")
    )
    lag_counts = daily_counts.groupBy(
        *to_aliased_columns(lag_days="datediff(landed, day)")
    ).agg(*to_aliased_columns(row_count="sum(rows)", dates_touched="count(day)"))
    # The window input is already aggregated to one row per lag.
    share_expr = safe_divide(
        "sum(row_count) OVER (PARTITION BY lag_days IS NULL ORDER BY lag_days)",
        "sum(row_count) OVER (PARTITION BY lag_days IS NULL)",
    )
    return with_columns(
        lag_counts,
        cumulative_share=f"CASE WHEN lag_days IS NOT NULL THEN {share_expr} END",
    )


def reconcile_zones(
    orders: DataFrame, validated: DataFrame, category_revenue: DataFrame
) -> DataFrame:
    """Reconcile line counts and revenue per day and currency across the raw, validation, silver and gold stages.

    `join_inflation` is the extra silver revenue caused by join fan-out on duplicate master keys.
    """
    group_keys = ("order_date", "order_currency")
    raw_totals = (
        with_columns(with_numeric_columns(orders), rejected=IS_REJECTED)
        .groupBy(
            *to_aliased_columns(
                order_date=utc_date(read_time("order_timestamp")),
                order_currency="currency",
            )
        )
        .agg(
            *to_aliased_columns(
                raw="count(*)",
                rejected="count_if(rejected)",
                accepted="sum(if(rejected, 0, _quantity * _price))",
            )
        )
    )
    silver_totals = validated.groupBy(*group_keys).agg(
        *to_aliased_columns(enriched="count(*)", silver="sum(line_total)")
    )
    gold_totals = category_revenue.selectExpr(*group_keys, "revenue AS gold")
    stages = raw_totals.unionByName(
        silver_totals, allowMissingColumns=True
    ).unionByName(gold_totals, allowMissingColumns=True)
    totals = stages.groupBy(*group_keys).agg(
        *to_aliased_columns(
            raw_lines="coalesce(sum(raw), 0)",
            rejected_lines="coalesce(sum(rejected), 0)",
            accepted_lines="coalesce(sum(raw - rejected), 0)",
            silver_lines="coalesce(sum(enriched), 0)",
            accepted_revenue=cast_money_or_zero("sum(accepted)"),
            silver_revenue=cast_money_or_zero("sum(silver)"),
            gold_revenue=cast_money_or_zero("sum(gold)"),
        )
    )
    return with_columns(
        totals, join_inflation=cast_money("silver_revenue - accepted_revenue")
    )
