"""Product sales, pricing and returns analytics."""

from pyspark.sql import DataFrame

from tillmere.analytics.sales import REVENUE_AGG
from tillmere.functions.columns import to_aliased_columns, safe_divide, with_columns
from tillmere.functions.times import MIN_TIMESTAMP, month_start, utc_date
from tillmere.functions.typed import read_price, read_time
from tillmere.operators.as_of import as_of_join, as_of_lookup
from tillmere.operators.enrichment import cast_orders, cast_products
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.masters import UPDATE_ORDER, deduplicate_master
from tillmere.operators.ordered import scan, total_after, total_before
from tillmere.operators.summary import ORDER_COUNT
from tillmere.operators.validation import (
    filter_timestamped_lines,
    with_rejection_reasons,
)
from tillmere.sources.scratch import materialize

# A product gets the first class for which higher-ranked products account for less than this percentage of units sold.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def rank_top_products(validated: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per month, category and currency, breaking ties by lowest ID.

    Spark applies the rank limit within each task before shuffling for the window.
    """
    # Wrap the ID in a struct: grouping by the bare ID would force a hot product's lines to stay in
    # a single task of the catalogue join.
    derived_keys = to_aliased_columns(
        order_month=month_start("order_date"), product="struct(product_id)"
    )
    product_sales = (
        filter_timestamped_lines(validated.filter("product_id IS NOT NULL"))
        .groupBy(*derived_keys, "category", "order_currency")
        .agg(
            *to_aliased_columns(units_sold="coalesce(sum(quantity), 0)", **REVENUE_AGG)
        )
        .select("*", "product.product_id")
    )
    partition_keys = ("order_month", "category", "order_currency")
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY revenue DESC, product_id)"
    ranked = product_sales.selectExpr(
        *partition_keys,
        f"{rank_expr} AS sales_rank",
        "product_id",
        "units_sold",
        "revenue",
    )
    return ranked.filter(f"sales_rank <= {top_n}")


def join_list_prices_as_of(
    accepted: DataFrame, products: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """Join each timestamped order line to the catalogue as of its order time and compute the discount.

    The master record applies until a product's first update. The discount is null when the list and
    order currencies differ.
    """
    catalogue_cols = (
        "product_id",
        f"{read_price('unit_price')} AS list_price",
        "currency AS list_currency",
        "category",
    )
    versions = product_updates.selectExpr(*catalogue_cols, *UPDATE_ORDER).union(
        deduplicate_master(products, "product_id").selectExpr(
            *catalogue_cols, MIN_TIMESTAMP, "NULL"
        )
    )
    lines = filter_timestamped_lines(accepted).selectExpr(
        "order_id",
        "product_id",
        "order_timestamp",
        "quantity",
        "order_unit_price",
        "order_currency",
    )
    discount_expr = "quantity * (nearest.list_price - order_unit_price)"
    return as_of_lookup(
        lines, versions, ["product_id"], "order_timestamp", UPDATE_ORDER
    ).selectExpr(
        *lines.columns,
        "nearest.list_price",
        "nearest.list_currency",
        "nearest.category",
        f"CASE WHEN nearest.list_currency = order_currency THEN {discount_expr} END AS discount",
    )


def classify_catalogue_sales(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each catalogue product as `A`, `B`, `C` or `unsold` by cumulative share of units sold."""
    sales = accepted.groupBy("product_id").agg(
        *to_aliased_columns(
            **ORDER_COUNT,
            units_sold="sum(quantity)",
            last_sold_at="max(order_timestamp)",
        )
    )
    catalogue = cast_products(deduplicate_master(products, "product_id")).select(
        "product_id", "category", "product_active"
    )
    product_sales = catalogue.join(sales, "product_id", "left").fillna(
        0, ["order_count", "units_sold"]
    )
    units_expr = "CAST(units_sold AS DECIMAL(20, 0))"
    running_totals = scan(
        product_sales,
        [],
        ["-units_sold", "product_id"],
        ahead=total_before(units_expr),
        behind=total_after(units_expr),
    )
    when_clauses = " ".join(
        f"WHEN ahead * 100 < (ahead + units_sold + behind) * {percent} THEN '{name}'"
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    )
    sales_class_expr = (
        f"CASE WHEN units_sold = 0 THEN 'unsold' {when_clauses} ELSE 'C' END"
    )
    return with_columns(running_totals, sales_class=sales_class_expr).drop(
        "ahead", "behind"
    )


def compute_returns_by_product(orders: DataFrame) -> DataFrame:
    """Compute return volume, return rate and average days to return for each product with returns.

    A return is a line whose only validation failure is a negative quantity. It is matched to the same
    customer's latest purchase of that product at or before the return. Returns without a match are
    counted in `unmatched_returns` and may indicate a missing file or a suspicious refund.
    """
    flagged_lines = with_rejection_reasons(orders.filter("product_id IS NOT NULL"))
    sales_and_returns = flagged_lines.filter(
        "reasons IS NULL OR reasons = 'negative_quantity'"
    )
    join_keys = ["customer_id", "product_id"]
    lines = materialize(
        cast_orders(sales_and_returns, read_time=read_time).select(
            *join_keys, "order_timestamp", "quantity"
        )
    )
    returns = lines.filter("quantity < 0")
    sales = lines.filter("quantity > 0")
    candidate_sales = sales.join(
        aggregate_by_key(returns, join_keys), join_keys, "left_semi"
    ).selectExpr(*join_keys, "order_timestamp AS sold_at")
    days_expr = (
        f"datediff({utc_date('order_timestamp')}, {utc_date('nearest.sold_at')})"
    )
    joined_returns = with_columns(
        as_of_join(returns, candidate_sales, join_keys, "order_timestamp", ["sold_at"]),
        days=days_expr,
    )
    totals = (
        joined_returns.unionByName(sales, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                units_sold="sum(greatest(quantity, 0))",
                units_returned="-sum(least(quantity, 0))",
                return_lines="count_if(quantity < 0)",
                unmatched_returns="count_if(quantity < 0 AND days IS NULL)",
                avg_days_to_return="avg(days)",
            )
        )
    )
    return with_columns(
        totals.filter("return_lines > 0"),
        return_rate=safe_divide("units_returned", "units_sold"),
    )
