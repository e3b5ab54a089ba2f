"""Build silver lines by casting raw order lines and joining them to customers and products.

Nothing is deduplicated: an id that appears twice in a master table duplicates the matching lines.
A master table is broadcast if it is small enough; otherwise Spark's skew join handling splits hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import with_columns
from tillmere.functions.times import utc_date
from tillmere.functions.typed import (
    Parser,
    parse_column,
    read_flag,
    read_iso_time,
    read_price,
    read_quantity,
)
from tillmere.schemas import SILVER_LINE, VALIDATED_LINE
from tillmere.sources.sizing import with_hash_join_hint, fits_broadcast
from tillmere.sources.tables import gathered_by

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "country",
    "state",
    "loyalty_tier",
)


def cast_orders(
    orders_df: DataFrame, strict: bool = False, read_time: Parser = read_iso_time
) -> DataFrame:
    """Cast the timestamp, quantity and price. Unparseable values become null, or fail the job if `strict`."""
    return with_columns(
        orders_df,
        order_timestamp=parse_column(read_time, "order_timestamp", strict),
        quantity=parse_column(read_quantity, "quantity", strict),
        unit_price=parse_column(read_price, "unit_price", strict),
    )


def cast_products(products_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the product columns and prefix names that collide with order columns. Inactive products are kept."""
    return products_df.selectExpr(
        "product_id",
        "sku",
        "product_name",
        "category",
        f"{parse_column(read_price, 'unit_price', strict)} AS product_unit_price",
        "currency AS product_currency",
        f"{parse_column(read_flag, 'active', strict)} AS product_active",
    )


def with_line_total(typed_orders_df: DataFrame) -> DataFrame:
    """Add `line_total` and prefix the price and currency columns with `order_`."""
    priced_df = with_columns(typed_orders_df, line_total="quantity * unit_price")
    return priced_df.withColumnsRenamed(
        {"unit_price": "order_unit_price", "currency": "order_currency"}
    )


def with_order_date(lines: DataFrame) -> DataFrame:
    """Add the UTC date of the order timestamp, which may differ from the ingestion partition date."""
    return with_columns(lines, order_date=utc_date("order_timestamp"))


def join_customers(lines: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left join the customer attributes; they are null for a missing or unknown id."""
    return lines.join(
        with_hash_join_hint(
            customers_df.selectExpr("customer_id", *CUSTOMER_ATTRIBUTES)
        ),
        "customer_id",
        "left",
    )


def join_products(lines: DataFrame, typed_products: DataFrame) -> DataFrame:
    """Left join the product attributes; they are null for a missing or unknown id."""
    return lines.join(typed_products, "product_id", "left")


def select_silver_columns(joined_df: DataFrame) -> DataFrame:
    return joined_df.selectExpr(*SILVER_LINE.names)


def enrich_orders(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    strict: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Build silver lines from all raw orders, without validation. Supports batch and streaming input.

    With `by_date`, the result is repartitioned by order date, ready for a date-partitioned write.
    """
    lines = join_customers(
        with_line_total(cast_orders(orders_df, strict)), customers_df
    )
    join_fn = _join_products_by_date if by_date else join_products
    return select_silver_columns(join_fn(lines, cast_products(products_df, strict)))


def enrich_accepted(
    accepted_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    by_date: bool = False,
) -> DataFrame:
    """Build validated silver lines from `get_accepted_lines`, flagging unknown products and invalid timestamps."""
    catalogue_df = cast_products(products_df).selectExpr("*", "true AS listed")
    join_fn = _join_products_by_date if by_date else join_products
    joined_df = join_fn(join_customers(accepted_df, customers_df), catalogue_df)
    flagged_df = with_columns(
        joined_df,
        unknown_product="listed IS NULL",
        invalid_timestamp="order_timestamp IS NULL",
    )
    return flagged_df.selectExpr(*VALIDATED_LINE.names)


def _join_products_by_date(lines: DataFrame, typed_products: DataFrame) -> DataFrame:
    """Join products and repartition by order date. Where possible, add columns after the shuffle to keep it small."""
    dated_df = with_order_date(lines)
    if fits_broadcast(typed_products):
        joined_df = join_products(
            gathered_by(dated_df, ["order_date"]), F.broadcast(typed_products)
        )
    else:
        joined_df = gathered_by(join_products(dated_df, typed_products), ["order_date"])
    return with_columns(joined_df, line_total="quantity * order_unit_price")
