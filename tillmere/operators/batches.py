"""Batch keys for incoming orders, and synthetic batches for load tests and demos."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmere.functions.columns import with_columns
from tillmere.functions.times import (
    date_partition_values,
    timestamp_literal,
    to_utc_ntz,
    utc_date,
)
from tillmere.functions.typed import read_price
from tillmere.operators.masters import deduplicate_master
from tillmere.operators.ordered import with_row_number
from tillmere.schemas import ORDER_FIELDS
from tillmere.sources.scratch import materialize_measured

# Allowed values for synthetic orders.
GENERATED_CURRENCY = "AUD"
GENERATED_PAYMENT_METHODS = ("card", "paypal")
GENERATED_CHANNELS = ("web", "mobile", "store")
GENERATED_MAX_QUANTITY = 4


def with_batch_keys(df: DataFrame, time_expr: str, index_col: str) -> DataFrame:
    """Add keys derived from a UTC timestamp and the row's index within its batch.

    Adds the `year`, `month` and `day` partition columns, `batch_id` (`yyyyMMddHHmmss`), `batch_order_id`
    and `landed_text`, the ISO 8601 timestamp with fractional seconds only when they are non-zero.
    """
    formatted_df = with_columns(
        df,
        _clock=f"left(CAST({to_utc_ntz(time_expr)} AS STRING), 19)",
        _fraction=f"pmod(unix_micros({time_expr}), 1000000)",
        _index=f"CAST({index_col} AS STRING)",
    )
    keyed_df = with_columns(
        formatted_df,
        **date_partition_values(utc_date(time_expr)),
        batch_id="replace(replace(replace(_clock, '-', ''), ':', ''), ' ', '')",
        landed_text="""concat(
            replace(_clock, ' ', 'T'), if(_fraction = 0, '', '.' || lpad(CAST(_fraction AS STRING), 6, '0')), 'Z')""",
    )
    order_id_expr = (
        "concat('ORD-', batch_id, '-', lpad(_index, greatest(length(_index), 4), '0'))"
    )
    return with_columns(keyed_df, batch_order_id=order_id_expr).drop(
        "_clock", "_fraction", "_index"
    )


def assign_batch_keys(orders_df: DataFrame) -> DataFrame:
    """Group rows that landed in the same second into a batch, number them and add their batch keys."""
    batched_df = orders_df.selectExpr(
        "unix_seconds(landed_at) AS batch", "landed_at", "order_id", "product_id"
    )
    numbered_df = with_row_number(
        batched_df, ["batch"], ["landed_at", "order_id", "product_id"], "batch_index"
    )
    return with_batch_keys(numbered_df, "landed_at", "batch_index").selectExpr(
        "batch_order_id",
        "batch_id",
        "batch_index",
        "year",
        "month",
        "day",
        "landed_text",
        "order_id",
        "product_id",
    )


def generate_synthetic_orders(
    customers_df: DataFrame,
    products_df: DataFrame,
    num_rows: int,
    batch_time: datetime,
    seed: int = 0,
) -> DataFrame:
    """Generate single-line orders as raw strings, sampled uniformly from the master tables at list price.

    Each sampled value comes from a hash of the seed and row number, so the output is deterministic
    regardless of partitioning or retries.
    """
    if num_rows < 1:
        raise ValueError("A batch needs at least one row.")

    def sample_index(field: str, num_choices: int) -> str:
        digest_expr = f"md5(concat('{seed}:{field}:', CAST(id AS STRING)))"
        return f"pmod(CAST(conv(left({digest_expr}, 15), 16, 10) AS BIGINT), {num_choices}) + 1"

    def sample_value(field: str, values: tuple[str, ...]) -> str:
        return f"elt(CAST({sample_index(field, len(values))} AS INT), {', '.join(map(repr, values))})"

    prices_df = deduplicate_master(products_df, "product_id").selectExpr(
        "product_id", f"CAST({read_price('unit_price')} AS STRING) AS unit_price"
    )
    batch_df = customers_df.sparkSession.range(1, num_rows + 1)
    for key, choices_df in (
        ("customer_id", customers_df.select("customer_id").distinct()),
        ("product_id", prices_df),
    ):
        numbered_df, metrics = materialize_measured(
            with_row_number(choices_df.dropna(), [], [key], "pick"), rows="count(*)"
        )
        if not metrics["rows"]:
            raise ValueError(f"The master has no usable {key} to draw from.")
        batch_df = with_columns(batch_df, pick=sample_index(key, metrics["rows"])).join(
            numbered_df, "pick"
        )

    return with_columns(
        with_batch_keys(batch_df, timestamp_literal(batch_time), "id"),
        order_id="batch_order_id",
        order_timestamp="landed_text",
        quantity=f"CAST({sample_index('quantity', GENERATED_MAX_QUANTITY)} AS STRING)",
        currency=repr(GENERATED_CURRENCY),
        payment_method=sample_value("payment_method", GENERATED_PAYMENT_METHODS),
        channel=sample_value("channel", GENERATED_CHANNELS),
    ).selectExpr(*ORDER_FIELDS)
