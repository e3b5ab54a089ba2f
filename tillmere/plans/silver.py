"""Full rebuilds of the silver tables, preserving earlier PII purges and product updates."""

from pyspark.sql import DataFrame

from tillmere.lake import Lake
from tillmere.operators.enrichment import (
    enrich_accepted,
    enrich_orders,
    with_order_date,
)
from tillmere.operators.events import clean_events, enrich_events, get_rejected_events
from tillmere.operators.masters import customer_history
from tillmere.operators.validation import get_accepted_lines, validate
from tillmere.plans.amendments import apply_product_updates
from tillmere.plans.bronze import Bronze
from tillmere.session import scoped_settings
from tillmere.sources.revisions import finish_revision
from tillmere.sources.sizing import input_split_settings
from tillmere.sources.tables import Table


def build_silver(lake: Lake, bronze: Bronze, strict: bool = False) -> None:
    """Overwrite `orders_enriched` with all bronze order lines, typed, enriched and partitioned by order date.

    Unparseable values become null, or fail the job if `strict` is set.
    """
    finish_revision(bronze.orders.sparkSession, lake.orders_enriched)
    lines_df = enrich_orders(*bronze.amended(lake), strict=strict, by_date=True)
    _replace_lines(lake.orders_enriched, lines_df)


def build_validated_silver(lake: Lake, bronze: Bronze) -> None:
    """Overwrite `lake.orders_validated` with enriched valid lines and `lake.orders_rejected` with the rest."""
    finish_revision(bronze.orders.sparkSession, lake.orders_validated)
    orders_df, customers_df, products_df = bronze.amended(lake)
    lines_df = enrich_accepted(
        get_accepted_lines(orders_df), customers_df, products_df, by_date=True
    )
    _replace_lines(lake.orders_validated, lines_df)
    lake.orders_rejected.replace(validate(bronze.orders).rejected)


def validate_orders(lake: Lake, orders_df: DataFrame) -> None:
    """Overwrite `orders_accepted` and `orders_rejected`, which together hold every input line with its raw values."""
    result = validate(orders_df)
    lake.orders_accepted.replace(result.accepted)
    lake.orders_rejected.replace(result.rejected)


def build_silver_events(
    lake: Lake, events_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> None:
    """Overwrite the silver events table, partitioned by event date, and the rejected events table."""
    lake.events.replace(
        enrich_events(
            clean_events(events_df),
            customers_df,
            apply_product_updates(lake, products_df),
        )
    )
    lake.events_rejected.replace(get_rejected_events(events_df))


def build_customer_history(
    lake: Lake, customers_df: DataFrame, updates_df: DataFrame
) -> None:
    lake.customer_history.replace(customer_history(customers_df, updates_df))


def _replace_lines(table: Table, lines_df: DataFrame) -> None:
    """Overwrite the table with order lines that are already repartitioned by order date."""
    with scoped_settings(lines_df.sparkSession, input_split_settings(lines_df)):
        table.replace(with_order_date(lines_df), gather=False)
