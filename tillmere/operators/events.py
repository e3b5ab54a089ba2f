"""Clean, deduplicate and enrich raw clickstream events."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import with_columns_no_pushdown, with_columns
from tillmere.functions.text import blank_as_null, page_path, extract_viewed_product_id
from tillmere.functions.times import utc_date
from tillmere.functions.typed import read_time
from tillmere.operators.keyed import deduplicate_by_key
from tillmere.operators.masters import deduplicate_master
from tillmere.schemas import EVENT_FIELDS

# Chronological sort order for the events of a session or customer.
EVENT_ORDER = ("event_time", "event_id")


def with_event_time(events_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        events_df.selectExpr(*EVENT_FIELDS), event_time=read_time("event_timestamp")
    )


def get_rejected_events(events_df: DataFrame) -> DataFrame:
    """Return raw events with a missing id or invalid timestamp, along with the rejection `reasons`."""
    reasons_sql = "if(event_id IS NULL, 'missing_event_id', NULL), if(event_time IS NULL, 'invalid_timestamp', NULL)"
    rejected_df = with_event_time(events_df).filter(
        "event_id IS NULL OR event_time IS NULL"
    )
    return rejected_df.selectExpr(
        *EVENT_FIELDS, f"concat_ws(',', {reasons_sql}) AS reasons"
    )


def clean_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate valid events by id and add `event_time`, `page_path` and `viewed_product`.

    A redelivered event may have a new timestamp, so the earliest record is kept, with ties broken by
    the greatest field values. Blank customer ids become null.
    """
    valid_df = with_event_time(events_df.filter("event_id IS NOT NULL")).filter(
        "event_time IS NOT NULL"
    )
    deduplicated_df = deduplicate_by_key(
        valid_df, ["event_id"], ["-unix_micros(event_time)"]
    )
    normalized_df = with_columns(
        deduplicated_df,
        customer_id=blank_as_null("customer_id"),
        page_path=page_path("page"),
    )
    cleaned_df = with_columns(
        normalized_df,
        viewed_product=extract_viewed_product_id("event_type", "page_path"),
    )
    return cleaned_df.drop("event_timestamp", "page")


def enrich_events(
    cleaned_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Add the event date, the category of the product viewed or added, and the customer's loyalty tier."""
    categories_df = deduplicate_master(products_df, "product_id").select(
        "product_id", "category"
    )
    tiers_df = deduplicate_master(customers_df, "customer_id").select(
        "customer_id", "loyalty_tier"
    )
    dated_df = with_columns(
        cleaned_df,
        event_date=utc_date("event_time"),
        product_id="coalesce(product_id, viewed_product)",
    )
    return (
        dated_df.join(categories_df, "product_id", "left")
        .join(tiers_df, "customer_id", "left")
        .drop("viewed_product")
    )
