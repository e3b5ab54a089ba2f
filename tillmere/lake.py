"""Data lake layout: the four zone roots and the paths and tables under them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import StructType

from tillmere import schemas
from tillmere.operators import folds
from tillmere.schemas import DATE_PARTITION_COLUMNS
from tillmere.sources.journal import Journal
from tillmere.sources.tables import Table

ZONES = ("raw", "bronze", "silver", "gold")
BronzeFormat = Literal["csv", "screened", "parquet"]

# Folder in the bronze zone that holds the byte-for-byte copy of the raw zone.
BRONZE_COPY_FOLDER = "bronze_code"


def _table(zone: str, folder: str, schema: StructType, *partition_by: str) -> property:
    return property(
        lambda lake: Table(f"{getattr(lake, zone)}/{folder}", schema, partition_by)
    )


def _journal_property(
    zone: str,
    folder: str,
    schema: StructType,
    partition_by: str,
    merge_fn: Callable = folds.every_entry,
) -> property:
    return property(
        lambda lake: Journal(
            Table(f"{getattr(lake, zone)}/{folder}", schema, (partition_by,)), merge_fn
        )
    )


@dataclass(frozen=True)
class Lake:
    """Data lake configuration. The four zone roots must be paths or URIs accessible to every executor.

    `bronze_format` controls how orders are read from bronze. With `csv`, an invalid header fails the job.
    With `screened`, files with invalid headers and records with the wrong field count are quarantined. With
    `parquet`, batch jobs read the converted tables (validated during conversion) and streams use `screened`.

    Disable `multiline_csv` if no CSV field contains a line break, so that Spark can split very large files.
    With `gzip_files`, the `csv` format also reads bronze files that have an additional `.gz` suffix.

    `key_buckets` is the number of hash partitions for tables keyed by customer, product or order. It must
    not change once those tables exist. Streams compact their tables every `compact_every` micro-batches.
    """

    raw: str
    bronze: str
    silver: str
    gold: str
    bronze_format: BronzeFormat = "csv"
    multiline_csv: bool = True
    key_buckets: int = 16
    compact_every: int = 120
    gzip_files: bool = False

    bronze_orders = _table(
        "bronze", "orders", schemas.BRONZE_ORDERS, *DATE_PARTITION_COLUMNS
    )
    bronze_customers = _table("bronze", "customers", schemas.CUSTOMERS)
    bronze_products = _table("bronze", "products", schemas.PRODUCTS)
    bronze_events = _table(
        "bronze", "web_events", schemas.BRONZE_EVENTS, *DATE_PARTITION_COLUMNS
    )
    compacted_orders = _table(
        "bronze", "orders_by_date", schemas.COMPACTED_ORDERS, "order_date"
    )
    copy_manifest = _table("bronze", "manifests/copy", schemas.STORED_MANIFEST)
    order_quarantine = _table("bronze", "quarantine/orders", schemas.QUARANTINE)
    event_quarantine = _table("bronze", "quarantine/web_events", schemas.QUARANTINE)
    # Customer deletions are stored outside silver so that they persist if silver is dropped and rebuilt.
    removals = _journal_property(
        "bronze",
        "customer_removals",
        schemas.REMOVALS,
        "bucket",
        folds.latest_customers,
    )

    orders_enriched = _table(
        "silver", "orders_enriched", schemas.SILVER_ORDERS, "order_date"
    )
    orders_validated = _table(
        "silver", "orders_enriched_validated", schemas.VALIDATED_ORDERS, "order_date"
    )
    orders_accepted = _table("silver", "orders_accepted", schemas.ACCEPTED_ORDERS)
    orders_rejected = _table("silver", "orders_rejected", schemas.REJECTED_ORDERS)
    latest_order_lines = _journal_property(
        "silver",
        "order_lines_latest",
        schemas.LATEST_ORDER_LINES,
        "bucket",
        folds.latest_order_lines,
    )
    unmerged_order_lines = _table(
        "silver", "order_lines_unmerged", schemas.UNMERGED_ORDER_LINES, "delivery"
    )
    customers = _journal_property(
        "silver",
        "customers",
        schemas.CURRENT_CUSTOMERS,
        "bucket",
        folds.latest_customers,
    )
    customer_history = _table("silver", "customer_history", schemas.CUSTOMER_HISTORY)
    catalogue = _table("silver", "catalogue", schemas.CATALOGUE, "bucket")
    events = _table("silver", "web_events", schemas.SILVER_EVENTS, "event_date")
    events_rejected = _table("silver", "web_events_rejected", schemas.REJECTED_EVENTS)

    daily_sales_summary = _table(
        "gold", "daily_sales_summary", schemas.STORED_SUMMARY, "order_date"
    )
    daily_category_revenue = _table(
        "gold", "daily_category_revenue", schemas.CATEGORY_REVENUE
    )
    customer_value = _table("gold", "customer_value", schemas.CUSTOMER_VALUE)
    daily_sketches = _table("gold", "daily_sketches", schemas.DAILY_SKETCHES)

    # Tables under live/ are written only by streaming jobs, never by batch jobs.
    live_orders = _table(
        "silver", "live/orders_enriched", schemas.SILVER_ORDERS, "order_date"
    )
    live_accepted = _table(
        "silver", "live/orders_accepted", schemas.CHECKED_ORDERS, "batch"
    )
    live_rejected = _table(
        "silver", "live/orders_rejected", schemas.CHECKED_ORDERS, "batch"
    )
    live_events = _journal_property(
        "silver", "live/web_events", schemas.DISTINCT_EVENTS, "event_date"
    )
    live_order_quarantine = _table(
        "silver", "live/quarantine/orders", schemas.QUARANTINE
    )
    live_event_quarantine = _table(
        "silver", "live/quarantine/web_events", schemas.BATCH_QUARANTINE, "batch"
    )
    counted_orders = _journal_property(
        "silver", "live/counted_orders", schemas.COUNTED_ORDERS, "bucket"
    )
    summary_ledger = _journal_property(
        "silver", "live/summary_ledger", schemas.SUMMARY_STATE, "order_date"
    )
    sales_sums = _journal_property(
        "silver", "live/sales_sums", schemas.SALES_SUMS, "order_date", folds.sales_sums
    )
    traffic_ledger = _journal_property(
        "silver", "live/traffic_ledger", schemas.TRAFFIC_STATE, "event_date"
    )
    visit_reach = _journal_property(
        "silver",
        "live/visit_reach",
        schemas.VISIT_DATE_RANGES,
        "year",
        folds.visit_reach,
    )
    cart_ledger = _journal_property(
        "silver", "live/cart_ledger", schemas.CART_STATE, "day"
    )
    live_value = _journal_property(
        "gold",
        "live/customer_value",
        schemas.BUCKETED_VALUE,
        "bucket",
        folds.customer_value,
    )
    hourly_traffic = _journal_property(
        "gold",
        "live/hourly_traffic",
        schemas.HOURLY_TRAFFIC,
        "event_date",
        folds.traffic,
    )
    customer_visits = _journal_property(
        "gold",
        "live/customer_visits",
        schemas.CUSTOMER_VISITS,
        "start_date",
        folds.visits,
    )
    cart_conversions = _journal_property(
        "gold",
        "live/cart_conversions",
        schemas.CART_CONVERSIONS,
        "day",
        folds.earliest_conversions,
    )

    def __post_init__(self) -> None:
        if self.gzip_files and self.bronze_format != "csv":
            raise ValueError("Gzipped files cannot be screened.")

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Create a lake with each of the four zones in a subdirectory of `root`."""
        return cls(*(f"{root.rstrip('/')}/{zone}" for zone in ZONES))

    @property
    def bronze_files(self) -> str:
        return f"{self.bronze}/{BRONZE_COPY_FOLDER}"

    @property
    def summary_export(self) -> str:
        return f"{self.gold}/dashboard/daily_sales_summary_json"

    @property
    def totals_file(self) -> str:
        return f"{self.gold}/dashboard/sales_totals.json"

    def stream_checkpoint(self, stream_name: str) -> str:
        return f"{self.silver}/live/checkpoints/{stream_name}"
