"""Schemas for the source datasets and lake tables.

Source fields are always read as strings and cast in a later step, so that invalid values can be
quarantined in their original form. Partition columns come last in a table's schema.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(31, 2)


def schema(base: Iterable[StructField] = (), /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, followed by `columns` as nullable fields."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


def string_schema(names: Iterable[str]) -> StructType:
    return schema(**dict.fromkeys(names, STRING))


# Field names of the source files, in file order.
ORDER_FIELDS = (
    "order_id",
    "order_timestamp",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "currency",
    "payment_method",
    "channel",
)
CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "state",
    "created_at",
    "loyalty_tier",
)
PRODUCT_FIELDS = (
    "product_id",
    "sku",
    "product_name",
    "category",
    "unit_price",
    "currency",
    "active",
)
EVENT_FIELDS = (
    "event_id",
    "event_timestamp",
    "customer_id",
    "session_id",
    "event_type",
    "page",
    "product_id",
    "search_term",
    "device",
    "utm_source",
)
DATE_PARTITION_COLUMNS = ("year", "month", "day")

ORDERS = string_schema(ORDER_FIELDS)
CUSTOMERS = string_schema(CUSTOMER_FIELDS)
PRODUCTS = string_schema(PRODUCT_FIELDS)
EVENTS = string_schema(EVENT_FIELDS)

# Source rows with ingestion metadata.
LANDED_ORDERS = schema(
    ORDERS, folder_date=DATE, source_file=STRING, landed_at=TIMESTAMP
)
LANDED_EVENTS = schema(EVENTS, folder_date=DATE, landed_at=TIMESTAMP)
CUSTOMER_UPDATES = schema(
    CUSTOMERS,
    update_id=LONG,
    removed=BOOLEAN,
    changed_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)
PRODUCT_UPDATES = schema(
    PRODUCTS, update_id=LONG, changed_at=TIMESTAMP, landed_at=TIMESTAMP
)
UPLOADS = schema(
    upload_id=LONG, file_path=STRING, uploaded_at=TIMESTAMP, file_bytes=BINARY
)

# Bronze.
BRONZE_ORDERS = schema(LANDED_ORDERS, year=INT, month=INT, day=INT)
BRONZE_EVENTS = schema(LANDED_EVENTS, source_file=STRING, year=INT, month=INT, day=INT)
QUARANTINE = schema(source_file=STRING, reason=STRING, text=STRING)
BATCH_QUARANTINE = schema(QUARANTINE, batch=LONG)
COPY_MANIFEST = schema(
    relative_path=STRING,
    target_path=STRING,
    size=LONG,
    sha256=STRING,
    status=STRING,
    error=STRING,
)
STORED_MANIFEST = schema(COPY_MANIFEST, source_modified=LONG, target_modified=LONG)
COMPACTED_ORDERS = schema(ORDERS, folder_date=DATE, order_date=DATE)

# Silver.
SILVER_LINE = schema(
    order_id=STRING,
    order_timestamp=TIMESTAMP,
    customer_id=STRING,
    product_id=STRING,
    quantity=INT,
    order_unit_price=PRICE,
    line_total=DecimalType(21, 2),
    order_currency=STRING,
    payment_method=STRING,
    channel=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    country=STRING,
    state=STRING,
    loyalty_tier=STRING,
    sku=STRING,
    product_name=STRING,
    category=STRING,
    product_unit_price=PRICE,
    product_currency=STRING,
    product_active=BOOLEAN,
)
VALIDATED_LINE = schema(SILVER_LINE, unknown_product=BOOLEAN, invalid_timestamp=BOOLEAN)
SILVER_ORDERS = schema(SILVER_LINE, order_date=DATE)
VALIDATED_ORDERS = schema(VALIDATED_LINE, order_date=DATE)
ACCEPTED_ORDERS = schema(ORDERS, folder_date=DATE, source_file=STRING)
REJECTED_ORDERS = schema(ACCEPTED_ORDERS, reasons=STRING)
CHECKED_ORDERS = schema(
    ORDERS,
    reasons=STRING,
    unknown_product=BOOLEAN,
    invalid_timestamp=BOOLEAN,
    batch=LONG,
)
LATEST_ORDER_LINES = schema(
    order_id=STRING,
    product_id=STRING,
    order_timestamp=TIMESTAMP,
    customer_id=STRING,
    quantity=INT,
    unit_price=PRICE,
    currency=STRING,
    payment_method=STRING,
    channel=STRING,
    landed_at=TIMESTAMP,
    timestamp_text=STRING,
    quantity_text=STRING,
    price_text=STRING,
    bucket=INT,
)
UNMERGED_ORDER_LINES = schema(
    ORDERS, landed_at=TIMESTAMP, reasons=STRING, delivery=STRING
)
CURRENT_CUSTOMERS = schema(
    CUSTOMERS, changed_at=TIMESTAMP, update_id=LONG, removed=BOOLEAN, bucket=INT
)
REMOVALS = schema(
    customer_id=STRING,
    changed_at=TIMESTAMP,
    update_id=LONG,
    removed=BOOLEAN,
    bucket=INT,
)
CATALOGUE = schema(PRODUCTS, changed_at=TIMESTAMP, update_id=LONG, bucket=INT)
CUSTOMER_HISTORY = schema(
    customer_id=STRING,
    version_number=INT,
    country=STRING,
    state=STRING,
    loyalty_tier=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)
SILVER_EVENTS = schema(
    event_id=STRING,
    event_time=TIMESTAMP,
    customer_id=STRING,
    session_id=STRING,
    event_type=STRING,
    page_path=STRING,
    product_id=STRING,
    search_term=STRING,
    device=STRING,
    utm_source=STRING,
    category=STRING,
    loyalty_tier=STRING,
    event_date=DATE,
)
REJECTED_EVENTS = schema(EVENTS, reasons=STRING)
DISTINCT_EVENTS = schema(EVENTS, event_date=DATE)

# Streaming state persisted across batches.
COUNTED_ORDERS = schema(
    customer_id=STRING, order_currency=STRING, order_id=STRING, bucket=INT
)
SUMMARY_STATE = schema(
    channel=STRING,
    category=STRING,
    order_currency=STRING,
    order_id=STRING,
    order_date=DATE,
)
SALES_SUMS = schema(
    channel=STRING,
    category=STRING,
    order_currency=STRING,
    order_count=LONG,
    units_sold=LONG,
    gross_sales=MONEY,
    priced_lines=LONG,
    order_date=DATE,
)
TRAFFIC_STATE = schema(
    hour=LONG,
    event_type=STRING,
    device=STRING,
    is_session=BOOLEAN,
    id=STRING,
    event_date=DATE,
)
VISIT_DATE_RANGES = schema(start_date=DATE, last_day=DATE, year=INT)
CART_STATE = schema(
    is_addition=BOOLEAN,
    record_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    happened_at=TIMESTAMP,
    day=DATE,
)

# Gold.
SALES_MEASURES = schema(
    order_count=LONG,
    units_sold=LONG,
    gross_sales=MONEY,
    avg_line_total=DecimalType(25, 6),
)
SUMMARY_DIMENSIONS = schema(channel=STRING, category=STRING, order_currency=STRING)
PUBLISHED_SUMMARY = schema(
    [*schema(order_date=DATE), *SUMMARY_DIMENSIONS, *SALES_MEASURES],
    processed_at=TIMESTAMP,
)
STORED_SUMMARY = schema(
    [*SUMMARY_DIMENSIONS, *SALES_MEASURES], processed_at=TIMESTAMP, order_date=DATE
)
SALES_TOTALS = schema(
    total_sales=DecimalType(38, 2), total_orders=LONG, total_units=LONG, gold_rows=LONG
)
CATEGORY_REVENUE = schema(
    order_date=DATE, category=STRING, order_currency=STRING, revenue=MONEY
)
CUSTOMER_VALUE = schema(
    customer_id=STRING,
    order_currency=STRING,
    order_count=LONG,
    units_sold=LONG,
    lifetime_value=MONEY,
    first_order_at=TIMESTAMP,
    last_order_at=TIMESTAMP,
)
BUCKETED_VALUE = schema(CUSTOMER_VALUE, bucket=INT)
HOURLY_TRAFFIC = schema(
    hour_start=TIMESTAMP,
    event_type=STRING,
    device=STRING,
    row_count=LONG,
    event_count=LONG,
    session_count=LONG,
    event_date=DATE,
)
CUSTOMER_VISITS = schema(
    customer_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    row_count=LONG,
    cart_rows=LONG,
    start_date=DATE,
)
CART_CONVERSIONS = schema(
    event_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    added_at=TIMESTAMP,
    order_id=STRING,
    ordered_at=TIMESTAMP,
    day=DATE,
)
DAILY_SKETCHES = schema(
    order_date=DATE,
    channel=STRING,
    line_count=LONG,
    order_sketch=BINARY,
    customer_sketch=BINARY,
)
