"""Helpers for building test inputs and collecting results. All people and addresses in the tests are fictional."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmere import schemas

ORDER_HEADER = ",".join(schemas.ORDER_FIELDS)
CUSTOMERS_CSV = """customer_id,first_name,last_name,email,country,state,created_at,loyalty_tier
C1,Ana,Kest,ana@shop.test,AU,QLD,2024-01-05T00:00:00Z,gold
C2,Bo,"Orm, Jr",bo@shop.test,NZ,,2024-02-06T00:00:00Z,bronze
"""
PRODUCTS_CSV = """product_id,sku,product_name,category,unit_price,currency,active
P1,K-1,Slim Kettle,Kitchen,40.00,AUD,true
P2,R-2,Twin Rake,Garden,12.50,AUD,false
"""


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(**overrides) -> dict:
    """Return a valid raw order line, with optional field overrides."""
    defaults = (
        "O1",
        "2025-03-01T10:00:00Z",
        "C1",
        "P1",
        "1",
        "10.00",
        "AUD",
        "card",
        "web",
    )
    return {
        **dict(zip(schemas.ORDER_FIELDS, defaults, strict=True)),
        "landed_at": parse_utc("2025-03-02"),
        **overrides,
    }


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_multiset(df: DataFrame, *expressions: str) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return Counter(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def write_file(root: str | Path, path: str, content: str | bytes) -> Path:
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode() if isinstance(content, str) else content)
    return file


def write_master_data(zone: str) -> None:
    write_file(zone, "customers/customers.csv", CUSTOMERS_CSV)
    write_file(zone, "products/products.csv", PRODUCTS_CSV)


def write_orders(
    zone: str, name: str, *orders: dict, folder: str = "year=2025/month=03/day=01"
) -> Path:
    lines = (
        ",".join(row[field] or "" for field in schemas.ORDER_FIELDS) for row in orders
    )
    return write_file(
        zone, f"orders/{folder}/{name}.csv", "\n".join([ORDER_HEADER, *lines, ""])
    )


def read_file_tree(root: str | Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in Path(root).rglob("*")
        if file.is_file()
    }
