"""Read an extract: a folder of raw datasets stored as Parquet tables, each named `<table>.parquet`.

A bronze zone converted to Parquet can also be used as an extract, so reports can run on a data lake.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmere import schemas
from tillmere.functions.text import empty_as_null
from tillmere.sources import storage

_FIELDS = {
    *schemas.ORDER_FIELDS,
    *schemas.CUSTOMER_FIELDS,
    *schemas.PRODUCT_FIELDS,
    *schemas.EVENT_FIELDS,
}
_BRONZE_TABLE_NAMES = {
    "raw_orders": "orders",
    "raw_customers": "customers",
    "raw_products": "products",
    "web_events": "web_events",
}


def read_delivered(
    spark: SparkSession, path: str, table_schema: StructType
) -> DataFrame:
    """Read a raw Parquet table, converting empty strings in source fields to null to match the CSV reader."""
    select_exprs = (
        f"{empty_as_null(name)} AS {name}" if name in _FIELDS else name
        for name in table_schema.names
    )
    return spark.read.schema(table_schema).parquet(path).selectExpr(*select_exprs)


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    folder: str

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("raw_orders", schemas.LANDED_ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("raw_customers", schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self._read("raw_products", schemas.PRODUCTS)

    @cached_property
    def events(self) -> DataFrame:
        return self._read("web_events", schemas.LANDED_EVENTS)

    @cached_property
    def customer_updates(self) -> DataFrame:
        return self._read("customer_updates", schemas.CUSTOMER_UPDATES)

    @cached_property
    def product_updates(self) -> DataFrame:
        return self._read("product_updates", schemas.PRODUCT_UPDATES)

    @cached_property
    def uploads(self) -> DataFrame:
        return self._read("raw_files", schemas.UPLOADS)

    def path_of(self, table: str) -> str:
        path = f"{self.folder}/{table}.parquet"
        if table in _BRONZE_TABLE_NAMES and not storage.exists(self.spark, path):
            return f"{self.folder}/{_BRONZE_TABLE_NAMES[table]}"
        return path

    def _read(self, table: str, table_schema: StructType) -> DataFrame:
        return read_delivered(self.spark, self.path_of(table), table_schema)
