"""Helpers that create a temporary lake and seed it from an extract, up to a job's input zone."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillmere.functions.times import utc_date
from tillmere.lake import Lake
from tillmere.operators.enrichment import with_order_date
from tillmere.queries.dataset import Dataset
from tillmere.schemas import EVENTS, ORDERS
from tillmere.sources import storage
from tillmere.sources.csv_files import append_dated_csv, replace_csv
from tillmere.sources.json_files import append_dated_json
from tillmere.sources.scratch import create_scratch_folder

NUM_ARRIVAL_BATCHES = 3
# Write options for landing extract rows in a lake from `create_gzip_sandbox`.
GZIP_LANDING_OPTIONS = {
    "stored": True,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}


def create_sandbox(spark: SparkSession, extract_dir: str) -> tuple[Dataset, Lake]:
    """Return the extract's dataset and a new, empty lake in shared scratch storage."""
    lake = Lake.under(create_scratch_folder(spark, "lake"))
    storage.make_folder(spark, lake.raw)
    return Dataset(spark, extract_dir), lake


def create_gzip_sandbox(spark: SparkSession, extract_dir: str) -> tuple[Dataset, Lake]:
    """Create a sandbox whose lake also accepts gzipped files."""
    data, lake = create_sandbox(spark, extract_dir)
    return data, replace(lake, gzip_files=True)


def write_masters(data: Dataset, zone: str) -> None:
    replace_csv(data.customers, f"{zone}/customers")
    replace_csv(data.products, f"{zone}/products")


def write_orders(data: Dataset, zone: str, **options: object) -> str:
    """Write the orders as CSV, partitioned by their original `folder_date`, and return the dataset path."""
    append_dated_csv(data.orders, f"{zone}/orders", ORDERS, "folder_date", **options)
    return f"{zone}/orders"


def land_events(zone: str, events: DataFrame, **options: object) -> None:
    append_dated_json(
        events, f"{zone}/web_events", EVENTS, utc_date("landed_at"), **options
    )


def write_validated_silver(data: Dataset, lake: Lake) -> None:
    lake.orders_validated.replace(with_order_date(data.validated))


def split_into_arrival_batches(
    df: DataFrame, timestamp_col: str = "landed_at", count: int = NUM_ARRIVAL_BATCHES
) -> Iterator[DataFrame]:
    """Split `df` by `timestamp_col` into `count` consecutive batches with roughly equal row counts."""
    percentiles = ", ".join(str(i / count) for i in range(1, count))
    (split_points,) = df.selectExpr(
        f"percentile_approx(unix_micros({timestamp_col}), array({percentiles}), 100)"
    ).first()
    bounds = [None, *(split_points or [0] * (count - 1)), None]
    for lower_bound, upper_bound in pairwise(bounds):
        batch_df = (
            df
            if lower_bound is None
            else df.filter(f"{timestamp_col} > timestamp_micros({lower_bound})")
        )
        yield (
            batch_df
            if upper_bound is None
            else batch_df.filter(f"{timestamp_col} <= timestamp_micros({upper_bound})")
        )
