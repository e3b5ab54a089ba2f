import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import (
    collect_multiset,
    read_file_tree,
    create_df,
    order,
    write_file,
    write_master_data,
    write_orders,
    parse_utc,
)
from tillmere import schemas
from tillmere.operators.batches import generate_synthetic_orders
from tillmere.plans import bronze, gold, raw, refresh, serving, silver, upkeep
from tillmere.session import scoped_settings
from tillmere.sources.json_files import export_json

ORDERS = [
    order(order_id="O1", quantity="2", unit_price="40.00"),
    order(order_id="O1", quantity="1", unit_price="1.005"),
    order(order_id="O1", product_id="P2", quantity=None),
    order(order_id="O2", customer_id=None, quantity="-1", unit_price="18.00"),
    order(
        order_id="O3",
        customer_id="C9",
        product_id="P9",
        order_timestamp="2025-03-03T04:05:06+10:00",
    ),
    order(order_id="O4", customer_id="C2", order_timestamp="03/02/2025 04:05:06"),
]


@pytest.fixture
def built(spark, lake):
    """Return a lake with the silver and gold layers built from ORDERS."""
    write_master_data(lake.bronze_files)
    write_orders(lake.bronze_files, "orders", *ORDERS)
    silver.build_silver(lake, bronze.load_bronze(spark, lake))
    gold.build_gold(spark, lake)
    return lake


def test_summary_matches_expected_values_after_rerun(spark, built):
    silver.build_silver(built, bronze.load_bronze(spark, built))
    gold.build_gold(spark, built)
    assert collect_multiset(
        gold.read_stored_summary(spark, built).drop("channel", "order_currency")
    ) == {
        (date(2025, 3, 1), "Kitchen", 2, 2, Decimal("63.01"), Decimal("21.003333")): 1,
        (date(2025, 3, 1), "Garden", 1, None, None, None): 1,
        (date(2025, 3, 2), None, 1, 1, 10, 10): 1,
        (None, "Kitchen", 1, 1, 10, 10): 1,
    }
    assert collect_multiset(serving.dashboard_totals(spark, built)) == {
        (Decimal("83.01"), 5, 4, 4): 1
    }


def test_export_is_single_sorted_file_matching_table(spark, built):
    (export_file,) = Path(built.summary_export).glob("part-*")
    records = [json.loads(line) for line in export_file.read_text().splitlines()]
    assert [
        (record.get("order_date", "omitted"), record.get("category", "omitted"))
        for record in records
    ] == [
        ("omitted", "Kitchen"),
        ("2025-03-01", "Garden"),
        ("2025-03-01", "Kitchen"),
        ("2025-03-02", "omitted"),
    ]
    columns = schemas.PUBLISHED_SUMMARY.names
    assert collect_multiset(
        serving.dashboard_feed(spark, built), *columns
    ) == collect_multiset(built.daily_sales_summary.read(spark), *columns)


def test_strict_build_failure_preserves_existing_table(spark, built):
    with pytest.raises(Exception, match="Unreadable order_timestamp: 03/02/2025"):
        silver.build_silver(built, bronze.load_bronze(spark, built), strict=True)
    assert built.orders_enriched.read(spark).count() == len(ORDERS)


def test_gold_build_rejects_partially_written_silver(spark, built):
    write_file(built.orders_enriched.path, "_temporary/0/task/part-0.parquet", "")
    with pytest.raises(RuntimeError, match="unfinished"):
        gold.build_gold(spark, built)


def test_validation_routes_every_line_to_accepted_or_rejected(spark, built):
    silver.validate_orders(built, bronze.read_orders(spark, built))
    assert built.orders_accepted.read(spark).count() == len(ORDERS) - 1
    assert collect_multiset(
        built.orders_rejected.read(spark),
        "quantity",
        "folder_date",
        "source_file",
        "reasons",
    ) == {
        (
            "-1",
            date(2025, 3, 1),
            "orders/year=2025/month=03/day=01/orders.csv",
            "missing_customer,negative_quantity",
        ): 1
    }


def test_backfill_overwrites_and_clears_only_partitions_in_range(spark, built):
    out_of_range_partition = f"{built.daily_sales_summary.path}/order_date=2025-03-01"
    files_before = read_file_tree(out_of_range_partition)
    write_orders(built.bronze_files, "orders", order(order_timestamp="2025-03-03"))
    silver.build_silver(built, bronze.load_bronze(spark, built))
    gold.backfill_gold(
        built, built.orders_enriched.read(spark), date(2025, 3, 2), date(2025, 3, 9)
    )
    assert read_file_tree(out_of_range_partition) == files_before
    expected_dates = {(date(2025, 3, 1),): 2, (date(2025, 3, 3),): 1, (None,): 1}
    assert (
        collect_multiset(gold.read_stored_summary(spark, built), "order_date")
        == expected_dates
    )
    assert (
        collect_multiset(serving.dashboard_feed(spark, built), "order_date")
        == expected_dates
    )


def test_purge_removes_pii_from_all_silver_files(spark, built):
    customer_deletion = {
        "customer_id": "C1",
        "update_id": 1,
        "removed": True,
        "changed_at": parse_utc("2025-04-01"),
    }
    updates_df = create_df(spark, schemas.CUSTOMER_UPDATES, [customer_deletion])
    upkeep.purge_customers(built, updates_df)
    files = map(pq.ParquetFile, Path(built.silver).rglob("*.parquet"))
    emails = [email for file in files for email in file.read()["email"].to_pylist()]
    assert sorted(emails, key=str) == [None] * 5 + ["bo@shop.test"]
    files_after_purge = read_file_tree(built.silver)
    upkeep.purge_customers(built, updates_df)
    assert read_file_tree(built.silver) == files_after_purge


def test_copy_failure_aborts_refresh(spark, lake):
    write_master_data(lake.raw)
    write_orders(lake.raw, "orders", *ORDERS)
    write_file(lake.bronze_files, "products/products.csv/in the way", "")
    with pytest.raises(raw.TransferError):
        refresh.full_refresh(spark, lake)
    assert not Path(lake.silver).exists() and not Path(lake.gold).exists()


def test_compaction_splits_only_partitions_exceeding_file_row_limit(spark, lake):
    orders = [
        order(order_timestamp="2025-03-01", source_file=f"{i}.csv") for i in range(250)
    ]
    orders += [
        order(order_timestamp="02/03/2025 00:00:00", source_file=f"{i}.csv")
        for i in range(100)
    ]
    upkeep.compact_orders(
        lake,
        create_df(spark, schemas.LANDED_ORDERS, orders).repartition(5),
        file_rows=100,
    )
    partition_dirs = Path(lake.compacted_orders.path).glob("order_date=*")
    assert {
        path.name[-2:]: len(list(path.glob("*.parquet"))) for path in partition_dirs
    } == {"01": 3, "02": 1}
    assert lake.compacted_orders.read(spark).count() == 350


def test_compaction_respects_row_limit_when_partition_has_more_files_than_tasks(
    spark, lake
):
    orders = [
        order(order_timestamp="2025-03-01", source_file=f"{i}.csv") for i in range(300)
    ]
    upkeep.compact_orders(
        lake, create_df(spark, schemas.LANDED_ORDERS, orders), file_rows=10
    )
    rows_per_file = [
        count
        for _, count in lake.compacted_orders.read(spark)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert (sum(rows_per_file), max(rows_per_file)) == (300, 10)


def test_missing_export_returns_no_rows_and_zero_totals(spark, lake):
    assert serving.dashboard_report(spark, lake).count() == 0
    assert (
        collect_multiset(serving.dashboard_totals(spark, lake))
        == collect_multiset(serving.published_totals(spark, lake))
        == {(0, 0, 0, 0): 1}
    )


def test_export_reader_loads_only_part_files_in_name_order(spark, lake):
    write_file(
        lake.summary_export,
        "part-2",
        '{"channel":"third","gross_sales":"lots","units_sold":1200}\n' + " " * 999,
    )
    write_file(
        lake.summary_export,
        "part-10",
        '{"channel":"first","gross_sales":2.5}\n\n{"channel":"second"}',
    )
    write_file(lake.summary_export, "notes.txt", "not JSON")
    assert collect_multiset(
        serving.dashboard_report(spark, lake),
        "row_position",
        "channel",
        "units_sold",
        "gross_sales",
    ) == {
        (1, "first", "0", "$2.50"): 1,
        (2, "second", "0", "$0.00"): 1,
        (3, "third", "1,200", "$0.00"): 1,
    }
    write_file(lake.summary_export, "part-2", '{"channel":')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        serving.dashboard_feed(spark, lake).collect()


def test_large_export_is_written_atomically_as_single_sorted_file(spark, lake):
    export_json(
        spark.range(1).toDF("order_count"), lake.summary_export, ["order_count"]
    )
    large_df = spark.range(1_000_000, -1, -1).toDF("order_count")
    observed_sizes = set()
    with ThreadPoolExecutor() as pool:
        export_future = pool.submit(
            export_json, large_df, lake.summary_export, ["order_count"]
        )
        while not export_future.done():
            observed_sizes.add(
                tuple(
                    file.stat().st_size
                    for file in Path(lake.summary_export).glob("part-*")
                )
            )
        export_future.result()
    (file,) = Path(lake.summary_export).iterdir()
    assert observed_sizes <= {(len('{"order_count":0}\n'),), (file.stat().st_size,)}
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        offsets_df = (
            serving.dashboard_feed(spark, lake)
            .groupBy(F.expr("row_position - order_count"))
            .count()
        )
        assert offsets_df.collect() == [(1, 1_000_001)]


def test_export_rejects_directory_with_unexpected_part_files(spark, lake):
    write_file(lake.summary_export, "part-7", "{}")
    with pytest.raises(FileExistsError, match="part-7"):
        export_json(spark.range(1), lake.summary_export, ["id"])


def test_gold_rebuild_refreshes_published_totals(spark, built):
    write_file(built.gold, "dashboard/sales_totals.json", '{"total_sales":1}')
    gold.build_gold(spark, built)
    assert collect_multiset(serving.published_totals(spark, built)) == {
        (Decimal("83.01"), 5, 4, 4): 1
    }


def test_purge_and_restatement_persist_across_rebuilds(spark, lake):
    write_master_data(lake.raw)
    write_orders(lake.raw, "orders", order(), order(customer_id="C2", product_id="P2"))
    refresh.full_refresh(spark, lake)
    update = {
        "update_id": 1,
        "changed_at": parse_utc("2025-04-01"),
        "customer_id": "C1",
        "product_id": "P1",
    }
    upkeep.purge_customers(
        lake, create_df(spark, schemas.CUSTOMER_UPDATES, [update | {"removed": True}])
    )
    product_updates_df = create_df(
        spark, schemas.PRODUCT_UPDATES, [update | {"category": "Tea"}]
    )
    expected = {
        ("C1", None, "gold", "Tea"): 1,
        ("C2", "bo@shop.test", "bronze", "Garden"): 1,
    }
    columns = "customer_id", "email", "loyalty_tier", "category"

    refresh.restate_gold(lake, bronze.load_bronze(spark, lake), product_updates_df)
    assert collect_multiset(lake.orders_enriched.read(spark), *columns) == expected
    refresh.full_refresh(spark, lake)
    silver.build_validated_silver(lake, bronze.load_bronze(spark, lake))
    assert collect_multiset(lake.orders_enriched.read(spark), *columns) == expected
    assert collect_multiset(lake.orders_validated.read(spark), *columns) == expected


def test_generated_orders_have_unique_ids_and_do_not_depend_on_partitioning(
    spark, built
):
    customers_df = bronze.read_customers(spark, built)
    products_df = bronze.read_products(spark, built)
    generated_at = parse_utc("2025-03-09 02:30:00.25")
    batch = collect_multiset(
        generate_synthetic_orders(customers_df, products_df, 10_001, generated_at)
    )
    assert batch == collect_multiset(
        generate_synthetic_orders(
            customers_df.repartition(3),
            products_df.repartition(2),
            10_001,
            generated_at,
        )
    )
    assert {row[0] for row in batch} == {
        f"ORD-20250309023000-{i:04}" for i in range(1, 10_002)
    }
    assert {row[1] for row in batch} == {"2025-03-09T02:30:00.250000Z"}
    assert {(row[3], row[5]) for row in batch} == {("P1", "40.00"), ("P2", "12.50")}
    with pytest.raises(ValueError, match="at least one row"):
        generate_synthetic_orders(customers_df, products_df, 0, generated_at)
