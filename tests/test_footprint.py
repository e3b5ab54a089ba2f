"""Tests for the jobs' shuffles, writes and per-task memory usage."""

import gzip
import json
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rough_extract import write_extract
from tests.rows import (
    collect_multiset,
    order,
    write_file,
    write_master_data,
    write_orders,
    parse_utc,
)
from tillmere import schemas
from tillmere.operators.enrichment import with_order_date
from tillmere.operators.summary import daily_sales_summary
from tillmere.plans import bronze, raw, serving, silver, upkeep
from tillmere.queries import jobs, reports, steps
from tillmere.queries.dataset import Dataset
from tillmere.session import scoped_settings, get_task_slots
from tillmere.sources import file_tasks, landing
from tillmere.sources.extract import read_delivered
from tillmere.sources.sizing import (
    estimate_input_bytes,
    input_split_settings,
    repartition_by_keys,
)
from tillmere.sources.tables import Table
from tillmere.streaming import arrivals, conversions, ledgers, sales

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def extract(tmp_path) -> str:
    """Write an extract with two synthetic customers, two orders and one line with a null order_id."""
    customer_deletion = {
        "customer_id": "C1",
        "update_id": 1,
        "removed": True,
        "changed_at": parse_utc("2025-04-01"),
    }
    return write_extract(
        tmp_path,
        raw_orders=[
            order(folder_date=parse_utc("2025-03-02").date(), **overrides)
            for overrides in (
                {},
                {"product_id": "P2", "customer_id": "C2"},
                {"order_id": "O2", "order_timestamp": "2025-04-02", "channel": "store"},
                {"order_id": None},
            )
        ],
        raw_customers=[
            {"customer_id": key, "email": f"{key}@shop.test"} for key in ("C1", "C2")
        ],
        raw_products=[
            {"product_id": "P1", "category": "Kitchen"},
            {"product_id": "P2", "category": "Garden"},
        ],
        customer_updates=[customer_deletion],
        product_updates=[
            {
                "product_id": "P2",
                "category": "Yard",
                "update_id": 1,
                "changed_at": parse_utc("2025-04-01"),
            }
        ],
    )


@pytest.fixture
def order_copies(spark, extract, tmp_path, monkeypatch):
    """Replicate the orders file to give each core a 32-file split. A task fails if it reads more than two files."""
    file = Path(extract, "raw_orders.parquet")
    copies_dir = tmp_path / "copies"
    num_copies = 32 * get_task_slots(spark)
    copies_dir.mkdir()
    for i in range(num_copies):
        shutil.copy(file, copies_dir / f"{i}.parquet")
    row_limit_check = f"assert_true(monotonically_increasing_id() % {1 << 33} < 8, 'a task read too many lines') IS NULL"
    monkeypatch.setattr(
        Dataset,
        "orders",
        read_delivered(spark, str(copies_dir), schemas.LANDED_ORDERS).filter(
            row_limit_check
        ),
    )
    split_bytes = str(32 * file.stat().st_size)
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield num_copies


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def writes(monkeypatch, plan) -> list[tuple[str, str]]:
    """Capture the directory name and physical plan of every table write."""
    captured = []
    original_overwrite = Table._overwrite

    def record_write(table, df, mode):
        captured.append((Path(table.path).name, plan(df)))
        original_overwrite(table, df, mode)

    monkeypatch.setattr(Table, "_overwrite", record_write)
    return captured


def get_pre_shuffle_plan(plan: str) -> str:
    """Return the operators in the stage that scans the plan's last input."""
    return plan.rpartition("Exchange hashpartitioning")[2]


def joins_products_after_aggregation(plan: str) -> bool:
    post_shuffle_plan, exchange, _ = plan.partition(
        "Exchange hashpartitioning(order_date"
    )
    return bool(exchange) and "BroadcastHashJoin [product_id" in post_shuffle_plan


def test_abandoned_carts_does_not_broadcast_order_lines(spark, extract, plan):
    plan_text = plan(reports.abandoned_carts(spark, extract))
    assert re.findall(r"(\w+Join) .*_period", plan_text) == ["SortMergeJoin"]


def test_partition_count_scales_with_input_size(spark, tmp_path):
    input_dir = str(tmp_path / "100% of the rows")
    spark.range(1_000, numPartitions=1).write.parquet(input_dir)
    input_bytes = estimate_input_bytes(spark.read.parquet(input_dir))
    spark.range(1_000, numPartitions=1).write.parquet(input_dir, mode="append")
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(input_bytes)}
    ):
        assert (
            repartition_by_keys(
                spark.read.parquet(input_dir), "id", expansion=150
            ).rdd.getNumPartitions()
            == 300
        )


def test_region_report_counts_shared_order_once_without_per_customer_aggregation(
    spark, extract, plan
):
    with scoped_settings(spark, NO_BROADCAST):
        regions_df = reports.revenue_by_region_and_tier(spark, extract)
        assert "Aggregate" not in get_pre_shuffle_plan(
            plan(regions_df).partition("Join")[0]
        )
    assert collect_multiset(regions_df, "customer_count", "order_count", "revenue") == {
        (2, 2, 40): 1
    }


def test_rollup_explodes_aggregated_totals_instead_of_ids(spark, extract, plan):
    rollup_df = reports.sales_rollup(spark, extract)
    post_explode_plan, explode_node, _ = plan(rollup_df).partition("Generate explode")
    assert explode_node and not re.search(r"\bid#", post_explode_plan)
    by_category_df = rollup_df.filter("all_months AND all_channels")
    assert collect_multiset(
        by_category_df, "category", "order_count", "customer_count", "revenue"
    ) == {
        (None, 2, 2, 40): 1,
        ("Kitchen", 2, 1, 30): 1,
        ("Garden", 1, 1, 10): 1,
    }


def test_streaming_gold_writes_each_batch_once_with_zstd(
    spark, lake, extract, monkeypatch
):
    monkeypatch.setattr(
        ledgers,
        "materialize_measured",
        lambda *_, **__: pytest.fail("stored a second time"),
    )
    lines_df = with_order_date(Dataset(spark, extract).silver_lines)
    for batch_id in (0, 1):
        sales.add_to_gold(lake, lines_df, batch_id)
    assert collect_multiset(serving.published_totals(spark, lake)) == {(80, 3, 8, 3): 1}
    footers = [
        pq.read_metadata(file)
        for file in Path(lake.summary_ledger.changes.path).rglob("*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.mark.parametrize(("day", "shuffles"), [("id div 6", 0), ("id % 6", 1)])
def test_landing_shuffles_stored_rows_only_if_not_clustered_by_day(
    spark, lake, monkeypatch, day, shuffles
):
    calls = []
    original_repartition = landing.gathered_by
    monkeypatch.setattr(
        landing,
        "gathered_by",
        lambda *args: calls.append(args) or original_repartition(*args),
    )
    field_exprs = (f"string(id) AS {name}" for name in schemas.ORDER_FIELDS)
    orders_df = spark.range(36, numPartitions=6).selectExpr(
        *field_exprs, f"timestamp_seconds(({day}) * 86400) AS landed_at"
    )
    raw.land_orders(lake.raw, orders_df, stored=True)
    assert len(calls) == shuffles
    assert [
        len(file.read_text().splitlines()) for file in Path(lake.raw).rglob("*.csv")
    ] == [7] * 6


def test_purge_does_not_shuffle_order_lines(spark, lake, extract, writes):
    dataset = Dataset(spark, extract)
    silver.build_silver(lake, dataset.bronze)
    writes.clear()
    upkeep.purge_customers(lake, dataset.customer_updates)
    assert "orders_enriched" in dict(writes)
    assert not any("Exchange hashpartitioning" in plan_text for _, plan_text in writes)
    assert collect_multiset(lake.orders_enriched.read(spark), "email") == {
        (None,): 3,
        ("C2@shop.test",): 1,
    }


def test_conversions_prefilter_add_to_cart_lines_before_parsing(
    spark, lake, monkeypatch
):
    original_screen = arrivals.screen_event_lines
    guard_expr = "if(contains(text, 'page_view'), raise_error('parsed a page view'), text) AS text"
    monkeypatch.setattr(
        arrivals,
        "screen_event_lines",
        lambda lines: original_screen(lines.selectExpr(guard_expr, "* EXCEPT (text)")),
    )
    base_event = {
        "event_timestamp": "2025-03-01T09:30:00Z",
        "customer_id": "C1",
        "product_id": "P1",
    }
    event_types = {
        "plain": "add_to_cart",
        "escaped": "add?to?cart",
        "view": "page_view",
        "add_to_cart": "search",
    }
    jsonl = "\n".join(
        json.dumps({"event_id": event_id, "event_type": event_type, **base_event})
        for event_id, event_type in event_types.items()
    )
    write_file(
        lake.bronze_files,
        "web_events/year=2025/month=03/day=01/a.jsonl",
        jsonl.replace("?", r"\u005f"),
    )
    write_orders(lake.bronze_files, "a", order())
    arrivals.run_available_now(spark, lake, conversions.follow_conversions)
    assert collect_multiset(lake.cart_conversions.read(spark), "event_id") == {
        ("plain",): 1,
        ("escaped",): 1,
    }


def test_streaming_silver_does_not_shuffle_product_attributes(spark, lake, plan):
    write_master_data(lake.bronze_files)
    write_orders(lake.bronze_files, "a", order(quantity="3"))
    query = sales.follow_silver(spark, lake)
    query.awaitTermination()
    assert joins_products_after_aggregation(plan(query))
    assert collect_multiset(lake.live_orders.read(spark), "category", "line_total") == {
        ("Kitchen", 30): 1
    }


def test_gzip_files_are_read_only_when_enabled(spark, lake):
    write_master_data(lake.bronze_files)
    file = write_orders(lake.bronze_files, "a", order())
    file.with_name("b.csv.gz").write_bytes(gzip.compress(file.read_bytes()))
    assert bronze.read_orders(spark, lake).count() == 1
    lake = replace(lake, gzip_files=True)
    arrivals.run_available_now(spark, lake, sales.follow_silver)
    assert (
        lake.live_orders.read(spark).count()
        == bronze.read_orders(spark, lake).count()
        == 2
    )
    with pytest.raises(ValueError, match="cannot be screened"):
        replace(lake, bronze_format="screened")


def test_order_merge_does_not_sort_before_shuffle(spark, extract, plan):
    latest_df = jobs.merge_order_corrections(spark, extract)
    assert "Sort" not in get_pre_shuffle_plan(plan(latest_df))
    assert collect_multiset(latest_df, "order_id", "product_id") == {
        ("O1", "P1"): 1,
        ("O1", "P2"): 1,
        ("O2", "P1"): 1,
    }


def test_large_customer_table_uses_shuffled_hash_join(spark, extract, plan):
    with scoped_settings(spark, NO_BROADCAST):
        lines_df = steps.silver_projection(spark, extract)
        assert re.findall(r"(\w+Join) \[customer_id", plan(lines_df)) == [
            "ShuffledHashJoin"
        ]
        assert collect_multiset(lines_df, "email") == {
            ("C1@shop.test",): 3,
            ("C2@shop.test",): 1,
        }


def test_silver_build_does_not_shuffle_product_attributes(spark, extract, writes):
    assert collect_multiset(
        jobs.build_silver(spark, extract), "category", "line_total"
    ) == {("Kitchen", 10): 3, ("Garden", 10): 1}
    assert joins_products_after_aggregation(dict(writes)["orders_enriched"])


def test_validated_build_does_not_shuffle_product_attributes(spark, extract, writes):
    assert collect_multiset(
        jobs.build_silver_validated(spark, extract), "unknown_product", "line_total"
    ) == {(False, 10): 4}
    assert joins_products_after_aggregation(dict(writes)["orders_enriched_validated"])


def test_scorecard_avoids_map_side_aggregation_and_customer_sort(spark, extract, plan):
    with scoped_settings(spark, NO_BROADCAST):
        scorecard_df = reports.daily_quality_scorecard(spark, extract)
        assert "Aggregate" not in get_pre_shuffle_plan(plan(scorecard_df))
        assert "Sort [customer_id" not in plan(scorecard_df)
    assert collect_multiset(
        scorecard_df, "line_count", "repeated_lines", "unknown_customer"
    ) == {(4, 0, 0): 1}


def test_uploads_limit_arrow_batch_size(spark, lake, monkeypatch):
    original_for_each_row = file_tasks.for_each_row

    def checked_for_each_row(*args):
        process_batches = original_for_each_row(*args)

        def check_batch_size(batch):
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return lambda batches: process_batches(map(check_batch_size, batches))

    monkeypatch.setattr(file_tasks, "for_each_row", checked_for_each_row)
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS relative_path",
        "binary(repeat(string(id % 10), 200000)) AS file_bytes",
        "1L AS upload_count",
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        assert collect_multiset(
            raw.store_files(lake.raw, files_df), "status", "size"
        ) == {("uploaded", 200_000): 40}


def test_summary_avoids_map_side_aggregation_of_silver(spark, lake, extract, plan):
    silver.build_silver(lake, Dataset(spark, extract).bronze)
    summary_df = daily_sales_summary(lake.orders_enriched.read(spark))
    assert "Aggregate" not in get_pre_shuffle_plan(plan(summary_df))
    assert collect_multiset(summary_df, "order_count", "units_sold") == {
        (1, 2): 1,
        (1, 1): 2,
    }


def test_restatement_does_not_sort_lines_by_customer(spark, extract, writes):
    with scoped_settings(spark, NO_BROADCAST):
        changes = collect_multiset(
            jobs.restate_gold(spark, extract), "category", "change_kind"
        )
    assert changes == {("Garden", "removed"): 1, ("Yard", "added"): 1}
    assert "Sort [customer_id" not in dict(writes)["orders_enriched"]


def test_restatement_reads_compressed_orders_in_small_splits(
    spark, extract, order_copies
):
    original_conf = spark.conf.getAll
    changes_df = jobs.restate_gold(spark, extract)
    assert collect_multiset(
        changes_df,
        "category",
        "old_order_count",
        "new_order_count",
        "old_units_sold",
        "new_units_sold",
    ) == {
        ("Garden", 1, None, order_copies, None): 1,
        ("Yard", None, 1, None, order_copies): 1,
    }
    assert spark.conf.getAll == original_conf


def test_summary_reads_compressed_orders_in_small_splits(spark, extract, order_copies):
    summary_df = steps.daily_sales_summary(spark, extract)
    assert collect_multiset(summary_df, "order_count", "units_sold") == {
        (1, 2 * order_copies): 1,
        (1, order_copies): 2,
    }


def test_silver_build_reads_compressed_orders_in_small_splits(
    spark, lake, extract, order_copies
):
    silver.build_silver(lake, Dataset(spark, extract).bronze)
    assert collect_multiset(lake.orders_enriched.read(spark), "line_total") == {
        (10,): 4 * order_copies
    }


def test_uncompressed_csv_uses_session_split_size(spark, lake):
    write_orders(lake.bronze_files, "a", order())
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert input_split_settings(bronze.read_orders(spark, lake)) == {}
