from pathlib import Path

import pytest

from tests.rows import collect_multiset, read_file_tree, create_df, order, parse_utc
from tillmere import schemas
from tillmere.plans import merges
from tillmere.sources import storage
from tillmere.sources.revisions import merge_rows
from tillmere.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillmere.sources.tables import Table

COUNTS_SCHEMA = schemas.schema(total=schemas.LONG, bucket=schemas.INT)


class SimulatedFailure(Exception):
    pass


def add(spark, table: Table, amount: int, revision: str) -> None:
    increments_df = create_df(spark, COUNTS_SCHEMA, [(amount, 1), (amount, None)])
    merge_rows(
        table,
        increments_df,
        lambda df: df.groupBy("bucket").sum("total").toDF("bucket", "total"),
        revision,
    )


@pytest.mark.parametrize("moment", ["staged", "overwriting", "published"])
def test_revision_is_applied_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, moment
):
    table = Table(str(tmp_path / "counts"), COUNTS_SCHEMA, ("bucket",))
    add(spark, table, 1, "first")
    original_write_marker = storage.write_note
    original_replace_partitions = Table.replace_partitions

    def simulate_partial_marker_write(spark, path, text):
        should_fail = path.endswith(moment)
        original_write_marker(spark, path, text[:3] if should_fail else text)
        if should_fail:
            raise SimulatedFailure

    def clear_partitions_and_fail(self, df, partitions):
        original_replace_partitions(self, df.filter("false"), partitions)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(storage, "write_note", simulate_partial_marker_write)
        if moment == "overwriting":
            patch.setattr(Table, "replace_partitions", clear_partitions_and_fail)
        add(spark, table, 10, "second")
    add(spark, table, 10, "second")
    add(spark, table, 10, "second")
    assert collect_multiset(table.read(spark)) == {(11, 1): 1, (11, None): 1}


def test_correction_updates_order_line_regardless_of_batch_order(spark, lake):
    first_batch = [order(), order(product_id=None)]
    second_batch = [
        order(
            order_timestamp="2025-03-05",
            quantity="4",
            landed_at=parse_utc("2025-03-09"),
        ),
        order(quantity="-9", landed_at=parse_utc("2025-03-10")),
    ]
    for name, batch in [
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        merges.merge_order_lines(
            lake, create_df(spark, schemas.LANDED_ORDERS, batch), name
        )
    assert collect_multiset(
        merges.latest_order_lines(spark, lake), "order_timestamp", "quantity"
    ) == {(parse_utc("2025-03-05"), 4): 1}
    assert collect_multiset(
        lake.unmerged_order_lines.read(spark), "delivery", "reasons"
    ) == {
        ("first", "missing_key"): 1,
        ("second", "negative_quantity"): 1,
    }


def test_late_arriving_update_does_not_restore_deleted_customer(spark, lake):
    customer_deletion = {
        "update_id": 1,
        "removed": True,
        "changed_at": parse_utc("2025-03-05"),
    }
    late_update = {
        "update_id": 2,
        "removed": False,
        "changed_at": parse_utc("2025-03-01"),
    }
    for update in (customer_deletion, late_update):
        row = {"customer_id": "C1", "email": "ana@shop.test", **update}
        merges.upsert_customers(lake, create_df(spark, schemas.CUSTOMER_UPDATES, [row]))
    assert merges.read_current_customers(spark, lake).count() == 0
    assert collect_multiset(lake.customers.read(spark), "customer_id", "email") == {
        ("C1", None): 1
    }


def test_upserts_preserve_base_files_and_interrupted_compaction_recovers(
    spark, lake, monkeypatch
):
    def upsert_batch(count: int, tier: str, **update_fields) -> None:
        rows = [
            {"customer_id": f"C{i}", "loyalty_tier": tier, **update_fields}
            for i in range(count)
        ]
        merges.upsert_customers(lake, create_df(spark, schemas.CUSTOMER_UPDATES, rows))

    def count_by_tier():
        return collect_multiset(
            merges.read_current_customers(spark, lake), "loyalty_tier"
        )

    def simulate_failure(*_):
        raise SimulatedFailure

    upsert_batch(2_000, "bronze")
    merges.compact_merged(spark, lake)
    files_before = read_file_tree(lake.customers.base.path)
    upsert_batch(100, "gold", update_id=1, changed_at=parse_utc("2025-03-01"))
    assert read_file_tree(lake.customers.base.path) == files_before
    assert count_by_tier() == {("bronze",): 1_900, ("gold",): 100}

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "replace_partitions", simulate_failure)
        merges.compact_merged(spark, lake)
    with pytest.raises(RuntimeError, match="unfinished revision"):
        count_by_tier()
    upsert_batch(10, "silver", update_id=2, changed_at=parse_utc("2025-03-02"))
    merges.compact_merged(spark, lake)
    assert count_by_tier() == {("bronze",): 1_900, ("gold",): 90, ("silver",): 10}
    assert lake.customers.entries(spark).count() == 2_000


def test_catalogue_reload_preserves_updates_and_adds_no_rows(spark, lake):
    products_df = create_df(
        spark,
        schemas.PRODUCTS,
        [{"product_id": key, "category": "Old"} for key in ("P1", "P2") * 2],
    )
    update = {
        "product_id": "P1",
        "category": "New",
        "update_id": 1,
        "changed_at": parse_utc("2025-03-01"),
    }
    for batch_df in (
        products_df,
        create_df(spark, schemas.PRODUCT_UPDATES, [update]),
        products_df,
    ):
        merges.upsert_products(lake, batch_df)
    assert collect_multiset(
        merges.read_current_catalogue(spark, lake), "product_id", "category"
    ) == {("P1", "New"): 1, ("P2", "Old"): 2}


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
        assert storage.exists(spark, scoped_dir)
    assert not storage.exists(spark, scoped_dir)
    assert outer_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scoped_dir).parent == Path(checkpoint_dir)
