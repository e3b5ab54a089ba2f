import pytest

from tests.rows import (
    collect_multiset,
    create_df,
    order,
    write_file,
    write_master_data,
    write_orders,
    parse_utc,
)
from tillmere import Lake, cli, schemas
from tillmere.plans import merges


@pytest.fixture
def tillmere(spark, tmp_path, monkeypatch, capsys):
    """Seed a temporary lake and return a function that runs a CLI command against it and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(command: str, status: int = 0) -> str:
        lake_args = (
            []
            if command.startswith("query")
            else ["--lake", str(tmp_path), "--gold", f"{tmp_path}/published"]
        )
        assert cli.main([*command.format(tmp=tmp_path).split(), *lake_args]) == status
        return capsys.readouterr().out

    write_master_data(f"{tmp_path}/delivered")
    write_orders(
        f"{tmp_path}/delivered",
        "orders",
        order(quantity="1200"),
        order(customer_id=None),
    )
    event = '{"event_id":"E1","event_timestamp":"2025-03-01"}'
    write_file(
        f"{tmp_path}/delivered", "web_events/year=2025/month=03/day=01/a.jsonl", event
    )
    run_cli("upload --folder {tmp}/delivered")
    return run_cli


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(
        *(f"{tmp_path}/{zone}" for zone in ("raw", "bronze", "silver", "published"))
    )


def test_batch_streaming_and_backfill_end_to_end(spark, lake, tillmere):
    assert "orders.csv" in tillmere("inventory") and "|ok" in tillmere("audit-orders")
    tillmere("refresh --processed-at 2025-05-01T06:00:00Z")
    assert "$12,010.00" in tillmere("dashboard")
    assert collect_multiset(lake.daily_sales_summary.read(spark), "processed_at") == {
        (parse_utc("2025-05-01 06:00"),): 1
    }
    tillmere("generate-orders --rows 7")
    tillmere("copy-bronze --only-changed")
    tillmere("stream --jobs gold silver")
    for source in ("silver", "live", "bronze"):
        tillmere(f"backfill --start 2025-03-01 --end 2025-03-02 --lines {source}")
        assert collect_multiset(
            lake.daily_sales_summary.read(spark), "sum(order_count)"
        ) == {(8,): 1}


def test_parquet_bronze_feeds_validation_marts_and_reports(
    spark, lake, tillmere, tmp_path
):
    for command_line in (
        "convert-bronze",
        "build-validated --bronze-format parquet",
        "build-marts",
        "build-events",
    ):
        tillmere(command_line)
    for command in ("compact", "validate-orders", "build-sketches"):
        tillmere(f"{command} --bronze-format parquet")
    for table, expected_count in (
        (lake.compacted_orders, 2),
        (lake.orders_accepted, 1),
        (lake.daily_sketches, 1),
    ):
        assert table.read(spark).count() == expected_count
    assert collect_multiset(
        lake.customer_value.read(spark), "customer_id", "lifetime_value"
    ) == {("C1", 12000): 1}
    assert (
        lake.events.read(spark).count() == lake.orders_rejected.read(spark).count() == 1
    )
    tillmere(
        "query local_day_sales --extract-dir {tmp}/bronze --zone Pacific/Kiritimati --output {tmp}/report"
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/report"), "string(local_date)"
    ) == {("2025-03-02",): 1}


def test_applies_order_product_and_customer_updates(spark, lake, tillmere, tmp_path):
    update_metadata = {"update_id": 1, "changed_at": parse_utc("2025-04-01")}
    for name, schema, row in (
        ("o", schemas.LANDED_ORDERS, order(order_id="O2")),
        (
            "p",
            schemas.PRODUCT_UPDATES,
            {"product_id": "P1", "category": "Tea", **update_metadata},
        ),
        (
            "c",
            schemas.CUSTOMER_UPDATES,
            {"customer_id": "C1", "removed": True, **update_metadata},
        ),
    ):
        create_df(spark, schema, [row]).write.parquet(f"{tmp_path}/{name}")
    for command_line in (
        "land-orders --orders {tmp}/o",
        "copy-bronze",
        "build-silver --strict",
        "build-gold",
    ):
        tillmere(command_line)
    assert "added" in tillmere("restate --updates {tmp}/p")
    tillmere("merge-orders --orders {tmp}/o --delivery monday")
    tillmere("upsert-customers")
    for command in ("upsert-customers", "build-history", "purge"):
        tillmere(command + " --updates {tmp}/c")
    assert collect_multiset(lake.orders_enriched.read(spark), "category", "email") == {
        ("Tea", None): 3
    }
    assert collect_multiset(
        merges.read_current_customers(spark, lake), "customer_id"
    ) == {("C2",): 1}
    assert collect_multiset(
        lake.customer_history.read(spark), "customer_id", "is_current"
    ) == {("C1", False): 1, ("C2", True): 1}
    assert merges.latest_order_lines(spark, lake).count() == 1


def test_failed_copy_reports_file_and_exits_nonzero(lake, tillmere):
    write_file(lake.bronze_files, "products/products.csv/in the way", "")
    assert "products/products.csv" in tillmere("copy-bronze", status=1)


def test_command_requires_all_zone_paths(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build-gold", "--gold", "somewhere"])
    assert "give --lake" in capsys.readouterr().err
