import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from tests.duck import assert_matches_sql
from tests.rows import (
    ORDER_HEADER,
    collect_multiset,
    read_file_tree,
    create_df,
    order,
    write_file,
    write_orders,
    parse_utc,
)
from tillmere import schemas
from tillmere.plans import bronze, raw
from tillmere.sources import file_tasks, landing
from tillmere.sources.csv_files import read_dated_csv
from tillmere.sources.deliveries import (
    EVENT_FILES,
    screen_event_lines,
    screen_order_files,
)
from tillmere.sources.extract import Extract
from tillmere.sources.file_tree import list_files

TREE = {
    "empty": b"",
    "_x/.y": b"\0\xff",
    "a b/50%25+.gz": b"not zipped",
    "a b/c:d/e/f/g.txt": b"deep",
}
DAY = "year=2025/month=03/day=01"


@pytest.fixture
def raw_tree(lake):
    for path, content in TREE.items():
        write_file(lake.raw, path, content)


def test_multi_pass_listing_finds_all_files(spark, lake, raw_tree):
    assert collect_multiset(list_files(spark, lake.raw, folders_per_walk=1)) == {
        (p, len(c)): 1 for p, c in TREE.items()
    }


def test_copy_is_idempotent_and_preserves_unrelated_files(spark, lake, raw_tree):
    write_file(lake.bronze_files, "unrelated", "stays")
    first_manifest = collect_multiset(bronze.copy_raw(spark, lake))
    assert collect_multiset(bronze.copy_raw(spark, lake)) == first_manifest
    assert read_file_tree(lake.bronze_files) == {**TREE, "unrelated": b"stays"}
    assert read_file_tree(lake.raw) == TREE


def test_copy_records_failed_file_in_manifest_and_raises(spark, lake, raw_tree):
    write_file(lake.bronze_files, "empty/in the way", "")
    with pytest.raises(raw.TransferError, match="1 file.*empty"):
        bronze.copy_raw(spark, lake)
    outcomes = collect_multiset(
        lake.copy_manifest.read(spark),
        "status",
        "error IS NULL",
        "size IS NULL",
        "sha256 IS NULL",
    )
    assert outcomes == {
        ("copied", True, False, False): 3,
        ("failed", False, True, True): 1,
    }
    assert not list(Path(lake.bronze_files).rglob("*.partial"))


def test_rerun_cleans_up_partial_file_from_interrupted_copy(spark, lake, raw_tree):
    def interrupted_chunks():
        yield b"de"
        raise SystemExit

    with pytest.raises(SystemExit):
        file_tasks.FileTree(Path(lake.bronze_files).as_uri()).store(
            "a b/c:d/e/f/g.txt", interrupted_chunks()
        )
    assert list(read_file_tree(lake.bronze_files).values()) == [b"de"]
    bronze.copy_raw(spark, lake, only_changed=True)
    assert read_file_tree(lake.bronze_files) == TREE


def test_sync_rewrites_only_changed_files(spark, lake, raw_tree):
    unchanged_file = write_file(lake.bronze_files, "_x/.y", TREE["_x/.y"])
    write_file(lake.bronze_files, "a b/50%25+.gz", b"not ZIPPED")
    before = unchanged_file.stat()
    assert collect_multiset(bronze.copy_raw(spark, lake, True), "status") == {
        ("added",): 2,
        ("replaced",): 1,
        ("unchanged",): 1,
    }
    assert (unchanged_file.stat().st_ino, unchanged_file.stat().st_mtime_ns) == (
        before.st_ino,
        before.st_mtime_ns,
    )
    assert collect_multiset(bronze.copy_raw(spark, lake, True), "status") == {
        ("unchanged",): 4
    }


def test_second_sync_reads_only_files_with_changed_size_or_mtime(spark, lake, raw_tree):
    bronze.copy_raw(spark, lake)
    # Change the content but preserve size and mtime: the file would be reported as `replaced` if either copy were read.
    for zone, new_content in ((lake.raw, b"DEEP"), (lake.bronze_files, b"Deep")):
        before = Path(zone, "a b/c:d/e/f/g.txt").stat()
        os.utime(
            write_file(zone, "a b/c:d/e/f/g.txt", new_content),
            ns=(before.st_atime_ns, before.st_mtime_ns),
        )
    write_file(lake.raw, "_x/.y", b"\1\1")
    write_file(lake.bronze_files, "a b/50%25+.gz", b"not ZIPPED")
    replaced_df = bronze.copy_raw(spark, lake, True).filter("status <> 'unchanged'")
    assert collect_multiset(replaced_df, "relative_path", "status") == {
        ("_x/.y", "replaced"): 1,
        ("a b/50%25+.gz", "replaced"): 1,
    }


def test_sync_renames_file_that_conflicts_with_raw_directory(spark, lake):
    write_file(lake.bronze_files, "a", "March")
    for path in ("a/b", "a/c/d"):
        write_file(lake.raw, path, "April")
    manifest_df = bronze.copy_raw(spark, lake, True)
    assert collect_multiset(manifest_df, "relative_path", "status") == {
        ("a/b", "added"): 1,
        ("a/c/d", "added"): 1,
    }
    assert sorted(read_file_tree(lake.bronze_files).values()) == [
        b"April",
        b"April",
        b"March",
    ]


def test_concurrent_landing_commits_preserve_all_rows(spark, lake, monkeypatch):
    def make_batch(order_id: str, days: int):
        rows = [
            order(order_id=order_id, landed_at=parse_utc(f"2025-03-{day + 1:02}"))
            for day in range(days)
        ]
        return create_df(spark, schemas.LANDED_ORDERS, rows)

    def count_landed_orders():
        return collect_multiset(
            read_dated_csv(spark, f"{lake.raw}/orders", schemas.ORDERS), "order_id"
        )

    def interleave_commit(*args):
        monkeypatch.undo()
        raw.land_orders(lake.raw, make_batch("inner", 1))
        assert count_landed_orders() == {("inner",): 1}
        assert bronze.copy_raw(spark, lake).count() == 1
        return landing.run_file_task(*args)

    monkeypatch.setattr(landing, "run_file_task", interleave_commit)
    raw.land_orders(lake.raw, make_batch("outer", 20))
    assert count_landed_orders() == {("inner",): 1, ("outer",): 20}
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda days: raw.land_orders(lake.raw, make_batch("together", days)),
                (1, 2, 28, 3),
            )
        )
    assert count_landed_orders()[("together",)] == 34
    assert os.listdir(f"{lake.raw}/orders") == ["year=2025"]


def test_json_numbers_preserve_original_text(spark, lake):
    valid_values = [
        "12345678901234567.5",
        "1e2",
        "1e999",
        "-0",
        "1.50",
        '{"a":[1E+2,"3.0"]}',
    ]
    # The last lines are intentionally malformed.
    lines = [f'{{"event_id":{value}}}' for value in valid_values] + [
        r'{"page":"x\"1,", "event_id": [ 2.10 ] }'
    ]
    lines += [
        f'{{"event_id":{value}}}' for value in ("01", "1.", "1 2", '"a"1', "{1:2}")
    ]
    write_file(lake.raw, f"web_events/{DAY}/a.jsonl", "\n".join(lines))
    valid_df, quarantined_df = screen_event_lines(EVENT_FILES.lines(spark, lake.raw))
    assert collect_multiset(valid_df, "event_id", "page") == {
        **{(value, None): 1 for value in valid_values},
        ("[2.10]", 'x"1,'): 1,
    }
    assert quarantined_df.count() == 5


def test_uploads_prevent_path_traversal(spark, lake, tmp_path):
    write_file(lake.raw, "old", "stays")
    write_file(lake.raw, "new", "is replaced")
    paths = ["../escape", f"{tmp_path}/absolute", "a/../../escape", "new"]
    uploads = [
        (i, path, parse_utc("2025-03-01"), b"sent") for i, path in enumerate(paths)
    ]
    raw.upload_files(lake.raw, create_df(spark, schemas.UPLOADS, uploads))
    assert read_file_tree(tmp_path) == {
        "the lake/raw/old": b"stays",
        "the lake/raw/new": b"sent",
    }


def test_landing_keeps_same_second_batches_and_ignores_uncommitted_files(spark, lake):
    batch_df = create_df(
        spark,
        schemas.LANDED_ORDERS,
        [order(landed_at=parse_utc("2025-02-03 23:59:59"))],
    )
    raw.land_orders(lake.raw, batch_df)
    first_batch_files = read_file_tree(lake.raw)
    write_orders(
        lake.raw,
        "part-0",
        order(order_id="killed"),
        folder=f"_temporary/0/task_1_0001_m_000000/{DAY}",
    )
    raw.land_orders(lake.raw, batch_df)
    assert first_batch_files.items() < read_file_tree(lake.raw).items()
    landed_df = read_dated_csv(spark, f"{lake.raw}/orders", schemas.ORDERS)
    assert collect_multiset(landed_df, "order_id", "year", "month", "day") == {
        ("O1", 2025, 2, 3): 2
    }


@pytest.mark.parametrize("multiline", [True, False])
def test_header_mismatch_fails_unless_partition_is_pruned(spark, lake, multiline):
    write_orders(lake.raw, "a", order(), folder="year=2024/month=12/day=31")
    write_orders(lake.raw, "b", order(), folder="year=2025/month=01/day=01")
    write_file(
        lake.raw,
        f"orders/{DAY}/c.csv",
        ",".join(reversed(schemas.ORDER_FIELDS)) + "\n" + "x," * 8,
    )
    read_args = (spark, f"{lake.raw}/orders", schemas.ORDERS)
    assert (
        len(
            read_dated_csv(
                *read_args, date(2024, 12, 31), date(2025, 2, 28), multiline
            ).collect()
        )
        == 2
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_dated_csv(*read_args, multiline=multiline).collect()


def test_screening_quarantines_invalid_files_and_records(spark, lake):
    # The invalid byte and the truncated record are synthetic test data.
    write_file(
        lake.raw,
        f"orders/{DAY}/a b.csv",
        ORDER_HEADER.encode() + b"\nO\xff,,,,,,,,\nO2,cut",
    )
    write_file(lake.raw, f"orders/{DAY}/wide.csv", ORDER_HEADER + ",coupon\nO3,,,,,,,,")
    valid_df, quarantined_df = screen_order_files(spark, lake.raw)
    assert collect_multiset(valid_df, "order_id") == {("O\ufffd",): 1}
    assert collect_multiset(quarantined_df) == {
        (f"orders/{DAY}/a b.csv", "ragged_record", "O2,cut"): 1,
        (f"orders/{DAY}/wide.csv", "wrong_header", ORDER_HEADER + ",coupon"): 1,
    }


def test_malformed_event_lines_preserve_original_text(spark, lake):
    # The invalid byte and the concatenated lines are synthetic test data.
    write_file(
        lake.raw,
        f"web_events/{DAY}/a.jsonl",
        b'{"event_id":"\xff"}\n\n{"event_id":"a"}{"ev',
    )
    valid_df, quarantined_df = screen_event_lines(EVENT_FILES.lines(spark, lake.raw))
    assert collect_multiset(valid_df, "event_id") == {("\ufffd",): 1}
    assert collect_multiset(quarantined_df, "reason", "text") == {
        ("malformed_line", '{"event_id":"a"}{"ev'): 1
    }


def test_raw_zone_audits_match_reference_sql(spark, lake, rough_dir):
    raw.upload_files(lake.raw, Extract(spark, rough_dir).uploads)
    assert_matches_sql(
        raw.audit_orders(spark, lake.raw).toArrow(), "order_file_audit", rough_dir
    )
    assert_matches_sql(
        raw.audit_events(spark, lake.raw).toArrow(), "event_schema_drift", rough_dir
    )
