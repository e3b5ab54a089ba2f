"""Test ordered operators against brute-force results on skewed data, with a third of the rows in one key."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.rows import collect_multiset, create_df, parse_utc
from tillmere.operators.as_of import as_of_join, as_of_lookup, flag_followed_within
from tillmere.operators.ordered import (
    SLICE_ROWS_SETTING,
    first_after,
    last_before,
    with_row_number,
    scan,
    total_after,
    total_before,
)
from tillmere.session import scoped_settings

KEYS = ["hot"] * 4 + [None, *"abcdefg"]


@pytest.fixture(autouse=True)
def small_slices(spark):
    with scoped_settings(spark, {SLICE_ROWS_SETTING: "20"}):
        yield


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_computes_running_aggregates_across_slices(spark, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None] * 20 + [1, 2, -5]))
        for position in range(600)
    ]
    expected = Counter()
    for key, position, value in rows:
        group = [
            (row[1], row[2])
            for row in rows
            if (row[0] == key or not keys) and row[2] is not None
        ]
        before = [v for p, v in group if p < position]
        after = [v for p, v in group if p > position]
        expected[
            key,
            position,
            value,
            sum(before),
            sum(after),
            next(reversed(before), None),
            next(iter(after), None),
        ] += 1

    result_df = scan(
        create_df(
            spark, "key string, place int, value int", rng.sample(rows, len(rows))
        ),
        keys,
        ["place"],
        behind=total_before("value"),
        ahead=total_after("value"),
        previous=last_before("value"),
        following=first_after("value"),
    )
    assert collect_multiset(result_df) == expected


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "'guest' AS key", "CAST(NULL AS INT) AS place"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = collect_multiset(
            with_row_number(duplicates_df, ["key"], ["place"], "number"),
            "number",
            "spark_partition_id()",
        )
    assert sorted(row_number for row_number, _ in numbered.elements()) == list(
        range(1, 3001)
    )
    assert (
        max(Counter(partition_id for _, partition_id in numbered).values()) < 3000 / 4
    )


@pytest.fixture
def timeline(spark):
    rng = random.Random(2)
    timestamps = [
        None,
        *(
            parse_utc("1969-12-31 22:00") + timedelta(minutes=20 * step)
            for step in range(25)
        ),
    ]
    left_rows, right_rows = (
        [(rng.choice(KEYS), rng.choice(timestamps), n) for n in range(size)]
        for size in (300, 120)
    )
    dfs = (
        create_df(spark, "key string, at timestamp, id int", left_rows),
        create_df(spark, "key string, since timestamp, n int", right_rows),
    )
    right_by_key = {
        key: [
            (right_ts, n)
            for k, right_ts, n in right_rows
            if k == key and key and right_ts
        ]
        for key in KEYS
    }
    return left_rows, right_by_key, dfs


@pytest.mark.parametrize("join", [as_of_join, as_of_lookup])
def test_backward_as_of_join_matches_latest_row_at_or_before(timeline, join):
    left_rows, right_by_key, dfs = timeline
    expected = {
        (
            row_id,
            *max(
                (right for right in right_by_key[key] if ts and right[0] <= ts),
                default=(None, None),
            ),
        ): 1
        for key, ts, row_id in left_rows
    }
    assert (
        collect_multiset(join(*dfs, ["key"], "at", ["since", "n"]), "id", "nearest.*")
        == expected
    )


def test_forward_as_of_join_matches_earliest_row_at_or_after(timeline):
    left_rows, right_by_key, dfs = timeline
    expected = {
        (
            row_id,
            *min(
                (right for right in right_by_key[key] if ts and right[0] >= ts),
                default=(None, None),
            ),
        ): 1
        for key, ts, row_id in left_rows
    }
    assert (
        collect_multiset(
            as_of_join(*dfs, ["key"], "at", ["since", "n"], forward=True),
            "id",
            "nearest.*",
        )
        == expected
    )


def test_flags_rows_followed_by_match_within_window(timeline):
    left_rows, right_by_key, dfs = timeline
    window = timedelta(hours=1)
    expected = {
        (
            row_id,
            any(
                ts and ts <= right_ts <= ts + window
                for right_ts, _ in right_by_key[key]
            ),
        ): 1
        for key, ts, row_id in left_rows
    }
    assert (
        collect_multiset(
            flag_followed_within(*dfs, ["key"], "at", "since", window), "id", "followed"
        )
        == expected
    )
