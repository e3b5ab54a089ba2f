import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.rows import collect_multiset, create_df, parse_utc
from tillmere.functions import display, records, text, times, typed
from tillmere.session import get_broadcast_threshold, scoped_settings


def evaluate(spark, expression: str, values, data_type: str = "string") -> dict:
    return dict(
        collect_multiset(
            create_df(spark, f"x {data_type}", [(value,) for value in values]),
            "x",
            expression,
        ).keys()
    )


CASES = {
    typed.read_quantity: {
        "3": 3,
        " +07\t\n": 7,
        "-2147483648": -2147483648,
        "2147483648": None,
        "1.5": None,
        "2.0": None,
        "1e2": None,
        "x": None,
        "+": None,
        " ": None,
        "٣": None,
        "\x0b3": None,
        None: None,
    },
    typed.read_price: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5 ": Decimal("0.50"),
        "25E-1": Decimal("2.50"),
        "99999999.99": Decimal("99999999.99"),
        "99999999.995": None,
        "0e999": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "NaN": None,
        "$9.50": None,
        "9,50": None,
        "1d": None,
        "٣": None,
        ".": None,
    },
    typed.read_flag: {
        " YES\n": True,
        "t": True,
        "1": True,
        "False": False,
        "N": False,
        "2": None,
        "yeſ": None,
    },
    typed.measure_or_zero: {
        "4000000000": 4000000000,
        "-0.0000005": Decimal("-0.000001"),
        "1e32": 0,
        "Infinity": 0,
        "0x1F": 0,
        None: 0,
    },
    typed.read_time: {
        "2020-02-03T04:05:06+10:00": parse_utc("2020-02-02 18:05:06"),
        "2025-03-09 02:30:00": parse_utc("2025-03-09 02:30:00"),
        "\t2025-03-09\r\n": parse_utc("2025-03-09"),
        "2025-03-09T10:00:00.9999999Z": parse_utc("2025-03-09 10:00:00.999999"),
        "03/02/2020 04:05:06": parse_utc("2020-02-03 04:05:06"),
        "29/02/2025 04:05:06": None,
        "2025-03-09T10:00:00+18:01": None,
        "2025-03-09T10:00:5NZ": None,
        "2025": None,
        "1740000000": None,
        "now": None,
    },
    typed.make_timestamp_parser("yyyyMMdd'h'HHmm"): {
        " 20250309h0230": parse_utc("2025-03-09 02:30"),
        "20250230h0230": None,
    },
    text.page_path: {"/a?b#c": "/a", "/a#b?c": "/a", "?b": None, None: None},
    text.search_term: {"  Tea   POT ": "tea pot", "CAFÉ": "café", "a\t\tb": "a\t\tb"},
    text.unescape_path: {"a%20b+c%2525": "a b+c%25", "a+b": "a+b"},
    records.csv_field_count: {
        "a": 1,
        "a,,": 3,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        'a"b,c"': 2,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_string_parsing(spark, function, ansi):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function("x"), CASES[function]) == CASES[function]


def test_fuzzed_timestamp_parsing_matches_python(spark):
    def parse_with_python(value: str) -> datetime | None:
        iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
        try:
            parsed = datetime.fromisoformat(
                re.fullmatch(iso_pattern, value.strip(" ")).group()
            )
        except (AttributeError, ValueError):
            return None
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)

    rng, values = random.Random(0), set()
    for _ in range(20_000):
        characters = list(
            rng.choice(["2025-03-09T12:34:56Z", "2024-02-29 01:02:03.4+10:30"])
        )
        for i in rng.sample(range(len(characters)), rng.randint(1, 3)):
            characters[i] = rng.choice("0123456789-:.+ TZN")
        values.add("".join(characters))
    assert evaluate(spark, typed.read_iso_time("x"), values) == {
        value: parse_with_python(value) for value in values
    }


def test_datetime_functions_use_utc_or_given_timezone(spark):
    before_epoch = parse_utc("1969-12-31 23:59:59.5")
    summer = parse_utc("2025-04-05 13:30")
    winter = parse_utc("2025-04-06 13:30")
    assert evaluate(spark, times.utc_date("x"), [before_epoch], "timestamp") == {
        before_epoch: date(1969, 12, 31)
    }
    assert evaluate(spark, times.utc_hour("x"), [before_epoch], "timestamp") == {
        before_epoch: parse_utc("1969-12-31 23:00")
    }
    sydney_dates = evaluate(
        spark, times.local_date("x", "Australia/Sydney"), [summer, winter], "timestamp"
    )
    assert sydney_dates == {summer: date(2025, 4, 6), winter: date(2025, 4, 6)}


def test_format_money_rounds_half_away_from_zero(spark):
    expected = {
        Decimal("1234.125"): "$1,234.13",
        Decimal("-18"): "-$18.00",
        Decimal("-0.001"): "-$0.00",
    }
    assert (
        evaluate(spark, display.format_money("x"), expected, "decimal(25,6)")
        == expected
    )


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20)]
)
def test_broadcast_threshold_is_parsed_and_restored(spark, setting, limit):
    original_threshold = get_broadcast_threshold(spark)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
    assert get_broadcast_threshold(spark) == original_threshold
