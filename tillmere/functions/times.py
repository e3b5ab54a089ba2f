"""UTC date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Earlier than any timestamp that can be parsed from source data.
MIN_TIMESTAMP = "TIMESTAMP_LTZ '0000-01-01 00:00:00Z'"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> str:
    """Convert a datetime to a SQL timestamp expression. Naive datetimes are treated as UTC."""
    aware = value if value.tzinfo else value.replace(tzinfo=UTC)
    return f"timestamp_micros({to_micros(aware - _EPOCH)})"


def date_literal(value: date) -> str:
    return f"DATE '{value.isoformat()}'"


def add_duration(timestamp: str, duration: timedelta) -> str:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)})"


def period_number(timestamp: str, period: timedelta) -> str:
    """Return the index of the period containing `timestamp`, counting whole-second periods from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {period // timedelta(seconds=1)})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({period_number(timestamp, timedelta(days=1))} AS INT))"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_seconds({period_number(timestamp, timedelta(hours=1))} * 3600)"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def local_date(timestamp: str, time_zone: str) -> str:
    """Return the calendar date in an IANA time zone. An unknown time zone raises immediately."""
    return f"CAST(convert_timezone('UTC', '{ZoneInfo(time_zone).key}', {to_utc_ntz(timestamp)}) AS DATE)"


def week_start(date_expr: str) -> str:
    """Return the Monday on or before a date."""
    return f"next_day(date_sub({date_expr}, 7), 'MON')"


def month_start(date_expr: str) -> str:
    return f"trunc({date_expr}, 'MONTH')"


def date_partition_values(date_expr: str) -> dict[str, str]:
    """Return the zero-padded year, month and day partition values for a date."""
    return {
        part: f"lpad(CAST({part}({date_expr}) AS STRING), {width}, '0')"
        for part, width in (("year", 4), ("month", 2), ("day", 2))
    }
