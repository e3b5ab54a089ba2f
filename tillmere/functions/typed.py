"""SQL expressions for parsing source strings into typed values.

Spark's casts accept values that a point-of-sale system should not send, such as a bare year for a timestamp
or non-ASCII digits, so each parser validates the format before casting. Leading and trailing spaces, tabs
and line breaks are ignored. Invalid input is *unparseable* and yields null.
"""

from collections.abc import Callable

Parser = Callable[[str], str]

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_DAY_FIRST_PATTERN = rf"(\d\d)/(\d\d)/(?!0000)(\d\d\d\d) ({_TIME_PATTERN})"


def _anchor_pattern(pattern: str) -> str:
    return rf"r'\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z'"


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, ' \t\r\n')"


def read_quantity(text: str) -> str:
    """Parse a 32-bit integer. Decimals such as `1.5` and `2.0` yield null."""
    integer_pattern = _anchor_pattern(r"[+-]?\d++")
    # Fast path: nearly every quantity is a single character, for which the cast alone is strict enough.
    return f"CASE WHEN octet_length({text}) = 1 OR {text} RLIKE {integer_pattern} THEN try_cast({text} AS INT) END"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal with an optional exponent, rounding half away from zero. Overflow yields null."""
    # Replace zeros and negligibly small values with '0', since the cast would expand their exponent digit by digit.
    zero_pattern = _anchor_pattern(
        rf"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_DECIMAL_PATTERN}[eE]-0*+\d{{5,}}+"
    )
    scientific_pattern = _anchor_pattern(rf"{_DECIMAL_PATTERN}[eE][+-]?0*\d{{1,4}}")
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_anchor_pattern(_DECIMAL_PATTERN)} THEN {text}
        WHEN {text} RLIKE {zero_pattern} THEN '0'
        WHEN {text} RLIKE {scientific_pattern} THEN {text}
    END AS DECIMAL({precision}, {scale}))"""


def read_price(text: str) -> str:
    return parse_decimal(text, 10, 2)


def read_flag(text: str) -> str:
    true_pattern = _anchor_pattern("(?i)true|t|yes|y|1")
    false_pattern = _anchor_pattern("(?i)false|f|no|n|0")
    return f"CASE WHEN {text} RLIKE {true_pattern} THEN true WHEN {text} RLIKE {false_pattern} THEN false END"


def _is_iso_utc(text: str) -> str:
    """Detect `yyyy-MM-ddTHH:mm:ssZ` (about 90% of inputs) by its separators. The cast validates the digits."""
    return f"""(octet_length({text}) = 20 AND endswith({text}, 'Z') AND {text} >= '0001'
        AND instr({text}, '-') = 5 AND instr({text}, 'T') = 11 AND locate(':', {text}, 15) = 17
        AND contains('0123456789', substring({text}, 19, 1)))"""


def read_iso_time(text: str) -> str:
    """Parse an ISO 8601 date or timestamp. Values without an offset are UTC, regardless of the session time zone."""
    return f"""try_cast(CASE
        WHEN {_is_iso_utc(text)} OR {text} RLIKE {_anchor_pattern(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN)} THEN {text}
        WHEN {text} RLIKE {_anchor_pattern(_DATETIME_PATTERN)} THEN concat({_trim_whitespace(text)}, 'Z')
        WHEN {text} RLIKE {_anchor_pattern(_DATE_PATTERN)} THEN concat({_trim_whitespace(text)}, 'T00:00:00Z')
    END AS TIMESTAMP_LTZ)"""


def read_day_first_time(text: str) -> str:
    """Parse a UTC timestamp in `dd/MM/yyyy HH:mm:ss` format."""
    pattern = _anchor_pattern(_DAY_FIRST_PATTERN)
    iso_text = f"regexp_replace({text}, {pattern}, '$3-$2-$1T$4Z')"
    return f"try_cast(CASE WHEN {text} RLIKE {pattern} THEN {iso_text} END AS TIMESTAMP_LTZ)"


def read_time(text: str) -> str:
    """Parse a timestamp in either format the shops send: ISO 8601 or day-first."""
    return f"coalesce({read_iso_time(text)}, {read_day_first_time(text)})"


def make_timestamp_parser(pattern: str) -> Parser:
    """Create a UTC timestamp parser for a custom Spark datetime pattern."""
    return (
        lambda text: f"""try_to_timestamp(concat({_trim_whitespace(text)}, ' Z'), "{pattern} X")"""
    )


def is_unparseable(text: str, value: str) -> str:
    """Check whether a non-null string was parsed to null."""
    return f"({text} IS NOT NULL AND {value} IS NULL)"


def parse_column(parser: Parser, column: str, strict: bool) -> str:
    """Parse a column. With `strict`, an unparseable value fails the job and is included in the error message."""
    if not strict:
        return parser(column)
    error_expr = f"raise_error(concat('Unreadable {column}: ', {column}))"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({parser(column)}, {error_expr}) END"


def measure_or_zero(value: str) -> str:
    """Parse a measure as a decimal, defaulting to 0 for null, non-numeric or infinite values."""
    return f"coalesce({parse_decimal(f'CAST({value} AS STRING)', 38, 6)}, 0)"
