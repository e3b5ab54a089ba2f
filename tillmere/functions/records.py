"""SQL expressions for parsing source file paths, CSV lines and JSON lines."""

from collections.abc import Sequence

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_KEY = "end_of_line"
# Captures the text before the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


def folder_date(path: str, dataset: str) -> str:
    """Parse the date from a year/month/day partition path, returning null for an invalid date."""
    partition_path = f"substring({path}, {len(dataset) + len('/year=') + 1}, {len('YYYY/month=MM/day=DD')})"
    iso_date = f"replace(replace({partition_path}, '/month=', '-'), '/day=', '-')"
    return f"try_cast(CASE WHEN NOT startswith({partition_path}, '0000') THEN {iso_date} END AS DATE)"


def csv_field_count(line: str) -> str:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    quoted_field_pattern = r"""r'(?<![^,])"(?:[^"]++|"")*+"?'"""
    stripped_line = f"""if(contains({line}, '"'), regexp_replace({line}, {quoted_field_pattern}, ''), {line})"""
    return f"(octet_length({stripped_line}) - octet_length(replace({stripped_line}, ',', '')) + 1)"


def classify_header(line: str, fields: Sequence[str]) -> str:
    """Classify a CSV header against the expected fields as `ok`, `reordered`, `other`, or `empty` if null."""
    schema = ", ".join(f"{name} STRING" for name in fields)
    parsed = f"""from_csv({line}, '{schema}', map('escape', '"'))"""
    actual = f"transform(array({parsed}), header -> array({', '.join(f'header.{name}' for name in fields)}))[0]"
    expected = "array({})".format(", ".join(f"'{name}'" for name in fields))
    return f"""CASE
        WHEN {line} IS NULL THEN 'empty'
        WHEN {line} = '{",".join(fields)}' THEN 'ok'
        WHEN {csv_field_count(line)} <> {len(fields)} THEN 'other'
        WHEN {actual} = {expected} THEN 'ok'
        WHEN sort_array({actual}) = sort_array({expected}) THEN 'reordered'
        ELSE 'other'
    END"""


def parse_json_object(line: str, fields: Sequence[str]) -> str:
    """Parse `fields` into a struct of strings, or return null unless the line is exactly one valid JSON object.

    Spark's parser stops after the first value and would accept `{...}{...` from two interleaved
    writers. The line is therefore parsed as the first of two array elements. The second is a sentinel
    containing the line's hash, and is reached only if there is no trailing content after the object.

    The parser would also round numbers to doubles. To preserve their original text, numbers are quoted
    and marked with the same hash before parsing.
    """
    marker = f"concat('#', xxhash64({line}), '#')"
    quoted = f"""regexp_replace({line}, r'{_NEXT_NUMBER_PATTERN}', concat('$1"', seal, '$2', seal, '"'))"""
    wrapped = f"""concat('[', quoted, ',{{"{_SENTINEL_KEY}":"', seal, '"}}]')"""
    struct_fields = ", ".join(f"{name}: STRING" for name in (*fields, _SENTINEL_KEY))
    parsed = f"from_json({wrapped}, 'ARRAY<STRUCT<{struct_fields}>>', {_STRICT_JSON_OPTIONS})"
    unquoted = ", ".join(
        f"""'{name}', replace(replace(replace(get(pair, 0).{name}, '"' || seal), seal || '"'), seal)"""
        for name in (*fields, _SENTINEL_KEY)
    )
    result = f"""CASE WHEN size(pair) = 2 AND get(pair, 1).{_SENTINEL_KEY} = seal
        THEN if(quoted = {line}, get(pair, 0), named_struct({unquoted})) END"""
    return _bind_variable(
        "seal",
        marker,
        _bind_variable("quoted", quoted, _bind_variable("pair", parsed, result)),
    )


def _bind_variable(name: str, value: str, expression: str) -> str:
    """Bind `value` to `name` within `expression` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def extract_json_key_types(line: str) -> str:
    """Return an array of (key_name, json_type) for a valid JSON object, keeping the last of any duplicate keys."""
    # Prefix every string with "s" so that the first character of any value identifies its type.
    prefixed = rf"""regexp_replace({line}, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""
    json_type = """CASE left(entry.value, 1)
        WHEN 's' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '[' THEN 'array' WHEN '{' THEN 'object'
        ELSE if(entry.value IS NULL, 'null', 'number')
    END"""
    reversed_entries = (
        f"reverse(map_entries(from_json({prefixed}, 'MAP<STRING, STRING>')))"
    )
    return f"""transform(array({reversed_entries}), entries -> transform(
        if(size(array_distinct(entries.key)) = size(entries), entries,
           filter(entries, (entry, index) -> array_position(entries.key, entry.key) = index + 1)),
        entry -> named_struct('key_name', substring(entry.key, 2), 'json_type', {json_type})
    ))[0]"""
