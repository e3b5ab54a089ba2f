"""Helpers for comparing query results against reference SQL run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa

from tillmere.queries.expected import load_expected_sql

EXTRACT_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_products",
    "web_events",
    "customer_updates",
    "product_updates",
    "raw_files",
)


def connect(extract_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in EXTRACT_TABLES:
        connection.read_parquet(f"{extract_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(actual: pa.Table, query_name: str, extract_dir: str) -> None:
    """Assert that the schema and rows match the reference SQL, ignoring row order and floating-point rounding."""
    with connect(extract_dir) as connection:
        expected = _normalize_for_comparison(
            connection.sql(load_expected_sql(query_name)).to_arrow_table()
        )
    actual = _normalize_for_comparison(actual)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert actual_row[field.name] == expected_row[field.name], (
                    actual_row,
                    expected_row,
                )


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Make all columns nullable, cast timestamps to timezone-naive UTC, and sort the rows."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
