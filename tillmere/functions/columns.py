"""Helpers for building named columns from SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `agg` and `select`."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown on them.

    Spark inlines a projected expression into every filter it pushes down, which would parse the
    same text several times per row. The output of a single-row generator is never inlined.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS DECIMAL(31, 2))"


def cast_money_or_zero(amount: str) -> str:
    return cast_money(f"coalesce({amount}, 0)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def hash_bucket(key: str, num_buckets: int | str) -> str:
    return f"CAST(pmod(xxhash64({key}), {num_buckets}) AS INT)"
