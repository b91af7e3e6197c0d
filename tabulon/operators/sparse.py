"""Dropping sparse columns and rows by required fractions of present values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.missing import present
from tabulon.operators.profile import missing_count_expr


def required_count(fraction: float, total: int) -> int:
    """``fraction x total`` rounded half to even (2.5 gives 2), the minimum present values to keep."""
    return round(fraction * total)


def present_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and present-value count of every column, in one pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(present(df, c)).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    ).first()
    return row["_n"], {c: row[f"_c{i}"] for i, c in enumerate(df.columns)}


def sparse_column_plan(df: DataFrame, fraction: float) -> list[str]:
    """Columns (in table order) with at least ``round(fraction x rows)`` present values."""
    n, counts = present_counts(df)
    threshold = required_count(fraction, n)
    return [c for c in df.columns if counts[c] >= threshold]


def drop_sparse_columns(df: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Keep the columns with at least ``round(fraction x rows)`` present values; rows unchanged.

    The kept set depends on the data, so this runs one counting job before the
    plan can be built.
    """
    return df.select(*sparse_column_plan(df, fraction))


def drop_sparse_rows(df: DataFrame, fraction: float = 0.5, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``round(fraction x k)`` present values among the k counted columns."""
    cols = list(columns) if columns is not None else df.columns
    threshold = required_count(fraction, len(cols))
    return df.where((F.lit(len(cols)) - missing_count_expr(df, cols)) >= F.lit(threshold))


def handle_missing_values(df: DataFrame, column_fraction: float = 0.5, row_fraction: float = 0.5) -> DataFrame:
    """Drop sparse columns, then rows sparse over the kept columns."""
    kept = drop_sparse_columns(df, column_fraction)
    return drop_sparse_rows(kept, row_fraction)
