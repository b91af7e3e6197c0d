"""Missing values: SQL NULL and floating NaN are one thing.

Spark treats NaN as an ordinary value (``NaN > 0`` is true and NaN sorts above
every number), so every operator that tests, counts, filters or aggregates
"present" values goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def is_numeric(dtype: T.DataType) -> bool:
    """Integer or floating column; booleans and decimals of text are not numeric here."""
    return isinstance(dtype, T.NumericType)


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True where column ``name`` is NULL, or NaN for floating columns."""
    c = F.col(name)
    if is_floating(column_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def clean(df: DataFrame, name: str) -> Column:
    """Column ``name`` with NaN turned into NULL (other types unchanged)."""
    c = F.col(name)
    if is_floating(column_type(df, name)):
        return F.when(~F.isnan(c), c)
    return c


def nan_to_null(df: DataFrame, *names: str) -> DataFrame:
    """Replace NaN by NULL in the named (or all floating) columns."""
    targets = names or tuple(f.name for f in df.schema.fields if is_floating(f.dataType))
    return df.withColumns({n: clean(df, n) for n in targets}) if targets else df
