"""Fill missing values with a constant or with a statistic of the rows a model learns from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.missing import clean, missing
from tabulon.operators.order_stats import column_quantiles


def fill_values(df: DataFrame, columns: Sequence[str], how: str = "median") -> dict[str, float | None]:
    """The ``median``, ``mean`` or ``mode`` (ties to the smallest) of each column's present values; None without any."""
    values = df.select(*[clean(df, c).cast("double").alias(c) for c in columns])
    if how == "median":
        return {c: q.get(0.5) for c, q in column_quantiles(values, columns, (0.5,)).items()}
    if how == "mean":
        return values.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    if how == "mode":
        tops = {c: values.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first() for c in columns}
        return {c: top and top[c] for c, top in tops.items()}
    raise ValueError(f"unknown way to fill missing values: {how}")


def fill_missing(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """``df`` with missing values of the given columns replaced, as doubles; a value of None leaves them NULL."""
    return df.withColumns({c: F.coalesce(clean(df, c).cast("double"), F.lit(v).cast("double")) for c, v in values.items()})


def fill_report(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Per column: its fill value and how many values of ``df`` it fills."""
    gaps = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in values]).first()
    rows = [(c, v, 0 if v is None else gaps[c]) for c, v in values.items()]
    return df.sparkSession.createDataFrame(rows, "column string, fill_value double, n_filled long")
