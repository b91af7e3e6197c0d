"""Upper IQR outliers: fences, outlier rows, excess columns and their summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.missing import clean
from tabulon.operators.order_stats import column_quantiles
from tabulon.operators.profile import DESCRIBE_NUMERIC_SCHEMA, _numeric_stats
from tabulon.operators.relational import numeric_columns, select_by_suffix

SUFFIX = "_outliers"


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    k: float

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.k * (self.q3 - self.q1)


def upper_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, Fence]:
    """``q3 + k (q3 - q1)`` of every column, quartiles over present values, in shared passes."""
    cleaned = df.select(*[clean(df, c).cast("double").alias(c) for c in columns])
    quart = column_quantiles(cleaned, columns, (0.25, 0.75))
    return {c: Fence(quart[c].get(0.25), quart[c].get(0.75), k) for c in columns}


def excess_expr(df: DataFrame, column: str, fence: Fence):
    """``max(x - fence, 0)`` as double; NULL when ``x`` is missing (or no fence exists)."""
    x = clean(df, column).cast("double")
    if fence.upper is None:
        return F.lit(None).cast("double")
    return F.when(x.isNotNull(), F.greatest(x - F.lit(fence.upper), F.lit(0.0)))


def iqr_outlier_rows(df: DataFrame, column: str, k: float = 1.5, fences: dict[str, Fence] | None = None) -> DataFrame:
    """Rows whose ``column`` is strictly above its upper fence; missing values are not outliers.

    Here and below, ``fences`` takes those that :func:`upper_fences` already found for ``df``.
    """
    fence = (fences or upper_fences(df, [column], k))[column]
    if fence.upper is None:
        return df.where(F.lit(False))
    return df.where(clean(df, column) > F.lit(fence.upper))


def upper_outlier_excess(df: DataFrame, column: str, k: float = 1.5, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``column`` and ``<column>_outliers`` (distance above the fence, 0 below)."""
    fence = upper_fences(df, [column], k)[column]
    return df.select(*keep, column, excess_expr(df, column, fence).alias(column + SUFFIX))


def outlier_target_columns(df: DataFrame) -> list[str]:
    return [c for c in numeric_columns(df) if not c.endswith(SUFFIX)]


def add_outlier_columns(df: DataFrame, k: float = 1.5, fences: dict[str, Fence] | None = None) -> DataFrame:
    """Add ``<c>_outliers`` for every numeric column ``c`` (columns already ending in the suffix get none)."""
    cols = outlier_target_columns(df)
    fences = fences or upper_fences(df, cols, k)
    return df.withColumns({c + SUFFIX: excess_expr(df, c, fences[c]) for c in cols})


def outlier_summary(df: DataFrame) -> DataFrame:
    """Description of the positive values of each ``_outliers`` column (count 0 and NULL statistics if none)."""
    excess = select_by_suffix(df, SUFFIX)
    cols = excess.columns
    positive = excess.select(*[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in cols])
    stats = _numeric_stats(positive, cols)
    rows = [(c, s["count"], s["mean"], s["std"], s["min"], s["q25"], s["q50"], s["q75"], s["max"]) for c, s in stats.items()]
    return df.sparkSession.createDataFrame(rows, DESCRIBE_NUMERIC_SCHEMA)


OUTLIER_REPORT_SCHEMA = T.StructType(
    [T.StructField("column", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in ("q1", "q3", "iqr", "upper_bound")]
    + [T.StructField("n_outliers", T.LongType()), T.StructField("max_excess", T.DoubleType())]
)


def outlier_report(df: DataFrame, k: float = 1.5, fences: dict[str, Fence] | None = None) -> DataFrame:
    """Per numeric column: quartiles, IQR, upper fence, outlier count and largest excess."""
    cols = outlier_target_columns(df)
    fences = fences or upper_fences(df, cols, k)
    aggs = []
    for i, c in enumerate(cols):
        f = fences[c]
        x = clean(df, c).cast("double")
        above = x > F.lit(f.upper) if f.upper is not None else F.lit(False)
        aggs += [F.count_if(above).alias(f"n{i}"), F.max(F.when(above, x)).alias(f"m{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(cols):
        f = fences[c]
        top = row[f"m{i}"]
        rows.append((c, f.q1, f.q3, f.iqr, f.upper, row[f"n{i}"], None if top is None else top - f.upper))
    return df.sparkSession.createDataFrame(rows, OUTLIER_REPORT_SCHEMA)
