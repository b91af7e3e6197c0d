"""Feature scalers fitted with one aggregate and applied as column arithmetic.

A fitted scaler holds a few numbers per column (bounded, on the driver) and
applies them as literals, so transforming stays a projection inside the
scan's code-generated stage. Values outside the fitted range are not clipped,
a zero range or deviation is replaced by 1, and missing values stay NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.missing import clean


@dataclass(frozen=True)
class FittedScaler:
    """``(x - offset) / scale`` per column."""

    offsets: dict[str, float | None]
    scales: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column by its scaled double value; other columns are untouched."""
        out = {}
        for c, off in self.offsets.items():
            x = clean(df, c).cast("double")
            out[c] = F.lit(None).cast("double") if off is None else (x - F.lit(off)) / F.lit(self.scales[c])
        return df.withColumns(out)


def _nonzero(v: float | None) -> float:
    return 1.0 if v is None or v == 0 else float(v)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> FittedScaler:
    """Min and max of the present values of each column (one pass)."""
    aggs = []
    for i, c in enumerate(columns):
        x = clean(df, c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    offsets, scales = {}, {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        offsets[c] = lo
        scales[c] = _nonzero(None if lo is None else hi - lo)
    return FittedScaler(offsets, scales)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> FittedScaler:
    """Mean and population standard deviation of the present values of each column (one pass)."""
    aggs = []
    for i, c in enumerate(columns):
        x = clean(df, c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return FittedScaler({c: row[f"m{i}"] for i, c in enumerate(columns)}, {c: _nonzero(row[f"s{i}"]) for i, c in enumerate(columns)})


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale ``columns`` fitted and applied on ``df``."""
    return fit_minmax(df, columns).transform(df)


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """z-scores with the population standard deviation."""
    return fit_standard(df, columns).transform(df)


def minmax_scale_splits(df: DataFrame, columns: Sequence[str], split: str = "split", fit_on: str = "train") -> DataFrame:
    """Min-max scale every row with min and max fitted on the ``fit_on`` split only."""
    scaler = fit_minmax(df.where(F.col(split) == F.lit(fit_on)), columns)
    return scaler.transform(df)
