"""Ordinary least squares fitted in one pass over the rows.

Every task reduces its rows to the triangular factor of their QR decomposition: as many numbers as there are pairs of
features, however many rows it has. Stacked factors decompose again to the factor of all their rows, so Spark merges them
in steps of ``FAN_IN`` and one small triangle reaches the driver. The normal equations would square the condition number; this does not.

Features are shifted and scaled by their range before they are decomposed. A feature that is constant over the fitted rows is left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.missing import clean
from tabulon.session import ship_package

# Factors that one task merges.
FAN_IN = 64


@dataclass(frozen=True)
class LinearModel:
    """``intercept + sum(coefficient x feature)``; a coefficient of None marks a feature that was constant."""

    intercept: float | None
    coefficients: dict[str, float | None]

    def predict_expr(self, df: DataFrame) -> Column:
        """The fitted formula's value; NULL when a feature that it uses is missing, or nothing could be fitted."""
        out = F.lit(self.intercept).cast("double")
        for c, b in self.coefficients.items():
            if b is not None:
                out = out + F.lit(b) * clean(df, c).cast("double")
        return out

    def coefficients_frame(self, spark: SparkSession) -> DataFrame:
        """(term, coefficient): the intercept, then every feature; NULL for features left out."""
        return spark.createDataFrame([("intercept", self.intercept), *self.coefficients.items()], "term string, coefficient double")


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _factors(rows: DataFrame) -> DataFrame:
    """The triangular factor of each partition's rows, as rows of the same columns."""

    def reduce(batches):
        factor = None
        for batch in batches:
            x = batch.to_numpy(float)
            factor = _triangle(x if factor is None else np.vstack([factor, x]))
        if factor is not None:
            yield pd.DataFrame(factor, columns=names)

    names = rows.columns
    return rows.mapInPandas(reduce, rows.schema)


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> LinearModel:
    """Least squares with an intercept over the rows of ``df`` that miss neither ``target`` nor a feature.

    Booleans count as 1 and 0. Of several solutions (linearly dependent features) the one with the smallest scaled
    coefficients is taken. Without any complete row there is no model: its predictions are NULL.
    """
    ship_package(df.sparkSession)
    names = [f"x{i}" for i in range(len(features))]
    rows = df.select(*[clean(df, c).cast("double").alias(n) for n, c in zip([*names, "y"], [*features, target])]).dropna()
    bounds = rows.agg(F.count("y").alias("n"), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    if not bounds["n"]:
        return LinearModel(None, dict.fromkeys(features))
    low = {n: bounds[f"min_{n}"] for n in names}
    width = {n: bounds[f"max_{n}"] - low[n] for n in names}
    used = [n for n in names if width[n] > 0]
    scaled = rows.select(F.lit(1.0).alias("one"), *[((F.col(n) - low[n]) / width[n]).alias(n) for n in used], "y")
    parts, factors = scaled.rdd.getNumPartitions(), _factors(scaled)
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        factors = _factors(factors.repartition(parts))
    factor = _triangle(np.array([tuple(r) for r in factors.collect()], float))
    solution = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=None)[0].tolist()
    found = {n: b / width[n] for n, b in zip(used, solution[1:])}
    intercept = solution[0] - sum(b * low[n] for n, b in found.items())
    return LinearModel(intercept, {c: found.get(n) for n, c in zip(names, features)})


def error_report(df: DataFrame, target: str, prediction: str, baseline: float | None, by: str = "split") -> DataFrame:
    """Per group: number of rows with both values, root mean squared error, and that of always predicting ``baseline``."""
    both = df.select(by, clean(df, target).cast("double").alias("y"), clean(df, prediction).alias("p")).dropna(subset=["y", "p"])
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("y") - guess, F.lit(2.0))))
    return both.groupBy(by).agg(F.count("y").alias("n"), rmse(F.col("p")).alias("rmse"), rmse(F.lit(baseline).cast("double")).alias("baseline_rmse"))
