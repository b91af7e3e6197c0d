"""Jobs over the transaction table alone: filters, per-parcel reductions, means and distributions of logerror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.missing import clean
from tabulon.operators import aggregates, distributions, relational
from tabulon.plans.housing import CUTOFF, predictions, transaction_groups

APPROX_QS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy: its relative rank error is 1 / accuracy.
APPROX_ACCURACY = 20_000


def filter_required_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a logerror on or before the cut-off date."""
    return relational.filter_required_cutoff(predictions(spark, data_dir), ["logerror"], "transactiondate", CUTOFF)


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest transaction date per (parcel, logerror)."""
    return transaction_groups(predictions(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole transaction per parcel: latest date, then smallest logerror, then smallest id."""
    return aggregates.latest_per_parcel(predictions(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.global_mean(predictions(spark, data_dir), "logerror", "mean_logerror")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate logerror percentiles (rank error at most 1 / APPROX_ACCURACY)."""
    df = predictions(spark, data_dir)
    v = clean(df, "logerror")
    row = df.agg(F.percentile_approx(v, list(APPROX_QS), APPROX_ACCURACY).alias("vals"))
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in APPROX_QS]).alias("q"), F.col("vals").alias("value")))
    ).select(F.col("q").cast(T.DoubleType()), F.col("value").cast(T.DoubleType()))


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.log_histogram(predictions(spark, data_dir), "logerror")


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.kde_curve(predictions(spark, data_dir), "logerror", 200, log10=True)
