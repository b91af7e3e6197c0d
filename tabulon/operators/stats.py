"""Hypothesis tests from grouped moments: Pearson, one-sample t per group, one-way ANOVA, partial correlation.

Each test is one aggregation of sufficient statistics (counts, means,
co-moments) over the data, optionally per group, followed by column arithmetic
on the small aggregated rows. The p-values are computed on those rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.distributions import f_test_p, t_test_p
from tabulon.functions.missing import clean

ALPHA = 0.05


def _complete(df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()) -> DataFrame:
    cols = [clean(df, c).cast("double").alias(c) for c in columns]
    out = df.select(*keep, *cols)
    for c in columns:
        out = out.where(F.col(c).isNotNull())
    return out


def _corr(cov: Column, sa: Column, sb: Column) -> Column:
    """Correlation from a covariance and two standard deviations; NULL for a constant side."""
    return _clamp(F.when((sa > 0) & (sb > 0), cov / (sa * sb)))


# A correlation within this distance of +-1 is an exact linear relation up to rounding.
UNIT_TOLERANCE = 1e-14


def _clamp(r: Column) -> Column:
    """Snap rounding noise at +-1 to exactly +-1; NULL stays NULL (``least`` alone would skip it)."""
    return F.when(F.abs(r) >= F.lit(1.0 - UNIT_TOLERANCE), F.signum(r)).when(r.isNotNull(), r)


def _t_from_r(r: Column, dof: Column) -> Column:
    inf = F.lit(float("inf"))
    return F.when(F.abs(r) >= 1, F.signum(r) * inf).otherwise(r * F.sqrt(dof / (F.lit(1.0) - r * r)))


def pearson_test(df: DataFrame, x: str, y: str, by: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """Pearson r over complete (x, y) pairs with a two-sided t test (n - 2 degrees of freedom), per group.

    r, t, p and reject_null are NULL when n < 3 or either side is constant;
    ``|r| = 1`` gives p = 0.
    """
    # Incomplete pairs become nulls, which every aggregate skips, so that a group without pairs keeps its row.
    data = df.select(*by, clean(df, x).cast("double").alias(x), clean(df, y).cast("double").alias(y)).dropna(subset=list(by) or [x, y])
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    data = data.withColumns({x: F.when(both, F.col(x)), y: F.when(both, F.col(y))})
    grouped = data.groupBy(*by) if by else data.groupBy()
    agg = grouped.agg(
        F.count(x).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    valid = F.col("n") >= 3
    r = F.when(valid, _corr(F.col("_cov"), F.col("_sx"), F.col("_sy")))
    dof = (F.col("n") - 2).cast("double")
    with_r = agg.withColumn("r", r).withColumn("t", _t_from_r(F.col("r"), dof))
    with_p = with_r.withColumn("p", F.when(F.col("r").isNotNull(), t_test_p(F.col("t"), dof)))
    return with_p.select(*by, "n", "r", "t", "p", (F.col("p") < F.lit(alpha)).alias("reject_null"))


def group_ttest(df: DataFrame, value: str, group: Column | str, name: str, alpha: float = ALPHA) -> DataFrame:
    """Per group, a one-sample t test of its mean against the overall mean of all present values.

    A group without present values keeps its row, with n = 0 and no mean.
    t = (mean - m) / (s / sqrt(n)) with n - 1 degrees of freedom; t, p,
    reject_null and direction are NULL when n < 2 or s = 0. ``direction`` is
    'higher' or 'lower' for a rejected null.
    """
    g = F.col(group) if isinstance(group, str) else group
    data = df.select(g.alias(name), clean(df, value).cast("double").alias("v"))
    overall = data.agg(F.avg("v").alias("m")).first()["m"]
    grouped = data.where(F.col(name).isNotNull()).groupBy(name).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("_s")
    )
    ok = (F.col("n") >= 2) & (F.col("_s") > 0)
    t = F.when(ok, (F.col("mean") - F.lit(overall)) / (F.col("_s") / F.sqrt(F.col("n").cast("double"))))
    out = grouped.withColumn("t", t).withColumn("p", F.when(F.col("t").isNotNull(), t_test_p(F.col("t"), (F.col("n") - 1).cast("double"))))
    reject = F.col("p") < F.lit(alpha)
    direction = F.when(reject & (F.col("t") > 0), "higher").when(reject & (F.col("t") < 0), "lower")
    return out.select(name, "n", "mean", "t", "p", reject.alias("reject_null"), direction.alias("direction"))


def one_way_anova(df: DataFrame, value: str, group: str, alpha: float = ALPHA) -> DataFrame:
    """One-way analysis of variance of ``value`` across the non-null groups.

    f = (between-group sum of squares / (k-1)) / (within-group sum of squares / (n-k));
    p is the F upper tail. f, p and reject_null are NULL when k < 2 or n <= k.
    """
    data = df.select(F.col(group).alias("g"), clean(df, value).cast("double").alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull()
    )
    per_group = data.groupBy("g").agg(
        F.count(F.lit(1)).alias("ng"), F.avg("v").alias("mg"), F.coalesce(F.var_samp("v") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("ssw")
    ).cache()
    try:
        grand = per_group.agg((F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("grand")).first()["grand"]
        summary = per_group.agg(
            F.count(F.lit(1)).alias("k"),
            F.sum("ng").alias("n"),
            F.sum(F.col("ng") * (F.col("mg") - F.lit(grand)) * (F.col("mg") - F.lit(grand))).alias("ssb"),
            F.sum("ssw").alias("ssw"),
        ).first()
    finally:
        per_group.unpersist()
    spark = df.sparkSession
    k, n = int(summary["k"]), int(summary["n"] or 0)
    f = None
    if k >= 2 and n > k:
        msw = summary["ssw"] / (n - k)
        msb = summary["ssb"] / (k - 1)
        f = msb / msw if msw > 0 else (float("inf") if msb > 0 else None)
    row = spark.createDataFrame([(k, n, f)], "k int, n long, f double")
    p = F.when(F.col("f").isNotNull(), f_test_p(F.col("f"), F.lit(float(max(k - 1, 1))), F.lit(float(max(n - k, 1)))))
    return row.withColumn("p", p).select("k", "n", "f", "p", (F.col("p") < F.lit(alpha)).alias("reject_null"))


def partial_correlation(df: DataFrame, x: str, y: str, z: str, alpha: float = ALPHA) -> DataFrame:
    """Correlation of x and y controlling for z, with a t test on n - 3 degrees of freedom.

    All but n are NULL when n < 4 or any variable is constant.
    """
    data = _complete(df, [x, y, z])
    agg = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cxy"),
        F.covar_samp(x, z).alias("cxz"),
        F.covar_samp(y, z).alias("cyz"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
        F.stddev_samp(z).alias("sz"),
    )
    rxy = _corr(F.col("cxy"), F.col("sx"), F.col("sy"))
    rxz = _corr(F.col("cxz"), F.col("sx"), F.col("sz"))
    ryz = _corr(F.col("cyz"), F.col("sy"), F.col("sz"))
    denom = F.sqrt((F.lit(1.0) - rxz * rxz) * (F.lit(1.0) - ryz * ryz))
    pr = F.when((F.col("n") >= 4) & (denom > 0), (rxy - rxz * ryz) / denom)
    pr = _clamp(pr)
    dof = (F.col("n") - 3).cast("double")
    out = agg.withColumn("partial_r", pr).withColumn("t", _t_from_r(F.col("partial_r"), dof))
    out = out.withColumn("p", F.when(F.col("partial_r").isNotNull(), t_test_p(F.col("t"), dof)))
    return out.select("n", "partial_r", "t", "p", (F.col("p") < F.lit(alpha)).alias("reject_null"))
