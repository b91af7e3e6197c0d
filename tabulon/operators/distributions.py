"""Distribution tables: the numbers behind histograms, density curves, box plots and scatter plots.

Every table is an aggregation over the data with bin edges computed from a
first small aggregate (min, max, counts, quartiles); empty bins are emitted by
joining the counts to a generated grid whose size is the bin count, never the
row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.bins import equal_width_index
from tabulon.functions.missing import clean
from tabulon.operators.order_stats import exact_quantiles, grouped_quantiles, profile_pass, quantile_fractions

IQR_QS = (0.25, 0.75)

def _stack(df: DataFrame, columns: Sequence[str], name: str = "column") -> DataFrame:
    """Long ``(name, value)`` rows of the present values of ``columns`` (as doubles)."""
    return (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(name), clean(df, c).cast("double").alias("value")) for c in columns])).alias("_s"))
        .select(f"_s.{name}", "_s.value")
        .where(F.col("value").isNotNull())
    )


def _ranges(long: DataFrame, name: str) -> dict[str, tuple[int, float, float]]:
    rows = long.groupBy(name).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    return {r[name]: (r["n"], r["lo"], r["hi"]) for r in rows}


def _widen(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def _binned_counts(long: DataFrame, name: str, spec: dict[str, tuple[float, float, int]]) -> DataFrame:
    """Counts per (name, bin) on the given equal-width bins, with every bin of the grid present."""
    spark = long.sparkSession
    keys = list(spec)
    lo = F.element_at(F.array(*[F.lit(spec[k][0]) for k in keys]), F.col("_i"))
    hi = F.element_at(F.array(*[F.lit(spec[k][1]) for k in keys]), F.col("_i"))
    nb = F.element_at(F.array(*[F.lit(spec[k][2]) for k in keys]), F.col("_i"))
    index = F.array_position(F.array(*[F.lit(k) for k in keys]), F.col(name)).cast("int")
    counts = (
        long.withColumn("_i", index)
        .withColumn("bin", equal_width_index(F.col("value"), lo, hi, nb))
        .groupBy(name, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid_rows = [(k, i, *_edges(spec[k], i)) for k in keys for i in range(spec[k][2])]
    grid = spark.createDataFrame(grid_rows, _grid_schema(name))
    out = grid.join(counts, [name, "bin"], "left").select(
        name, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
    return out


def _grid_schema(name: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(name, T.StringType()),
            T.StructField("bin", T.IntegerType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
        ]
    )


def _edges(spec: tuple[float, float, int], i: int) -> tuple[float, float]:
    lo, hi, b = spec
    return lo + i * (hi - lo) / b, lo + (i + 1) * (hi - lo) / b


def histogram(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of several columns over their present values, empty bins included.

    Bins span [min, max] (widened by 0.5 each side for a constant column), are
    left-closed, and the last includes max. A column with no values gives no rows.
    """
    long = _stack(df, list(bins))
    ranges = _ranges(long, "column")
    spec = {c: (*_widen(ranges[c][1], ranges[c][2]), bins[c]) for c in bins if c in ranges}
    if not spec:
        return df.sparkSession.createDataFrame([], _grid_schema("column").add("count", T.LongType()))
    return _binned_counts(long, "column", spec)


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count of the automatic rule: the smaller width of Sturges and Freedman-Diaconis.

    The Freedman-Diaconis width is first raised to at least ``range / (2 sqrt n)``,
    which bounds the count.
    """
    r = hi - lo
    if r == 0 or n == 0:
        return 1
    sturges = r / (math.log2(n) + 1.0)
    fd = max(2.0 * (q3 - q1) * n ** (-1.0 / 3.0), r / (2.0 * math.sqrt(n)))
    return max(1, math.ceil(r / min(fd, sturges)))


def faceted_histogram(df: DataFrame, columns: Sequence[str], name: str = "variable") -> DataFrame:
    """One histogram per variable on shared automatic bins computed over the pooled present values."""
    long = _stack(df, columns, name)
    pooled = long.select(F.col("value"))
    prof, approx, _ = profile_pass(pooled, "value", None, quantile_fractions(IQR_QS))
    if None not in prof:
        return df.sparkSession.createDataFrame([], _grid_schema(name).add("count", T.LongType()))
    n, lo, hi, _ = prof[None]
    q = exact_quantiles(pooled, "value", IQR_QS, profiles=prof, approx=approx)[None]
    b = auto_bin_count(n, lo, hi, q[0.25], q[0.75])
    lo2, hi2 = _widen(lo, hi)
    return _binned_counts(long, name, {c: (lo2, hi2, b) for c in columns})


def log_histogram(df: DataFrame, column: str) -> DataFrame:
    """Automatic-bin histogram of log10 of the positive values; ``n_excluded`` counts values <= 0."""
    x = clean(df, column).cast("double")
    base = df.select(x.alias("x")).where(F.col("x").isNotNull())
    excluded = base.agg(F.count_if(F.col("x") <= 0).alias("e")).first()["e"]
    logs = base.where(F.col("x") > 0).select(F.log10("x").alias("value"))
    prof, approx, _ = profile_pass(logs, "value", None, quantile_fractions(IQR_QS))
    schema = T.StructType(
        [
            T.StructField("bin", T.IntegerType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
            T.StructField("count", T.LongType()),
            T.StructField("n_excluded", T.LongType()),
        ]
    )
    if None not in prof:
        return df.sparkSession.createDataFrame([], schema)
    n, lo, hi, _ = prof[None]
    q = exact_quantiles(logs, "value", IQR_QS, profiles=prof, approx=approx)[None]
    b = auto_bin_count(n, lo, hi, q[0.25], q[0.75])
    lo2, hi2 = _widen(lo, hi)
    hist = _binned_counts(logs.withColumn("column", F.lit(column)), "column", {column: (lo2, hi2, b)})
    return hist.select("bin", "lower", "upper", "count", F.lit(excluded).cast("long").alias("n_excluded"))


def kde_curve(df: DataFrame, column: str, points: int = 200, log10: bool = True) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) on an evenly spaced grid from min to max.

    Values are first collapsed to (value, multiplicity), so the kernel sum costs
    distinct values x grid points rather than rows x grid points. Each task
    adds up its values in one vector and gives one row per grid point.
    """
    x = clean(df, column).cast("double")
    base = df.select(x.alias("x")).where(F.col("x").isNotNull())
    if log10:
        base = base.where(F.col("x") > 0).select(F.log10("x").alias("x"))
    stats = base.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = T.StructType(
        [
            T.StructField("point", T.IntegerType()),
            T.StructField("log10_x" if log10 else "x_grid", T.DoubleType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("density", T.DoubleType()),
        ]
    )
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    if not n or s is None or s == 0:
        return df.sparkSession.createDataFrame([], schema)
    h = s * n ** (-0.2)
    weighted = base.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    grid = lo + np.arange(points) * (hi - lo) / (points - 1)

    def kernel_sums(batches):
        sums = np.zeros(points)
        for batch in batches:
            x, w = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for i in range(0, len(x), 4096):
                sums += np.exp(-0.5 * ((grid[:, None] - x[i : i + 4096]) / h) ** 2) @ w[i : i + 4096]
        yield pa.RecordBatch.from_pydict({"point": pa.array(range(points), pa.int32()), "k": pa.array(sums)})

    sums = weighted.mapInArrow(kernel_sums, "point int, k double").groupBy("point").agg(F.sum("k").alias("k"))
    g = F.lit(lo) + F.col("point") * F.lit(hi - lo) / F.lit(points - 1)
    return sums.select(
        "point",
        g.alias(schema.fieldNames()[1]),
        (F.pow(F.lit(10.0), g) if log10 else g).alias("x"),
        (F.col("k") / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"),
    )


def boxplot_stats(df: DataFrame, value: str, group: str, whisker: float = 1.5, slack: float = 0.0) -> DataFrame:
    """Per group: n, quartiles, whiskers (furthest values within ``whisker`` IQR of the box) and flier count.

    A value less than ``slack`` beyond a whisker's limit counts as inside. Rows without a group or value take no part.
    """
    data = df.select(F.col(group).alias("g"), clean(df, value).cast("double").alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull()
    )
    counted = data.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    box = grouped_quantiles(counted, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = whisker * (F.col("q3") - F.col("q1")) + slack
    low, high = F.col("q1") - reach, F.col("q3") + reach
    inside = (F.col("v") > low) & (F.col("v") < high) if slack else F.col("v").between(low, high)
    return (
        counted.join(box, "g")
        .groupBy(F.col("g").alias(group), "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
            F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("n_fliers"),
        )
    )


def scatter_density(df: DataFrame, x: str, y: str, hue: str | None, bins: int = 50, facet: str | None = None, slack: float = 0.0) -> DataFrame:
    """Counts of the non-empty (facet, hue, x_bin, y_bin) cells of an equal-width grid over both present axes.

    All facets share one grid, so that their panels can be compared. A value less than ``slack`` below
    an edge counts as on it, which keeps rounded measurements in the bin that their edge opens.
    """
    keys = [c for c in (facet, hue) if c]
    data = df.select(
        *keys,
        clean(df, x).cast("double").alias("_x"),
        clean(df, y).cast("double").alias("_y"),
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    r = data.agg(F.min("_x").alias("xl"), F.max("_x").alias("xh"), F.min("_y").alias("yl"), F.max("_y").alias("yh")).first()
    if r["xl"] is None:
        return data.select(*keys, F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"), F.lit(0).cast("long").alias("count")).where(F.lit(False))
    xl, xh = _widen(r["xl"], r["xh"])
    yl, yh = _widen(r["yl"], r["yh"])
    return (
        data.withColumn("x_bin", equal_width_index(F.col("_x") + slack, xl, xh, bins))
        .withColumn("y_bin", equal_width_index(F.col("_y") + slack, yl, yh, bins))
        .groupBy(*keys, "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
