"""Positions and running totals over whole tables without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash ranges that each key is cut into; each is ordered by a task of its own.
RANGES = 4096


def running_total(df: DataFrame, keys: list[str], order: Column, value: Column, name: str, ties: list[Column] = ()) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same keys that come before, in ``order``.

    ``order`` is a 64-bit hash, so a key with any share of all rows spreads evenly over
    ``RANGES`` hash ranges. Totals per range give each range its start, and only the rows of
    one range are ordered together. Null keys form a key of their own. ``ties`` settle equal hashes.
    """
    ranged = df.withColumns({"_order": order, "_value": value}).withColumn("_range", F.shiftrightunsigned("_order", 52))
    names = [f"_key{i}" for i in range(len(keys))]
    ranged = ranged.withColumns({n: F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for n, k in zip(names, keys)})
    starts = (
        ranged.groupBy(*names, "_range")
        .agg(F.sum("_value").alias("_total"))
        .withColumn("_start", F.sum("_total").over(Window.partitionBy(*names).orderBy("_range")) - F.col("_total"))
        .drop("_total")
    )
    within = Window.partitionBy(*names, "_range").orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(starts, [*names, "_range"])
        .withColumn(name, F.col("_start") + F.sum("_value").over(within) - F.col("_value"))
        .drop("_order", "_value", "_range", "_start", *names)
    )
