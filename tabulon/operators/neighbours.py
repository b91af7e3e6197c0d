"""Exact nearest neighbours on a plane, found cell by cell on a grid.

Every point meets the points of its own cell and of the eight around it. A cell's neighbours are dealt to it once and compared in memory,
so pairs of points are never shuffled or sorted. Whatever lies nearer than one cell's width is
among them, so a point whose last neighbour is that near is done. The others, which lie in emptier places, go on with wider
cells. Few of them are left in any wide cell, however crowded it is, so no step pairs all points of a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import ship_package
from tabulon.sources.extract import materialised

#: The first cells are narrow enough that none holds more points than this.
CROWDED = 64
#: How much wider the cells of the next step are.
WIDER = 4
#: Most distances held in memory at once.
DISTANCES = 1 << 20


def _cell(column: str, width: int):
    return F.floor(F.col(column) / width)


def _nearest(keys: np.ndarray, places: np.ndarray, known_keys: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
    """Mean value, number and largest squared distance of each point's ``k`` nearest among ``known`` (x, y, value; in order of key)."""
    out = np.zeros((len(keys), 3))
    size = DISTANCES // max(1, len(known)) + 1
    for at in range(0, len(keys), size):
        part = slice(at, at + size)
        dx, dy = places[part, 0, None] - known[:, 0], places[part, 1, None] - known[:, 1]
        distance = dx * dx + dy * dy
        distance[keys[part, None] == known_keys] = np.inf
        first = np.argsort(distance, axis=1, kind="stable")[:, :k]
        distance = np.take_along_axis(distance, first, axis=1)
        counts = distance < np.inf
        out[part, 1] = n = counts.sum(axis=1)
        out[part, 0] = np.where(counts, known[first, 2], 0.0).sum(axis=1) / np.maximum(n, 1)
        out[part, 2] = np.where(counts, distance, 0.0).max(axis=1, initial=0.0)
    return out


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Answers points that come cell by cell, each cell's known points first; only those of one cell are kept."""
    cell, known_keys, known = None, np.empty(0, "int64"), np.empty((0, 3))
    for batch in batches:
        marks, keys, places = batch[["column", "row", "asks"]].to_numpy(), batch["key"].to_numpy(), batch[["x", "y", "value"]].to_numpy("float64")
        ends = [*(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        answers = np.zeros((len(batch), 3))
        start = 0
        for end in ends if len(batch) else []:
            column, row, asks = marks[start].tolist()
            if cell != (column, row):
                cell, known_keys, known = (column, row), keys[:0], places[:0]
            if asks:
                answers[start:end] = _nearest(keys[start:end], places[start:end], known_keys, known, k)
            else:
                known_keys, known = np.concatenate([known_keys, keys[start:end]]), np.concatenate([known, places[start:end]])
            start = end
        yield batch[["key", "x", "y"]].assign(mean=answers[:, 0], n=answers[:, 1].astype("int64"), farthest=answers[:, 2])[marks[:, 2] == 1]


def nearest_means(points: DataFrame, k: int = 5) -> DataFrame:
    """(key, mean): for each of ``points`` (unique key, x, y, value) the mean value of the ``k`` nearest others that have a value.

    Ties go to the lower key. Fewer than ``k`` others all count; without any, or without a place (x and y), the mean is null.
    """
    points = materialised(points.select("key", F.col("x").cast("double"), F.col("y").cast("double"), "value"), "points")
    waiting = points.where("x is not null and y is not null")
    # Of the points at one place only the first can be neighbours: k, and one more for the point that asks.
    order = Window.partitionBy("x", "y").orderBy("key")
    known = waiting.where("value is not null").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1).drop("nth")
    known = materialised(known, "known-points")
    sides = waiting.agg(F.max("x") - F.min("x"), F.max("y") - F.min("y")).first()
    extent = max(1.0, *(s or 0.0 for s in sides))

    # Widths are whole powers of two, so that a point's cell is exact.
    width = 1 << int(extent).bit_length()
    while width > 1 and (known.groupBy(_cell("x", width), _cell("y", width)).count().agg(F.max("count")).first()[0] or 0) > CROWDED:
        width //= WIDER
    width = max(1, width)

    found = points.where("x is null or y is null").select("key", F.lit(None).cast("double").alias("mean"))
    ship_package(points.sparkSession)
    first = True
    while True:
        own = waiting.select(_cell("x", width).alias("column"), _cell("y", width).alias("row"), F.lit(1).alias("asks"), "key", "x", "y", F.lit(None).cast("double").alias("value"))
        around = lambda c: F.explode(F.sequence(_cell(c, width) - 1, _cell(c, width) + 1))
        others = known.select("*", around("x").alias("column")).select("column", around("y").alias("row"), F.lit(0).alias("asks"), "key", "x", "y", "value")
        if not first:  # few points are left, so most known ones have none near them
            cells = materialised(own.select("column", "row").distinct(), "cells")
            others = others.join(cells, ["column", "row"], "left_semi").select(*own.columns)
        dealt = own.unionByName(others).repartition("column", "row").sortWithinPartitions("column", "row", "asks", "key")
        answers = dealt.mapInPandas(lambda batches: _search(batches, k), "key long, x double, y double, mean double, n long, farthest double")
        done = F.lit(True) if width > extent else (F.col("n") == k) & (F.col("farthest") < float(width) ** 2)
        mean = F.when(F.col("n") > 0, F.col("mean")).alias("mean")
        step = materialised(answers.select("key", "x", "y", mean, done.alias("done")), "neighbours")
        found = found.unionByName(step.where("done").select("key", "mean"))
        waiting = step.where("not done").select("key", "x", "y")
        if waiting.isEmpty():
            return found
        width *= WIDER
        first = False
