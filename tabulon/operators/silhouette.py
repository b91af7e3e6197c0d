"""Exact silhouette widths of several clusterings of the same points at once.

Equal points are one point with a weight. The distinct points are dealt into blocks of about ``BLOCK_POINTS``, and each pair of
blocks is one group: a task holds two blocks, never all points, and adds up the distances from each point of the first to every
cluster of the second, under all clusterings together. Spark adds these sums up per point.

The work grows with the square of the number of distinct points, as the exact measure demands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.kmeans import KMeansModel, complete_points
from tabulon.session import ship_package
from tabulon.sources.extract import materialised

BLOCK_POINTS = 2000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((x[:, None] - y) ** 2 for x, y in zip(a.T, b.T)))


def silhouettes(df: DataFrame, features: Sequence[str], models: dict[int, KMeansModel], block_points: int = BLOCK_POINTS) -> DataFrame:
    """(k, cluster, n, cluster_silhouette, silhouette) over the rows of ``df`` complete for ``features``, repeats counted.

    A row's width is (b - a) / max(a, b): a is its mean distance to the others of its cluster, b the smallest mean distance to
    another cluster. It is 0 for a row alone in its cluster, and where both are 0. Tables without complete rows give no rows.
    """
    spark, features, ks = df.sparkSession, list(features), sorted(models)
    ship_package(spark)
    points = complete_points(df, features).toDF(*features)
    points = points.groupBy(*features).agg(F.count(F.lit(1)).alias("w"))
    points = materialised(points.withColumn("labels", F.array(*[models[k].cluster_expr(points).cast("int") for k in ks])), "silhouette-points")
    blocks = max(1, -(-points.count() // block_points))
    # Clusters of all clusterings are numbered through.
    first = np.cumsum([0, *[models[k].k for k in ks]])
    width = int(first[-1])
    counts = np.zeros(width)
    for r in points.select("w", F.posexplode("labels").alias("i", "j")).groupBy("i", "j").agg(F.sum("w").alias("n")).collect():
        counts[first[r.i] + r.j] = r.n

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = points.withColumn("block", F.pmod(F.xxhash64(*features), F.lit(blocks)).cast("int"))
    asking, asked = own.withColumn("other", every), own.withColumnRenamed("block", "other").withColumn("block", every)

    def sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        weights = np.zeros((len(right), width))
        if len(right):
            member = np.stack(right["labels"]) + first[:-1]
            weights[np.arange(len(right))[:, None], member] = right["w"].to_numpy()[:, None]
        found = _distances(left[features].to_numpy(), right[features].to_numpy()) @ weights
        return left[[*features, "w", "labels"]].assign(**{f"s{i}": found[:, i] for i in range(width)})

    columns = [f"s{i}" for i in range(width)]
    schema = ", ".join([*[f"`{c}` double" for c in features], "w long", "labels array<int>", *[f"{c} double" for c in columns]])
    found = asking.groupBy("block", "other").cogroup(asked.groupBy("block", "other")).applyInPandas(sums, schema)
    found = found.groupBy(*features, "w", "labels").agg(*[F.sum(c).alias(c) for c in columns])

    def widths(batches):
        for rows in batches:
            labels, w = np.stack(rows["labels"]), rows["w"].to_numpy()
            total = rows[columns].to_numpy()
            for i, k in enumerate(ks):
                part, n, at = total[:, first[i] : first[i + 1]], counts[first[i] : first[i + 1]], np.arange(len(rows))
                mine = labels[:, i]
                a = part[at, mine] / np.maximum(n[mine] - 1, 1)
                others = np.where(n > 0, part / np.maximum(n, 1), np.inf)
                others[at, mine] = np.inf
                b = others.min(axis=1)
                most = np.maximum(a, b)
                s = np.where((n[mine] > 1) & (most > 0) & np.isfinite(b), (b - a) / np.where(most > 0, most, 1), 0.0)
                yield pd.DataFrame({"k": k, "cluster": mine, "n": w, "s": s * w}).groupby(["k", "cluster"], as_index=False).sum()

    per_cluster = found.select("w", "labels", *columns).mapInPandas(widths, "k int, cluster int, n long, s double")
    per_cluster = materialised(per_cluster.groupBy("k", "cluster").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), "silhouettes")
    overall = per_cluster.groupBy("k").agg((F.sum("s") / F.sum("n")).alias("silhouette"))
    return per_cluster.join(overall, "k").select("k", "cluster", "n", (F.col("s") / F.col("n")).alias("cluster_silhouette"), "silhouette")
