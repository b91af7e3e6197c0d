"""Euclidean k-means with distributed passes.

Fitting many models at once (several k, several random starts) costs one pass
over the points per step for all of them together. Each pass is a
``mapInPandas`` that turns a partition's points into a few rows of sufficient
statistics per model (numpy, vectorised), merged by a Spark ``groupBy``: the
classic distributed k-means layout, where only ``models x k`` small rows ever
reach the driver.

* **Seeding** is greedy k-means++: the first centre is a uniformly drawn
  point; each next one is the best (by the resulting total squared distance) of
  ``2 + ln k`` candidates drawn with probability proportional to the squared
  distance to the nearest chosen centre. A draw is an exponential race: every
  point gets the key ``-ln(u) / D^2`` from a seeded hash ``u`` of its values,
  and the smallest key wins (per partition, then ``min_by`` across them).
* **Lloyd steps** assign each point to its nearest centre (ties to the lower
  number) and sum coordinates per cluster.
* Centres are kept sorted by their first coordinate, then the next, so cluster
  numbers follow that order and ties resolve to the lower final number.
  Iteration stops when no assignment changes, which is an exact fixed point
  (every centre is the mean of its points, every point is at its nearest
  centre). Among the random starts the fixed point with the lowest inertia and
  no empty cluster wins.

Labelling rows with a fitted model is a plain Spark expression (a ``least``
over ``struct(distance, number)``), computed in the same floating-point order
as the passes. The points are persisted for the duration of a fit; a lost
executor only recomputes its cached blocks from the (short) lineage.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.missing import clean, present
from tabulon.session import ship_package

# Passes of Lloyd's iterations from given centres; fits have no limit and end at a fixed point.
MAX_ITER = 300
N_INIT = 5
# Passes without a lower inertia after which, in fits without a limit, only rounding moves points between equally near centres.
STALLED = 5


@dataclass
class KMeansModel:
    """A fitted k-means: centres (k x d, numbered in sorted order) over ``features``."""

    features: list[str]
    centres: list[list[float]]
    counts: list[int] = field(default_factory=list)
    inertia: float = float("nan")
    iterations: int = 0
    converged: bool = False

    @property
    def k(self) -> int:
        return len(self.centres)

    def cluster_expr(self, df: DataFrame) -> Column:
        """Nearest-centre number (ties to the lower number); NULL when a feature is missing."""
        cols = [clean(df, f).cast("double") for f in self.features]
        ok = _all_present(df, self.features)
        return F.when(ok, nearest(cols, self.centres).getField("j"))

    def distance_expr(self, df: DataFrame) -> Column:
        cols = [clean(df, f).cast("double") for f in self.features]
        ok = _all_present(df, self.features)
        return F.when(ok, F.sqrt(nearest(cols, self.centres).getField("d")))

    def transform(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        return df.withColumn(name, self.cluster_expr(df))

    def centres_frame(self, spark, names: Sequence[str] | None = None) -> DataFrame:
        """One row per cluster: ``cluster``, the centre's coordinates and ``n``."""
        names = list(names or self.features)
        schema = T.StructType(
            [T.StructField("cluster", T.IntegerType())]
            + [T.StructField(n, T.DoubleType()) for n in names]
            + [T.StructField("n", T.LongType())]
        )
        rows = [(j, *map(float, c), int(self.counts[j]) if self.counts else None) for j, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, schema)


def _all_present(df: DataFrame, features: Sequence[str]) -> Column:
    ok = F.lit(True)
    for f in features:
        ok = ok & present(df, f)
    return ok


def squared_distance(cols: Sequence[Column], centre: Sequence[float]) -> Column:
    terms = [(c - F.lit(float(v))) * (c - F.lit(float(v))) for c, v in zip(cols, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(cols: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """``struct(d, j)``: squared distance to and number of the nearest centre (ties to the lower number)."""
    options = [F.struct(squared_distance(cols, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]
    return options[0] if len(options) == 1 else F.least(*options)


def complete_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature values as doubles ``_x0.._x{d-1}`` of rows with every feature present."""
    return df.where(_all_present(df, features)).select(
        *[clean(df, f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)]
    )


def feature_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature values as doubles ``_x0..`` (missing as NULL) of rows with at least one feature present."""
    any_present = F.lit(False)
    for f in features:
        any_present = any_present | present(df, f)
    return df.where(any_present).select(*[clean(df, f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])


@dataclass
class FitSpec:
    """One model to fit: ``k`` clusters over ``features``, optionally in an affine space ``(x - offset) / scale``."""

    key: Hashable
    k: int
    features: list[str]
    offset: list[float] | None = None
    scale: list[float] | None = None


@dataclass
class _Run:
    spec: FitSpec
    cols: list[int]
    seed: int
    centres: list[list[float]] = field(default_factory=list)
    pending: list[list[float]] | None = None
    prev: list[list[float]] | None = None
    counts: list[int] = field(default_factory=list)
    inertia: float = float("nan")
    iterations: int = 0
    converged: bool = False
    failed: bool = False
    lowest: float = float("inf")
    stalled: int = 0
    keep_order: bool = False

    @property
    def k(self) -> int:
        return self.spec.k


def _spread(points: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than cores over all of them (one small shuffle of the features)."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    return points.repartition(cores) if points.rdd.getNumPartitions() < cores else points


def _partition_pass(points: DataFrame, d: int, step, schema: str) -> DataFrame:
    """Run ``step`` over each batch of points (numpy); Spark merges the few rows each gives."""

    ship_package(points.sparkSession)

    def per_partition(batches):
        for batch in batches:
            yield step(batch.to_numpy(dtype="float64", na_value=np.nan))

    return points.mapInPandas(per_partition, schema)


class _Spaces:
    """Per-partition cache of each feature space's complete points and their coordinate hashes."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self._points: dict[tuple, np.ndarray] = {}
        self._hashes: dict[tuple, np.ndarray] = {}

    @staticmethod
    def _key(run: _Run) -> tuple:
        spec = run.spec
        return (tuple(run.cols), None if spec.offset is None else tuple(spec.offset), None if spec.scale is None else tuple(spec.scale))

    def points(self, run: _Run) -> np.ndarray:
        key = self._key(run)
        if key not in self._points:
            sub = self.x[:, run.cols]
            sub = sub[np.isfinite(sub).all(axis=1)]
            if run.spec.offset is not None:
                sub = (sub - np.asarray(run.spec.offset)) / np.asarray(run.spec.scale)
            self._points[key] = np.asfortranarray(sub)  # whole columns are read, one feature after the other
        return self._points[key]

    def hashes(self, run: _Run) -> np.ndarray:
        key = self._key(run)
        if key not in self._hashes:
            self._hashes[key] = _coordinate_hash(self.points(run))
        return self._hashes[key]


def _draw(hashes: np.ndarray, weights: np.ndarray | None, seed: int, slot: int, trial: int):
    """Index of the point winning the exponential race (weights = squared distances), or None."""
    u = _uniform_np(hashes, seed, slot, trial)
    if weights is None:
        key = u
    else:
        with np.errstate(divide="ignore", invalid="ignore"):
            key = -np.log(u) / weights
        key[weights <= 0] = np.inf
    i = int(np.argmin(key))
    return (i, float(key[i])) if np.isfinite(key[i]) else None


def _row(d: int, *head, coords=()) -> tuple:
    coords = [float(v) for v in coords]
    return (*head, *coords, *([None] * (d - len(coords))))


def _merge(points: DataFrame, d: int, step, keys: list[str], extra: str) -> list:
    """One pass: per-partition candidate rows, merged per ``keys`` (smallest key wins, potentials summed)."""
    cols = [f"x{i}" for i in range(d)]
    schema = ", ".join(f"{k} int" for k in keys) + f", {extra}, " + ", ".join(f"{c} double" for c in cols)
    parts = _partition_pass(points, d, step, schema)
    aggs = [F.min_by(F.array(*[F.col(c) for c in cols]), F.col("key")).alias("x")]
    if "pot" in extra:
        aggs.append(F.sum("pot").alias("pot"))
    return parts.groupBy(*keys).agg(*aggs).collect()


def _seed(points: DataFrame, d: int, runs: list[_Run], trials_of) -> None:
    """Greedy k-means++ seeding of every run in ``k + 1`` passes.

    The first pass draws each run's first centre uniformly, the second draws
    candidates for the next centre. Every later pass scores a run's pending
    candidates (total squared distance if added) and, for each candidate, also
    draws the next slot's candidates as if it were chosen, so scoring and
    drawing share one pass.
    """
    live = [run for run in runs if not run.failed]

    def first(x, plan=live):
        out = []
        spaces = _Spaces(x)
        for m, run in enumerate(plan):
            p = spaces.points(run)
            hit = _draw(spaces.hashes(run), None, run.seed, 0, 0) if len(p) else None
            if hit:
                out.append(_row(d, m, hit[1], coords=p[hit[0]]))
        return pd.DataFrame(out, columns=["m", "key", *[f"x{i}" for i in range(d)]])

    got = {r["m"]: r["x"] for r in _merge(points, d, first, ["m"], "key double")}
    for m, run in enumerate(live):
        if got.get(m) is None:
            run.failed = True
        else:
            run.centres = [[float(v) for v in got[m][: len(run.cols)]]]
    _draw_candidates(points, d, runs, trials_of, 1)
    slot = 1
    while True:
        plan = [run for run in runs if not run.failed and run.pending]
        if not plan:
            break
        specs = [
            (run, np.array(run.centres, dtype="float64"), np.array(run.pending, dtype="float64"), len(run.centres) + 1 < run.k, trials_of(run.k))
            for run in plan
        ]

        def score(x, specs=specs, slot=slot):
            out = []
            spaces = _Spaces(x)
            for m, (run, chosen, pending, more, trials) in enumerate(specs):
                p = spaces.points(run)
                if not len(p):
                    continue
                hashes = spaces.hashes(run)
                base = _min_sq_dist(p, chosen)
                for t, cand in enumerate(pending):
                    w = np.minimum(base, _sq_dist(p, cand))
                    out.append(_row(d, m, t, -1, float(w.sum()), None))
                    for trial in range(trials if more else 0):
                        hit = _draw(hashes, w, run.seed, slot + 1, t * 64 + trial)
                        if hit:
                            out.append(_row(d, m, t, trial, None, hit[1], coords=p[hit[0]]))
            return pd.DataFrame(out, columns=["m", "t", "l", "pot", "key", *[f"x{i}" for i in range(d)]])

        merged = _merge(points, d, score, ["m", "t", "l"], "pot double, key double")
        pots: dict[int, list[tuple[float, int]]] = {}
        draws: dict[tuple[int, int], list] = {}
        for r in merged:
            if r["l"] == -1:
                pots.setdefault(r["m"], []).append((r["pot"], r["t"]))
            elif r["x"] is not None:
                draws.setdefault((r["m"], r["t"]), []).append((r["l"], r["x"]))
        for m, (run, _, _, more, _) in enumerate(specs):
            if m not in pots:
                run.failed = True
                continue
            best_t = min(pots[m])[1]
            run.centres.append(list(run.pending[best_t]))
            nxt = sorted(draws.get((m, best_t), []))
            run.pending = [[float(v) for v in c[: len(run.cols)]] for _, c in nxt] if more else None
            if more and not run.pending:
                run.failed = True
        slot += 1
    for run in runs:
        if not run.keep_order:
            run.centres.sort()


def _draw_candidates(points: DataFrame, d: int, runs: list[_Run], trials_of, slot: int) -> None:
    """One pass drawing candidates for the next centre of every run that needs more centres."""
    plan = [run for run in runs if not run.failed and not run.pending and len(run.centres) < run.k]
    if not plan:
        return
    specs = [(run, np.array(run.centres, dtype="float64"), trials_of(run.k)) for run in plan]

    def step(x, specs=specs, slot=slot):
        out = []
        spaces = _Spaces(x)
        for m, (run, chosen, trials) in enumerate(specs):
            p = spaces.points(run)
            if not len(p):
                continue
            w = _min_sq_dist(p, chosen)
            for trial in range(trials):
                hit = _draw(spaces.hashes(run), w, run.seed, slot, trial)
                if hit:
                    out.append(_row(d, m, trial, hit[1], coords=p[hit[0]]))
        return pd.DataFrame(out, columns=["m", "l", "key", *[f"x{i}" for i in range(d)]])

    got: dict[int, list] = {}
    for r in _merge(points, d, step, ["m", "l"], "key double"):
        got.setdefault(r["m"], []).append((r["l"], r["x"]))
    for m, (run, _, _) in enumerate(specs):
        cands = sorted(got.get(m, []))
        if cands:
            run.pending = [[float(v) for v in c[: len(run.cols)]] for _, c in cands]
        else:
            run.failed = True


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances of rows of ``x`` to one centre, summed in feature order."""
    out = (x[:, 0] - c[0]) * (x[:, 0] - c[0])
    for f in range(1, x.shape[1]):
        out = out + (x[:, f] - c[f]) * (x[:, f] - c[f])
    return out


def _assign(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre (ties to the lower number) and its squared distance, centre by centre."""
    number, least = np.zeros(len(x), dtype="int64"), _sq_dist(x, centres[0])
    for j in range(1, len(centres)):
        d = _sq_dist(x, centres[j])
        np.copyto(number, j, where=d < least)
        np.minimum(least, d, out=least)
    return number, least


def _min_sq_dist(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _assign(x, centres)[1]


def _mix(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser, vectorised (uint64 arithmetic wraps modulo 2^64)."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _coordinate_hash(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each point's coordinates (equal points hash alike)."""
    with np.errstate(over="ignore"):
        h = np.full(len(x), np.uint64(0x243F6A8885A308D3))
        for f in range(x.shape[1]):
            h = _mix(h ^ np.ascontiguousarray(x[:, f]).view(np.uint64))
    return h


def _uniform_np(hashes: np.ndarray, seed: int, slot: int, trial: int) -> np.ndarray:
    """A uniform (0, 1) draw per point from its coordinate hash and the (seed, slot, trial) stream."""
    with np.errstate(over="ignore"):
        stream = _mix(np.array([(seed * 0x9E3779B97F4A7C15 + slot * 0x632BE59BD9B4E019 + trial) & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))
        h = _mix(hashes ^ stream[0])
    return ((h >> np.uint64(11)).astype("float64") + 0.5) / float(2**53)


def _lloyd_pass(points: DataFrame, d: int, runs: list[_Run]) -> dict[int, dict[int, tuple]]:
    plan = [
        (run, np.array(run.centres, dtype="float64"), None if run.prev is None else np.array(run.prev, dtype="float64"))
        for run in runs
    ]

    def step(x, plan=plan):
        out = []
        spaces = _Spaces(x)
        for m, (run, c, p) in enumerate(plan):
            pts = spaces.points(run)
            if not len(pts):
                continue
            a, dmin = _assign(pts, c)
            n = np.bincount(a, minlength=len(c))
            changed = n if p is None else np.bincount(a[_assign(pts, p)[0] != a], minlength=len(c))
            sums = [np.bincount(a, weights, len(c)).tolist() for weights in (dmin, *pts.T)]
            pad = [None] * (d - pts.shape[1])
            for j in np.flatnonzero(n).tolist():
                out.append((m, j, int(n[j]), sums[0][j], int(changed[j]), *[total[j] for total in sums[1:]], *pad))
        return pd.DataFrame(out, columns=["m", "j", "n", "sd", "sc", *[f"sx{f}" for f in range(d)]])

    schema = "m int, j int, n long, sd double, sc long, " + ", ".join(f"sx{f} double" for f in range(d))
    parts = _partition_pass(points, d, step, schema)
    sums = ["n", "sd", "sc", *[f"sx{f}" for f in range(d)]]
    rows = parts.groupBy("m", "j").agg(*[F.sum(c).alias(c) for c in sums]).collect()
    out: dict[int, dict[int, tuple]] = {}
    for r in rows:
        m, j = int(r["m"]), int(r["j"])
        width = len(runs[m].cols)
        out.setdefault(m, {})[j] = (int(r["n"]), float(r["sd"]), int(r["sc"]), [float(r[f"sx{f}"]) for f in range(width)])
    return out


def _iterate(points: DataFrame, d: int, runs: list[_Run], max_iter: int | None) -> None:
    """Lloyd passes over all runs together until each is at a fixed point, or has had ``max_iter`` passes."""
    active = [run for run in runs if not run.failed]
    while active:
        stats = _lloyd_pass(points, d, active)
        still = []
        for i, run in enumerate(active):
            groups = stats.get(i, {})
            run.iterations += 1
            new, counts = [], []
            for j, c in enumerate(run.centres):
                n, _, _, sums = groups.get(j, (0, 0.0, 0, None))
                counts.append(n)
                new.append([v / n for v in sums] if n else list(c))
            changed = sum(g[2] for g in groups.values())
            run.inertia = float(sum(g[1] for g in groups.values()))
            run.counts = counts
            run.stalled = 0 if run.inertia < run.lowest else run.stalled + 1
            run.lowest = min(run.lowest, run.inertia)
            if run.iterations > 1 and (changed == 0 or (max_iter is None and run.stalled >= STALLED)):
                run.centres = new
                run.converged = True
                continue
            run.prev = run.centres
            run.centres = new if run.keep_order else sorted(new)
            if max_iter is None or run.iterations < max_iter:
                still.append(run)
        active = still
    # Runs stopped by the iteration cap: measure counts and inertia at the final centres.
    capped = [run for run in runs if not run.failed and not run.converged]
    if capped:
        for run in capped:
            run.prev = None
        stats = _lloyd_pass(points, d, capped)
        for i, run in enumerate(capped):
            groups = stats.get(i, {})
            run.counts = [groups.get(j, (0,))[0] for j in range(len(run.centres))]
            run.inertia = float(sum(g[1] for g in groups.values()))


def fit_kmeans_specs(
    df: DataFrame, specs: Sequence[FitSpec], seed: int = 0, n_init: int = N_INIT
) -> dict[Hashable, KMeansModel]:
    """Fit every spec on the rows of ``df`` complete for its features, all in shared passes.

    Each spec gets ``n_init`` seeded greedy k-means++ starts; the fixed point
    with the lowest inertia and no empty cluster is returned. A model fitted in
    a scaled space labels rows of the equally scaled table.
    """
    columns: list[str] = []
    for sp in specs:
        columns += [f for f in sp.features if f not in columns]
    points = _spread(feature_points(df, columns)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = [
            _Run(sp, [columns.index(f) for f in sp.features], seed * 1_000_003 + i * 7919 + s)
            for i, sp in enumerate(specs)
            for s in range(n_init)
        ]
        _seed(points, len(columns), runs, lambda k: 2 + int(math.log(k)))
        _iterate(points, len(columns), runs, None)
    finally:
        points.unpersist()
    out = {}
    for sp in specs:
        good = [r for r in runs if r.spec is sp and not r.failed and r.counts and all(r.counts)]
        if not good:
            raise ValueError(f"no k-means start with {sp.k} non-empty clusters for {sp.key!r} (too few distinct points?)")
        best = min(good, key=lambda r: (r.inertia, r.seed))
        out[sp.key] = KMeansModel(list(sp.features), best.centres, best.counts, best.inertia, best.iterations, best.converged)
    return out


def fit_kmeans_many(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    seed: int = 0,
    n_init: int = N_INIT,
) -> dict[int, KMeansModel]:
    """Fit k-means for every ``k`` in ``ks`` on the complete rows of ``df``, all in shared passes."""
    return fit_kmeans_specs(df, [FitSpec(k, k, list(features)) for k in ks], seed, n_init)


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 0, n_init: int = N_INIT) -> KMeansModel:
    """Seeded, repeatable Euclidean k-means on the complete rows of ``df``."""
    return fit_kmeans_many(df, features, [k], seed, n_init)[k]


def lloyd_from_centres(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]], max_iter: int = MAX_ITER) -> KMeansModel:
    """Lloyd iterations from given centres, keeping their numbering; an empty cluster keeps its centre.

    Stops after the first iteration that changes no assignment, or after ``max_iter``.
    """
    features = list(features)
    points = _spread(complete_points(df, features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spec = FitSpec("given", len(centres), features)
        run = _Run(spec, list(range(len(features))), 0, [list(map(float, c)) for c in centres], keep_order=True)
        _iterate(points, len(features), [run], max_iter)
    finally:
        points.unpersist()
    return KMeansModel(features, run.centres, run.counts, run.inertia, run.iterations, run.converged)


def elbow(models: dict[int, KMeansModel]) -> list[tuple[int, float]]:
    return [(k, m.inertia) for k, m in sorted(models.items())]


def multi_k_labels(df: DataFrame, models: dict[int, KMeansModel], keep: Sequence[str], name: str = "cluster") -> DataFrame:
    """One row per input row and k: ``keep`` columns, ``k`` and the cluster under that k's model (one pass)."""
    labels = F.array(*[F.struct(F.lit(k).alias("k"), m.cluster_expr(df).alias(name)) for k, m in sorted(models.items())])
    return df.select(*keep, F.explode(labels).alias("_l")).select(*keep, F.col("_l.k").cast("int").alias("k"), F.col(f"_l.{name}").cast("int").alias(name))


