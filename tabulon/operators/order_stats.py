"""Exact order statistics without gathering a column into one task.

``select_ranks`` finds the value at given 1-based ranks of a numeric column,
optionally per group, by narrowing a value range:

1. one aggregate gives each group's count, min, max and approximate distinct
   count;
2. while a target's range still holds many distinct values, one aggregate
   counts the rows in ``BUCKETS`` equal-width sub-ranges of every open range
   (a ``groupBy(range, bucket)`` with map-side combine, so its result is at
   most ``ranges x BUCKETS`` small rows), and the target moves into the
   sub-range that holds its rank;
3. once a range holds at most ``EXACT_LIMIT`` distinct values, one
   ``groupBy(range, value).count()`` settles the rank exactly.

Before step 2, the first pass also asks ``percentile_approx`` (bounded
memory per group) for values just below and above each wanted rank; one
pass then counts the rows under each such bracket and the values inside it,
which settles most targets exactly after two passes. A bracket that misses is
detected exactly and its target falls back to the narrowing steps.

In steps 2 and 3 the running count that finds a target's bucket or value is a
window per range (at most ``BUCKETS`` or ``EXACT_LIMIT`` rows each), joined to
a tiny table of targets, so each pass returns one row per target to the
driver. Every pass is a distributed aggregation whose size is bounded by the
bucket count or the exact limit, never by the row count; heavy repeats of one
value collapse in the map-side combine. Spark's ``percentile`` keeps every distinct
value of a group in one buffer, which does not survive a column with billions
of distinct values; this does.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 4096
EXACT_LIMIT = 4096
# percentile_approx accuracy for the first bracket around each rank, and the
# bracket half-width in units of its rank error.
ACCURACY = 10_000
BRACKET_MARGIN = 4.0
# Brackets assume groups of at least this many rows (smaller ones settle exactly anyway).
BRACKET_MIN_ROWS = EXACT_LIMIT


@dataclass
class RankResult:
    value: float | int
    below: int  # rows of the group with a smaller value
    equal: int  # rows of the group with exactly this value


@dataclass
class _Target:
    group: Hashable
    rank: int
    lo: float | int
    hi: float | int
    below: int
    done: RankResult | None = None
    exact: bool = False


def group_profiles(df: DataFrame, value: str, group: str | None) -> dict[Hashable, tuple[int, object, object, int]]:
    """(count, min, max, approximate distinct) of ``value`` per group (key ``None`` without groups)."""
    return profile_pass(df, value, group, ())[0]


def profile_pass(
    df: DataFrame, value: str, group: str | None, fractions: Sequence[float], moments: bool = False
) -> tuple[dict[Hashable, tuple[int, object, object, int]], dict[Hashable, dict[float, object]], dict[Hashable, tuple]]:
    """Profiles per group, approximate quantiles at ``fractions`` (rank error <= 1 / ACCURACY) and,
    with ``moments``, each group's mean and sample standard deviation, all in one aggregation."""
    aggs = [
        F.count(F.col(value)).alias("n"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.approx_count_distinct(value, 0.05).alias("nd"),
    ]
    fracs = sorted(set(fractions))
    if fracs:
        aggs.append(F.percentile_approx(value, fracs, ACCURACY).alias("pa"))
    if moments:
        aggs += [F.avg(value).alias("mean"), F.stddev_samp(value).alias("std")]
    rows = (df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)).collect()
    prof, approx, extra = {}, {}, {}
    for r in rows:
        if not r["n"]:
            continue
        key = r[group] if group else None
        prof[key] = (r["n"], r["lo"], r["hi"], r["nd"])
        if fracs:
            approx[key] = dict(zip(fracs, r["pa"]))
        if moments:
            extra[key] = (r["mean"], r["std"])
    return prof, approx, extra


def quantile_fractions(qs: Sequence[float]) -> list[float]:
    """Fractions to bracket every quantile in ``qs`` (sized for the smallest group that needs brackets)."""
    return sorted({f for q in qs for f in bracket_fractions(q, BRACKET_MIN_ROWS)})


def bracket_fractions(q: float, n: int) -> tuple[float, float]:
    """Fractions whose approximate quantiles enclose the exact value at position (n-1)q."""
    margin = BRACKET_MARGIN / ACCURACY + 2.0 / max(n, 1)
    return round(max(0.0, q - margin), 12), round(min(1.0, q + margin), 12)


def select_ranks(
    df: DataFrame,
    value: str,
    ranks: dict[Hashable, Iterable[int]],
    group: str | None = None,
    profiles: dict[Hashable, tuple[int, object, object, int]] | None = None,
    brackets: dict[tuple[Hashable, int], tuple[object, object]] | None = None,
) -> dict[tuple[Hashable, int], RankResult]:
    """Values at 1-based ``ranks`` (ascending order) of the non-null ``value`` per group.

    ``df`` must contain only rows to rank (nulls of ``value`` are ignored).
    ``ranks`` maps a group value (``None`` without groups) to its wanted ranks.
    ``brackets`` may give, per (group, rank), approximate bounds of the value;
    each is verified exactly, and a wrong one only costs the narrowing passes.
    """
    data = df.select(*([F.col(group).alias("_g")] if group else []), F.col(value).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    gcol = "_g" if group else None
    prof = profiles if profiles is not None else group_profiles(data, "_v", gcol)
    targets = _targets(prof, ranks)
    given = dict(brackets or {})
    for t in targets:
        if t.done is None and prof[t.group][3] <= EXACT_LIMIT:
            # Few distinct values: the whole range is a bracket that cannot miss.
            given[(t.group, t.rank)] = (t.lo, t.hi)
    todo = [t for t in targets if t.done is None and (t.group, t.rank) in given]
    if todo:
        _settle_brackets(data, gcol, todo, given, prof)
    return _finish(data, gcol, targets)


def _targets(prof, ranks) -> list[_Target]:
    targets: list[_Target] = []
    for g, rs in ranks.items():
        if g not in prof:
            continue
        n, lo, hi, nd = prof[g]
        for r in rs:
            if not 1 <= r <= n:
                raise ValueError(f"rank {r} outside 1..{n} for group {g!r}")
            t = _Target(g, r, lo, hi, 0)
            if lo == hi:
                t.done = RankResult(lo, 0, n)
            elif nd <= EXACT_LIMIT:
                t.exact = True
            targets.append(t)
    return targets


def _finish(data: DataFrame, gcol: str | None, targets: list[_Target]) -> dict[tuple[Hashable, int], RankResult]:
    while True:
        open_targets = [t for t in targets if t.done is None]
        if not open_targets:
            break
        exact = [t for t in open_targets if t.exact]
        if exact:
            _settle_exactly(data, gcol, exact)
            continue
        _narrow(data, gcol, open_targets)
    return {(t.group, t.rank): t.done for t in targets}


def _in_ranges(data: DataFrame, gcol: str | None, ranges: Sequence[tuple[Hashable, object, object]]) -> DataFrame:
    """Rows of ``data`` inside any of ``ranges``, tagged with the range id ``_r`` and its bounds.

    A broadcast join on the group key (the range table has one row per open
    range) followed by a bounds filter in the value's own type, so long keys
    compare exactly.
    """
    spark = data.sparkSession
    vtype = data.schema["_v"].dataType
    gtype = data.schema[gcol].dataType if gcol else T.IntegerType()
    schema = T.StructType(
        [
            T.StructField("_r", T.IntegerType()),
            T.StructField("_rg", gtype),
            T.StructField("_lo", vtype),
            T.StructField("_hi", vtype),
        ]
    )
    table = spark.createDataFrame([(i, g if gcol else 0, lo, hi) for i, (g, lo, hi) in enumerate(ranges)], schema)
    keyed = data if gcol else data.withColumn("_g0", F.lit(0))
    key = gcol or "_g0"
    joined = keyed.join(F.broadcast(table), keyed[key] == table["_rg"])
    return joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))


def _ranges_of(targets: Sequence[_Target]) -> tuple[list[tuple], dict[tuple, int]]:
    ranges: list[tuple] = []
    index: dict[tuple, int] = {}
    for t in targets:
        key = (t.group, t.lo, t.hi)
        if key not in index:
            index[key] = len(ranges)
            ranges.append(key)
    return ranges, index


def _targets_frame(data: DataFrame, targets: Sequence[_Target], index: dict[tuple, int]) -> DataFrame:
    """Small table of (range id, target number, rank within the range) for a join."""
    rows = [(index[(t.group, t.lo, t.hi)], i, t.rank - t.below) for i, t in enumerate(targets)]
    return data.sparkSession.createDataFrame(rows, "_r int, _t int, _k long")


def _locate(counts: DataFrame, order: str, targets: DataFrame) -> list:
    """Per target, the row of ``counts`` (per range, ordered by ``order``) where the running count reaches its rank.

    The running sum is a window per range over at most ``BUCKETS`` or
    ``EXACT_LIMIT`` rows; only one row per target is returned.
    """
    w = Window.partitionBy("_r").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumn("_cum", F.sum("n").over(w))
    hits = running.join(F.broadcast(targets), "_r").where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("n") < F.col("_k")))
    return hits.collect()


def _narrow(data: DataFrame, gcol: str | None, targets: Sequence[_Target]) -> None:
    ranges, index = _ranges_of(targets)
    frac = (F.col("_v").cast("double") - F.col("_lo").cast("double")) / (F.col("_hi").cast("double") - F.col("_lo").cast("double"))
    bucket = F.least(F.floor(frac * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
    counts = (
        _in_ranges(data, gcol, ranges)
        .withColumn("_b", bucket)
        .groupBy("_r", "_b")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_v").alias("lo"),
            F.max("_v").alias("hi"),
            F.approx_count_distinct("_v", 0.05).alias("nd"),
        )
    )
    for hit in _locate(counts, "_b", _targets_frame(data, targets, index)):
        t = targets[hit["_t"]]
        t.below += hit["_cum"] - hit["n"]
        t.lo, t.hi = hit["lo"], hit["hi"]
        if t.lo == t.hi:
            t.done = RankResult(t.lo, t.below, hit["n"])
        elif hit["nd"] <= EXACT_LIMIT:
            t.exact = True


def _settle_exactly(data: DataFrame, gcol: str | None, targets: Sequence[_Target]) -> None:
    ranges, index = _ranges_of(targets)
    counts = (
        _in_ranges(data, gcol, ranges)
        .groupBy("_r", "_v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    for hit in _locate(counts, "_v", _targets_frame(data, targets, index)):
        t = targets[hit["_t"]]
        t.done = RankResult(hit["_v"], t.below + hit["_cum"] - hit["n"], hit["n"])


def _settle_brackets(
    data: DataFrame,
    gcol: str | None,
    targets: Sequence[_Target],
    brackets: dict[tuple[Hashable, int], tuple[object, object]],
    prof: dict[Hashable, tuple[int, object, object, int]],
) -> None:
    """One pass settling targets inside their approximate brackets.

    Per bracket, rows below it are counted under a NULL key and the values in
    it are counted one by one; a running sum (NULLs first) then gives every
    value's exact rank. A target whose rank falls outside its bracket keeps
    its full range for the narrowing passes. Brackets likely to hold more than
    ``EXACT_LIMIT`` distinct values are not tried.
    """
    usable = []
    for t in targets:
        lo, hi = brackets[(t.group, t.rank)]
        n, glo, ghi, nd = prof[t.group]
        share = 2.0 * (BRACKET_MARGIN / ACCURACY + 2.0 / max(n, 1))
        if lo is None or hi is None or (nd > EXACT_LIMIT and nd * share * 4 > EXACT_LIMIT):
            continue
        usable.append((t, lo, hi))
    if not usable:
        return
    ranges: list[tuple] = []
    index: dict[tuple, int] = {}
    for t, lo, hi in usable:
        key = (t.group, lo, hi)
        if key not in index:
            index[key] = len(ranges)
            ranges.append(key)
    spark = data.sparkSession
    vtype = data.schema["_v"].dataType
    gtype = data.schema[gcol].dataType if gcol else T.IntegerType()
    table = spark.createDataFrame(
        [(i, g if gcol else 0, lo, hi) for i, (g, lo, hi) in enumerate(ranges)],
        T.StructType(
            [
                T.StructField("_r", T.IntegerType()),
                T.StructField("_rg", gtype),
                T.StructField("_lo", vtype),
                T.StructField("_hi", vtype),
            ]
        ),
    )
    keyed = data if gcol else data.withColumn("_g0", F.lit(0))
    key = gcol or "_g0"
    joined = keyed.join(F.broadcast(table), keyed[key] == table["_rg"]).where(F.col("_v") <= F.col("_hi"))
    counts = joined.groupBy("_r", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_kv")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("_r").orderBy(F.col("_kv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumn("_cum", F.sum("n").over(w))
    wanted = spark.createDataFrame(
        [(index[(t.group, lo, hi)], i, t.rank) for i, (t, lo, hi) in enumerate(usable)], "_r int, _t int, _k long"
    )
    hits = running.join(F.broadcast(wanted), "_r").where(
        (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("n") < F.col("_k"))
    )
    for hit in hits.collect():
        if hit["_kv"] is None:
            continue  # the rank lies below the bracket
        t = usable[hit["_t"]][0]
        t.done = RankResult(hit["_kv"], hit["_cum"] - hit["n"], hit["n"])


def interpolation_ranks(n: int, q: float) -> tuple[int, int, float]:
    """1-based ranks around position (n-1)q and the interpolation fraction."""
    pos = (n - 1) * q
    lower = math.floor(pos)
    frac = pos - lower
    upper = min(lower + 1, n - 1) if frac > 0 else lower
    return lower + 1, upper + 1, frac


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    group: str | None = None,
    profiles: dict | None = None,
    approx: dict[Hashable, dict[float, object]] | None = None,
) -> dict[Hashable, dict[float, float]]:
    """Linearly interpolated quantiles at position (n-1)q of the sorted non-null values, per group."""
    data = df.select(*([F.col(group)] if group else []), F.col(value)).where(F.col(value).isNotNull())
    approx = approx or {}
    if profiles is None:
        profiles, approx, _ = profile_pass(data, value, group, quantile_fractions(qs))
    prof = profiles
    wanted: dict[Hashable, set[int]] = defaultdict(set)
    plan: dict[tuple[Hashable, float], tuple[int, int, float]] = {}
    brackets: dict[tuple[Hashable, int], tuple[object, object]] = {}
    for g, (n, _, _, _) in prof.items():
        for q in qs:
            lo_r, hi_r, frac = interpolation_ranks(n, q)
            plan[(g, q)] = (lo_r, hi_r, frac)
            wanted[g].update({lo_r, hi_r})
            if g in approx:
                f_lo, f_hi = bracket_fractions(q, BRACKET_MIN_ROWS)
                for r in (lo_r, hi_r):
                    brackets[(g, r)] = (approx[g][f_lo], approx[g][f_hi])
    found = select_ranks(data, value, wanted, group, prof, brackets)
    out: dict[Hashable, dict[float, float]] = defaultdict(dict)
    for (g, q), (lo_r, hi_r, frac) in plan.items():
        a = float(found[(g, lo_r)].value)
        b = float(found[(g, hi_r)].value)
        out[g][q] = a + (b - a) * frac if frac > 0 else a
    return out


def grouped_quantiles(counted: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of any number of groups, as one row per group.

    ``counted`` has the columns g (group), v (a distinct value of it, a double) and c (its number of rows). The result has g, n
    and a column for each entry of ``quantiles``. Each group's range is cut into ``BUCKETS`` parts
    that are ordered on their own, so a large group spreads over many tasks.
    """
    spans = counted.groupBy("g").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.sum("c").alias("n"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.floor((F.col("v") - F.col("_lo")) / width * BUCKETS)).otherwise(0)
    placed = counted.join(spans, "g").select("g", "v", "c", "n", bucket.alias("_b"))
    before = Window.partitionBy("g").orderBy("_b")
    starts = placed.groupBy("g", "_b").agg(F.sum("c").alias("_c")).select("g", "_b", (F.sum("_c").over(before) - F.col("_c")).alias("_start"))
    within = Window.partitionBy("g", "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.join(starts, ["g", "_b"]).withColumn("_upto", F.col("_start") + F.sum("c").over(within))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("c") <= place) & (place < F.col("_upto")), F.col("v")))

    found = {}
    for name, q in quantiles.items():
        place = (F.col("n") - 1) * F.lit(q)
        found[name] = F.struct(at(F.floor(place)).alias("a"), at(F.ceil(place)).alias("b"), F.max(place - F.floor(place)).alias("f"))
    rows = ranked.groupBy("g", "n").agg(*[c.alias(name) for name, c in found.items()])
    return rows.select("g", "n", *[(F.col(f"{q}.a") + (F.col(f"{q}.b") - F.col(f"{q}.a")) * F.col(f"{q}.f")).alias(q) for q in quantiles])


def _stacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_s")
        )
        .select("_s.column", "_s.value")
        .where(F.col("value").isNotNull())
    )


def column_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> dict[str, dict[float, float]]:
    """Quantiles of several columns in shared passes (columns are stacked as groups).

    ``df`` must already have missing values (NaN included) turned into nulls.
    The stacked values are persisted for the few passes of the search.
    """
    return {c: s["quantiles"] for c, s in column_summaries(df, columns, qs, moments=False).items()}


def column_summaries(
    df: DataFrame, columns: Sequence[str], qs: Sequence[float], moments: bool = True
) -> dict[str, dict]:
    """Per column: count, min, max, mean and sample std of the non-null values, and exact quantiles.

    One aggregation over the stacked columns gives the counts, extremes,
    moments and the approximate brackets of the quantiles; one more pass
    settles the quantiles exactly (more only if a bracket misses).
    ``df`` must already have missing values (NaN included) turned into nulls.
    """
    if not columns:
        return {}
    stacked = _stacked(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prof, approx, extra = profile_pass(stacked, "value", "column", quantile_fractions(qs), moments)
        quant = exact_quantiles(stacked, "value", qs, group="column", profiles=prof, approx=approx) if prof else {}
    finally:
        stacked.unpersist()
    out = {}
    for c in columns:
        n, lo, hi, _ = prof.get(c, (0, None, None, 0))
        mean, std = extra.get(c, (None, None))
        out[c] = {"count": n, "min": lo, "max": hi, "mean": mean, "std": std, "quantiles": dict(quant.get(c, {}))}
    return out
