"""Seeded train / validate / test split with exact sizes.

Rows are ordered by a seeded 64-bit hash of their values; the first
``ceil(test x n)`` rows go to test, the next ``ceil(validate x (n - test))`` to
validate and the rest to train. Only the two boundary hash values are needed,
and ``select_ranks`` finds them with distributed counting passes over a cached
column of hashes. Every row is then labelled by comparing its hash with the two
boundaries: a projection, no sort and no shuffle.

Rows that share a boundary hash are (barring a hash collision) exact copies.
They may need to be divided between two splits, so that group is collapsed to
its distinct rows with a multiplicity (map-side combined, however many copies
there are) and re-expanded with exact per-split counts in bounded chunks. A
group of copies holding a large share of the table therefore never lands in
one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.order_stats import select_ranks

SPLITS = ("test", "validate", "train")
EXPAND_CHUNK = 100_000


def split_sizes(n: int, test: float = 0.15, validate: float = 0.2) -> tuple[int, int, int]:
    """(train, validate, test) sizes: test ``ceil(test x n)``, validate ``ceil(validate x (n - test))``."""
    n_test = math.ceil(test * n)
    n_val = math.ceil(validate * (n - n_test))
    return n - n_test - n_val, n_val, n_test


def row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def split_train_validate_test(
    df: DataFrame, seed: int = 123, test: float = 0.15, validate: float = 0.2, name: str = "split"
) -> DataFrame:
    """All rows of ``df`` plus ``name`` in {'train', 'validate', 'test'} with exact sizes.

    Membership is a function of the seed and the row's values only: the same on
    every run and partitioning.
    """
    hashes = df.select(row_hash(df, seed).alias("_h")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = hashes.count()
        if n == 0:
            return df.withColumn(name, F.lit(None).cast("string"))
        _, n_val, n_test = split_sizes(n, test, validate)
        r1, r2 = n_test, n_test + n_val
        found = select_ranks(hashes, "_h", {None: sorted({r1, r2})})
    finally:
        hashes.unpersist()
    b1, b2 = found[(None, r1)], found[(None, r2)]

    h = F.col("_h")
    label = (
        F.when(h < F.lit(b1.value), "test")
        .when(h == F.lit(b1.value), _whole_group_label(b1, r1, r2))
        .when(h < F.lit(b2.value), "validate")
        .when(h == F.lit(b2.value), _whole_group_label(b2, r1, r2))
        .otherwise("train")
    )
    labelled = df.withColumn("_h", row_hash(df, seed))

    mixed = {}
    for b in (b1, b2):
        counts = _label_counts(b.below, b.equal, r1, r2)
        if sum(1 for c in counts.values() if c) > 1:
            mixed[b.value] = counts
    if not mixed:
        # Every boundary group falls wholly inside one split: a plain projection.
        return labelled.withColumn(name, label).drop("_h")
    plain = labelled.where(~h.isin(list(mixed))).withColumn(name, label).drop("_h")
    expanded = _expand_boundaries(labelled.where(h.isin(list(mixed))), df.columns, mixed, name)
    return plain.unionByName(expanded)


def _label_counts(below: int, equal: int, r1: int, r2: int) -> dict[str, int]:
    """Rows of a group at ranks below+1..below+equal falling in each split."""
    n_test = min(max(r1 - below, 0), equal)
    n_val = min(max(r2 - below, 0), equal) - n_test
    return {"test": n_test, "validate": n_val, "train": equal - n_test - n_val}


def _whole_group_label(b, r1: int, r2: int) -> Column:
    counts = _label_counts(b.below, b.equal, r1, r2)
    for s in SPLITS:
        if counts[s] == b.equal:
            return F.lit(s)
    return F.lit(None).cast("string")


def _expand_boundaries(rows: DataFrame, columns: list[str], boundaries: dict[int, dict[str, int]], name: str) -> DataFrame:
    """Re-create the rows of mixed boundary groups with exact per-split counts.

    Each group is collapsed to distinct rows with multiplicities (bounded: rows
    sharing one 64-bit hash), which are ordered by their values and dealt the
    group's split counts in order. The copies are rebuilt in chunks of at most
    ``EXPAND_CHUNK`` rows spread over tasks.
    """
    spark = rows.sparkSession
    distinct = rows.groupBy("_h", *columns).agg(F.count(F.lit(1)).alias("_m")).collect()
    parts = []
    for hv, counts in boundaries.items():
        group = sorted((r for r in distinct if r["_h"] == hv), key=lambda r: tuple((v is None, str(v)) for v in r[1:-1]))
        remaining = [[s, counts[s]] for s in SPLITS if counts[s]]
        for r in group:
            m = r["_m"]
            while m:
                take = min(m, remaining[0][1])
                parts.append((*[r[c] for c in columns], remaining[0][0], take))
                m -= take
                remaining[0][1] -= take
                if remaining[0][1] == 0:
                    remaining.pop(0)
    schema = rows.select(*columns).schema.add(name, "string").add("_m", "long")
    plan = spark.createDataFrame(parts, schema)
    chunks = plan.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 1) / EXPAND_CHUNK).cast("long")))
    ).withColumn("_k", F.least(F.col("_m") - F.col("_chunk") * EXPAND_CHUNK, F.lit(EXPAND_CHUNK)).cast("int"))
    n_chunks = max(1, sum(math.ceil(p[-1] / EXPAND_CHUNK) for p in parts))
    spread = chunks.repartition(min(n_chunks, spark.sparkContext.defaultParallelism))
    return spread.withColumn("_x", F.explode(F.array_repeat(F.lit(0), F.col("_k")))).select(*columns, name)


def take_split(df: DataFrame, which: str, name: str = "split") -> DataFrame:
    return df.where(F.col(name) == F.lit(which))
