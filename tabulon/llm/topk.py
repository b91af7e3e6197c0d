"""Exact top-k search by inner product: Fagin's threshold algorithm.

Vectors lie in blocks. In a block every dimension has its list of components in order. Queries read
the lists from their best end in growing steps, score each vector met in any list in full, and
stop once their k-th best score beats the sum of what the lists still offer. A block's queries
share steps, so that scoring is a matrix product.

Defined cases: vectors that are null, empty or hold null or non-finite components take no part,
nor do rows without an id; vectors only meet vectors of their length; rows with the query's id
are its own and no result; ties go to the smaller id; equal rows count once. Scores must stay below 2^53.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.storage import saved, table

#: Vectors or queries of a block, and queries that share steps.
BLOCK_ROWS, QUERY_ROWS = 16384, 1024
BEST = 5
RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v array<double>): floor(scale * x) for each component, without the vectors that take no part."""
    whole = F.expr(f"transform(embedding, x -> floor({scale}D * cast(x as double)))")
    fit = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.where(fit).select("vec_id", F.transform(whole, lambda x: x.cast("double")).alias("v")).distinct()


def top_k(vectors: DataFrame, is_query: Column, k: int = BEST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, v) that is a query, the k best others.

    Every block of vectors meets every block of queries once; each pair gives k rows per query at most.
    """
    vectors = saved(vectors.withColumn("dims", F.size("v")), "vectors")
    sizes = vectors.groupBy("dims").agg(F.count("*").alias("n"), F.count_if(is_query).alias("asked")).where("asked > 0")
    sizes = sizes.select("dims", *(F.ceil(F.col(c) / block_rows).cast("int").alias(name) for c, name in (("n", "blocks"), ("asked", "parts"))))
    own = vectors.join(F.broadcast(sizes), "dims")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "v"), n).cast("int")
    blocks = own.select("dims", dealt("blocks").alias("block"), each("parts").alias("part"), "vec_id", "v")
    # Named anew, so that Spark can tell the two sides' columns apart.
    dims, vec_id, v = (F.col(c).alias(c) for c in ("dims", "vec_id", "v"))
    asked = own.where(is_query).select(dims, each("blocks").alias("block"), dealt("parts").alias("part"), vec_id, v)
    key = ["dims", "block", "part"]
    found = blocks.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(partial(_block_top, k=k), RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = rows["v"].combine_chunks()
    return rows["vec_id"].to_numpy(), np.asarray(flat.flatten()).reshape(len(flat), -1)


def _block_top(block: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    found = [(np.empty(0, np.int64),) * 3]
    if len(block) and len(asked):
        ids, vectors = _matrix(block)
        lists = np.argsort(vectors, axis=0, kind="stable")
        query_ids, queries = _matrix(asked)
        for i in range(0, len(queries), QUERY_ROWS):
            found += threshold_search(ids, vectors, lists, query_ids[i : i + QUERY_ROWS], queries[i : i + QUERY_ROWS], k)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def threshold_search(ids, vectors, lists, query_ids, queries, k):
    """The k best (query id, id, score) of each query; ``lists`` has each dimension's rows by ascending component."""
    n, dims = vectors.shape
    exact = np.float32 if np.abs(vectors).max() * np.abs(queries).max() * dims < 2**24 else np.float64
    vectors32, running = vectors.astype(exact), np.arange(len(queries))
    met, kept = np.zeros(n, bool), [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    depth, out = 0, []
    while len(running):
        step = min(n, max(4 * k, 4 * depth))
        ends = np.concatenate([lists[depth:step], lists[n - step : n - depth]])
        new = np.unique(ends[~met[ends]])
        met[new] = True
        scores = queries[running].astype(exact) @ vectors32[new].T
        low, high = vectors[lists[min(step, n - 1)], range(dims)], vectors[lists[max(n - 1 - step, 0)], range(dims)]
        offered = np.maximum(queries[running] * low, queries[running] * high).sum(1)
        still = []
        for q, row, bound in zip(running, scores, offered):
            row = np.where(ids[new] == query_ids[q], -np.inf, row)
            if len(row) > k:
                least = np.partition(row, -k)[-k]
                at = np.flatnonzero(row >= least)
            else:
                at = np.arange(len(row))
            best_ids, best = np.concatenate([kept[q][0], ids[new[at]]]), np.concatenate([kept[q][1], row[at]])
            order = np.lexsort((best_ids, -best))
            order = order[np.isfinite(best[order])][:k]
            kept[q] = best_ids[order], best[order]
            if step >= n or met.all() or len(order) == k and best[order[-1]] > bound:
                out.append((np.full(len(order), query_ids[q]), kept[q][0], kept[q][1].astype(np.int64)))
            else:
                still.append(q)
        running, depth = np.array(still, np.int64), step
    return out


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best others for every embedding whose id is divisible by 50."""
    return top_k(quantised(table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0)
