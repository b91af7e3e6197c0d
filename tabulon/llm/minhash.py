"""Near duplicates by MinHash signatures, every link confirmed on the whole sets.

1. Each document's shingles give a signature: for each of SYMBOLS hash functions 16 bits of the least hash. Two sets differ in
   about as many symbols as the share of shingles that they do not have in common.
2. A signature is cut into CHUNKS chunks. Signatures that differ in RADIUS symbols at most have two chunks or more with one
   different symbol at most (otherwise all but one would have two). So each chunk is entered once for each symbol left
   out, and an equi-join on what remains finds all these pairs. Sets of a similarity of 0.8 are further apart than RADIUS once in a million pairs.
3. What meets there and is near makes candidate groups. Only their sets are built again, in a second reading of
   the texts, and compared shingle by shingle.

An entry that more than BUCKET_SETS sets have is parted by a second chunk. Sets that still meet agree nearly everywhere and
are one candidate group. Groups beyond GROUP_SHINGLES are joined in blocks. No step limits partners or candidates.

Defined cases: A-Z equal a-z and ASCII white space parts words; a text with fewer words than a shingle has is one
shingle; null, empty and blank texts have no shingles and link with nothing; repeated ids are separate documents; a class
without any id has none; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.blocks import joined_in_blocks
from tabulon.llm.components import connected_components
from tabulon.llm.filters import filter_of, passes
from tabulon.llm.storage import per_group, saved, table
from tabulon.llm.words import chunks, mixed, shingle_hashes

SHINGLE_WORDS = 4
#: Percent of the union that two linked sets share at least.
PERCENT = 80
CHUNKS, CHUNK_SYMBOLS = 16, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
RADIUS = 2 * (CHUNKS - 1) - 1
#: Sets that are compared with each other because they share an entry.
BUCKET_SETS = 10_000
#: Shingles of the sets that one task compares at a time.
GROUP_SHINGLES = 2_000_000
FACTORS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A name for each set, scrambled; 0 for empty ones."""
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) if len(s) else 0 for s in sets], np.uint64).view(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SYMBOLS 16-bit symbols for each set of 64-bit hashes; no set is empty."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    least = np.stack([np.minimum.reduceat(joined * factor, starts) for factor in FACTORS], axis=1)
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def entries(signature: np.ndarray) -> np.ndarray:
    """For each signature, chunk and symbol left out: the chunk's other symbols and where they stand, in 64 bits."""
    chunks_ = signature.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.int64)
    out = []
    for left_out in range(CHUNK_SYMBOLS):
        a, b, c = (chunks_[:, :, i] for i in range(CHUNK_SYMBOLS) if i != left_out)
        out.append(a | b << 16 | c << 32 | (np.arange(CHUNKS) * CHUNK_SYMBOLS + left_out) << 48)
    return np.concatenate(out, axis=1)


def _signed(batches, width):
    for ids, texts in chunks(batches):
        sets = [np.unique(h) for h in shingle_hashes(texts, width)]
        keys, full = _set_keys(sets), [s for s in sets if len(s)]
        signed = iter(signatures(full)) if full else iter(())
        found = [next(signed).tobytes() if len(s) else None for s in sets]
        keys = pa.array(keys, mask=np.array([len(s) == 0 for s in sets]))
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_key": keys, "signature": pa.array(found, pa.binary())})


def _entered(batches):
    for batch in batches:
        signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        found = entries(signature)
        # Half of each symbol is enough to tell which sets are near.
        low = (signature & 0xFF).astype(np.uint8)
        lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
        yield pa.RecordBatch.from_pydict({"set_key": batch["set_key"], "entries": lists, "low": pa.array([x.tobytes() for x in low], pa.binary())})


def _near_in_buckets(rows: pa.Table) -> pa.Table:
    """Joins the sets of each bucket to the one from which steps between near signatures lead to them."""
    rows = rows.sort_by([("entry", "ascending"), ("set_key", "ascending")])
    keys, low = rows["set_key"].to_numpy(), np.frombuffer(b"".join(rows["low"].to_pylist()), np.uint8).reshape(-1, SYMBOLS)
    entry = rows["entry"].to_numpy()
    new = np.diff(entry, prepend=~entry[:1]) != 0
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    near = np.concatenate([(low[i : i + 100_000] != low[first[i : i + 100_000]]).sum(1) <= RADIUS for i in range(0, len(low), 100_000)])
    root = first.copy()
    for start in np.unique(first[~near]).tolist():
        rest = np.arange(start, np.searchsorted(first, start, "right"))
        while len(rest):
            top, todo, rest = rest[0], [rest[0]], rest[1:]
            root[top] = top
            while todo and len(rest):
                near_now = (low[rest] != low[todo.pop()]).sum(1) <= RADIUS
                root[rest[near_now]] = top
                todo += rest[near_now].tolist()
                rest = rest[~near_now]
    linked = root != np.arange(len(root))
    return pa.table({"a": keys[linked], "b": keys[root[linked]]})


def _candidates(sets: DataFrame, bucket_sets: int) -> DataFrame:
    """(set_key, group): sets that steps between near signatures lead to from each other."""
    sets = saved(sets.select("set_key", "signature").dropDuplicates(["set_key"]).mapInArrow(_entered, "set_key long, entries array<long>, low binary"), "entries")

    def shared(rows):
        sizes = rows.groupBy("entry").agg(F.count("*").alias("sets"), F.min("set_key").alias("hub")).where("sets > 1")
        return saved(rows.join(sizes, "entry"), "shared-entries")

    found = shared(sets.select("set_key", F.explode("entries").alias("entry")))
    large = found.where(F.col("sets") > bucket_sets)
    found, edges = found.where(F.col("sets") <= bucket_sets), None
    if not large.isEmpty():
        place = lambda entry: F.shiftright(entry, 50)
        second = large.join(sets.select("set_key", F.explode("entries").alias("other")), "set_key").where(place("entry") != place("other"))
        second = shared(second.select("set_key", F.xxhash64(F.least("entry", "other"), F.greatest("entry", "other")).alias("entry")).distinct())
        found = found.unionByName(second.where(F.col("sets") <= bucket_sets))
        edges = second.where(F.col("sets") > bucket_sets).select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    lots = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), found.count() // 500_000)
    found = found.select("set_key", "entry", F.pmod(F.xxhash64("entry"), F.lit(lots)).alias("lot")).join(sets.select("set_key", "low"), "set_key")
    near = found.groupBy("lot").applyInArrow(per_group(_near_in_buckets), "a long, b long")
    return connected_components((near if edges is None else near.union(edges)).distinct()).withColumnsRenamed({"node": "set_key", "component": "group"})


def _sets(batches, width, known):
    """The sets that the filter lets through, once for each task."""
    seen = set()
    for _, texts in chunks(batches):
        sets = [np.unique(h) for h in shingle_hashes(texts, width)]
        keys = _set_keys(sets)
        able = passes(known, keys)
        found = {k: s for k, s, ok in zip(keys.tolist(), sets, able) if ok and len(s) and k not in seen}
        seen |= found.keys()
        yield pa.RecordBatch.from_pydict({"set_key": pa.array(found, pa.int64()), "weight": pa.array(map(len, found.values()), pa.int64()), "shingles": pa.array([s.tobytes() for s in found.values()], pa.binary())})


def link(sets: list[np.ndarray], clusters: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of one that stands for all it is linked with, directly or through others.

    Sets of one cluster are linked from the start. Each set that is reached is compared with all that are not yet, at once.
    """
    sizes = np.array([len(s) for s in sets])
    every, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts, mine = np.cumsum(sizes) - sizes, np.zeros(len(every), bool)
    root, rest, gone, held = np.arange(len(sets)), np.arange(len(sets)), np.zeros(len(sets), bool), None
    while len(rest):
        top, todo, rest = rest[0], [rest[0]], rest[1:]
        gone[top] = True
        while todo and len(rest):
            if held is None or 2 * len(rest) < len(held):
                held = rest
                flat = np.concatenate([codes[starts[j] : starts[j] + sizes[j]] for j in held])
                begins = np.cumsum(sizes[held]) - sizes[held]
            i = todo.pop()
            own = codes[starts[i] : starts[i] + sizes[i]]
            mine[own] = True
            both = np.add.reduceat(mine[flat], begins, dtype=np.int64)
            mine[own] = False
            linked = ((100 + percent) * both >= percent * (sizes[i] + sizes[held])) | (clusters[held] == clusters[i])
            found = held[linked & ~gone[held]]
            root[found], gone[found] = top, True
            todo += found.tolist()
            rest = rest[~gone[rest]]
    return root


def _join_lot(rows: pa.Table, percent: int) -> pa.Table:
    rows = rows.sort_by([("group", "ascending"), ("set_key", "ascending")])
    groups, keys, clusters = (rows[c].to_numpy() for c in ("group", "set_key", "cluster"))
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    ends, roots = np.flatnonzero(np.diff(groups, append=~groups[-1:])) + 1, []
    for start, end in zip([0, *ends.tolist()], ends.tolist()):
        roots.append(keys[start:end][link(sets[start:end], clusters[start:end], percent)])
    return pa.table({"set_key": keys, "root": np.concatenate(roots)})


def linked_documents(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS, bucket_sets: int = BUCKET_SETS, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    component_id is the smallest id of the documents that links lead to; the document with it is kept.
    """
    docs = docs.select("doc_id", "text")

    def signed(batches):
        return _signed(batches, width)

    rows = saved(docs.mapInArrow(signed, "doc_id long, n_shingles long, set_key long, signature binary"), "signatures")
    groups = saved(_candidates(rows.where("set_key is not null"), bucket_sets), "candidate-groups")
    known = filter_of(groups.select("set_key"))

    def sets(batches):
        return _sets(batches, width, known)

    found = docs.mapInArrow(sets, "set_key long, weight long, shingles binary").dropDuplicates(["set_key"]).join(groups, "set_key")

    def join(sets):
        return sets.select("lot", "group", "set_key", "cluster", "shingles").groupBy("lot").applyInArrow(per_group(_join_lot, percent=percent), "set_key long, root long")

    links = saved(joined_in_blocks(found, group_shingles, join), "links")
    rows = rows.drop("signature").join(links, "set_key", "left").withColumn("class", F.coalesce("root", "set_key"))
    least = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    rows = rows.join(least, "class", "left").withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("least")))
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the class of documents that they are linked with, and whether they stay."""
    return linked_documents(table(spark, data_dir, "documents"))
