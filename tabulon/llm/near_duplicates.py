"""Exact Jaccard join of documents on word shingles, with prefix trees.

1. Each document becomes a set of shingle hashes; documents with equal sets are one from then on.
2. Every shingle's document frequency is counted over the whole corpus. It gives the global order, and
   shingles of a single set cannot link anything, so only the others go on.
3. Two sets that link must share one of the rarest shingles of each (prefix filter). Sets that share such a
   shingle, directly or through others, form a candidate group; most sets are in none.
4. In each group the sets, most frequent shingles first, are stored in a prefix tree. A set searches the tree of those before
   it: common beginnings are compared once, and a subtree is left as soon as the shingles that remain
   cannot make up a link, or when all its sets are linked with the searching one already.

Groups beyond ``GROUP_SHINGLES`` are cut into blocks, which are joined alone, then leader against leader, then
pair by pair, except pairs that are one cluster by then. No step limits partners or candidates.

Defined cases: A-Z equal a-z and ASCII white space parts words; a text with fewer words than a
shingle has is one shingle; null, empty and blank texts have no shingles and link with nothing;
repeated ids are separate documents; a component without any id has none; an empty table gives no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.blocks import joined_in_blocks
from tabulon.llm.components import connected_components
from tabulon.llm.storage import per_group, saved, table
from tabulon.llm.words import chunks, shingle_hashes

SHINGLE_WORDS = 5
#: Percent of the union that two linked sets share at least.
PERCENT = 80
#: Shingles of the sets that one prefix tree may hold.
GROUP_SHINGLES = 4_000_000


def linked_documents(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links, the document's own included.
    """
    docs = docs.select("doc_id", "text")
    sets = saved(docs.mapInArrow(partial(_sizes, width=width), "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    links = saved(_links(_shared_shingles(docs, percent, width), group_shingles, percent), "links")
    sets = sets.join(links, "set_key", "left").withColumn("class", F.coalesce("root", "set_key"))
    ids = sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return sets.join(ids, "class", "left").select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def _set_key(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _sizes(batches, width):
    for doc_ids, texts in chunks(batches):
        found = [np.unique(h) for h in shingle_hashes(texts, width)]
        keys = [_set_key(s) if len(s) else None for s in found]
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "n_shingles": pa.array([len(s) for s in found], pa.int64()), "set_key": pa.array(keys, pa.int64())})


def _shared_shingles(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """(set_key, n, shingles, counts, rarest): the sets that may link, with the shingles that other sets have too."""
    spark = docs.sparkSession
    buckets = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions(), 32)
    lists = "bucket int, keys binary, sizes binary, lengths binary, shingles binary, counts binary"
    dealt = docs.select("text").mapInArrow(partial(_deal, width=width, buckets=buckets), lists)
    counted = dealt.groupBy("bucket").applyInArrow(per_group(_count, buckets=buckets), lists)
    shape = "set_key long, n long, weight long, shingles binary, counts binary, rarest array<long>"
    return saved(counted.groupBy("bucket").applyInArrow(per_group(_gather, percent=percent), shape), "shared-shingles")


def _rows(bucket, keys, sizes, owner, shingles, counts, six_bytes=False):
    """Rows of one list per bucket; entries are ordered by bucket, then owner."""
    out = []
    for own in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1) if len(bucket) else []:
        who, lengths = np.unique(owner[own], return_counts=True)
        values = shingles[own].astype("<i8")
        values = values.view("<u2").reshape(-1, 4)[:, :3].tobytes() if six_bytes else values.tobytes()
        out.append((int(bucket[own[0]]), keys[who].tobytes(), sizes[who].astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), values, None if counts is None else counts[own].astype("<u4").tobytes()))
    return pa.table(dict(zip(("bucket", "keys", "sizes", "lengths", "shingles", "counts"), [pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int32()] + [pa.binary()] * 5)])))


def _deal(batches, width, buckets):
    """Each bucket's shingles of a chunk of documents. 48 bits of a shingle and its bucket's number tell shingles apart."""
    drop = np.uint64(64 - 48 - (buckets.bit_length() - 1))
    for batch in batches:
        texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(0)], names=["id", "text"])
        for _, some in chunks([texts]):
            sets = {_set_key(s): s for h in shingle_hashes(some, width) if len(s := np.unique(h))}
            if sets:
                sizes = np.array([len(s) for s in sets.values()])
                shingles = (np.concatenate(list(sets.values())) >> drop).astype(np.int64)
                bucket = shingles % buckets
                order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.int64), kind="stable")
                yield from _rows(bucket[order], np.array(list(sets), "<i8"), sizes, np.repeat(np.arange(len(sizes)), sizes)[order], shingles[order] // buckets, None, True).to_batches()


def _joined(rows: pa.Table, six_bytes: bool = False):
    """All lists of a bucket: keys and sizes of the sets, lengths, and shingles."""
    read = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    shingles = read("shingles", "<u2" if six_bytes else "<i8")
    if six_bytes:
        shingles = np.pad(shingles.reshape(-1, 3), ((0, 0), (0, 1))).view("<i8").ravel()
    return read("keys", "<i8"), read("sizes", "<u4"), read("lengths", "<u4"), shingles


def _count(rows: pa.Table, buckets: int) -> pa.Table:
    """Keeps the shingles that at least two sets have, with their number of sets, dealt by set."""
    bucket = rows["bucket"][0].as_py()
    keys, sizes, lengths, shingles = _joined(rows, True)
    keys, first = np.unique(keys, return_index=True)
    kept = np.zeros(len(lengths), bool)
    kept[first] = True  # a set that several chunks have counts once
    place = np.zeros(len(lengths), np.int64)
    place[first] = np.arange(len(first))
    owner, shingles = np.repeat(place, lengths)[np.repeat(kept, lengths)], shingles[np.repeat(kept, lengths)]
    order = np.argsort(shingles, kind="stable")
    new = np.flatnonzero(np.diff(shingles[order], prepend=-1))
    runs = np.diff(np.append(new, len(order)))
    counts = np.empty(len(order), np.int64)
    counts[order] = np.repeat(runs, runs)
    shared = np.flatnonzero(counts > 1)
    target = (keys % buckets)[owner[shared]]
    shared = shared[np.lexsort((owner[shared], target))]
    return _rows((keys % buckets)[owner[shared]], keys, sizes[first], owner[shared], shingles[shared] * buckets + bucket, counts[shared])


def _gather(rows: pa.Table, percent: int) -> pa.Table:
    """The sets of a bucket that share enough shingles with others to link, most frequent shingles first."""
    keys, sizes, lengths, shingles = _joined(rows)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").astype(np.int64)
    keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
    owner = np.repeat(place, lengths)
    shared, sizes = np.bincount(owner, minlength=len(keys)), sizes[first].astype(np.int64)
    least = -(-sizes * percent // 100)
    able = (shared >= least)[owner]
    owner, shingles, counts = owner[able], shingles[able], counts[able]
    order = np.lexsort((shingles, -counts, owner))
    owner, shingles, counts = owner[order], shingles[order], counts[order]
    out = []
    for own in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(owner) else []:
        i = owner[own[0]]
        out.append((keys[i], sizes[i], len(own), shingles[own].tobytes(), counts[own].astype("<u4").tobytes(), shingles[own[least[i] - 1 :]]))
    names = ("set_key", "n", "weight", "shingles", "counts", "rarest")
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
    return pa.table({n: pa.array([r[i] for r in out], t) for i, (n, t) in enumerate(zip(names, types))})


def _links(sets: DataFrame, group_shingles: int, percent: int) -> DataFrame:
    """(set_key, root) for the sets of candidate groups; linked sets have one root."""
    keys = sets.select("set_key", F.explode("rarest").alias("shingle"))
    hubs = keys.groupBy("shingle").agg(F.min("set_key").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    groups = connected_components(keys.join(hubs, "shingle").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct())
    sets = sets.drop("rarest").join(groups.withColumnsRenamed({"node": "set_key", "component": "group"}), "set_key")
    return joined_in_blocks(sets, group_shingles, partial(_joined_groups, percent=percent))


def _joined_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Joins every ``group`` in a prefix tree of its own; the groups of one ``lot`` share a task."""
    columns = ["lot", "group", "set_key", "cluster", "n", "shingles", "counts"]
    return sets.select(*columns).groupBy("lot").applyInArrow(per_group(_join_lot, percent=percent), "set_key long, root long")


def _join_lot(lot: pa.Table, percent: int) -> pa.Table:
    keys, roots = [], []
    lot = lot.sort_by([("group", "ascending"), ("n", "ascending"), ("set_key", "ascending")])
    groups = lot["group"].to_numpy()
    ends = np.flatnonzero(np.diff(groups, append=groups[-1:] - 1)) + 1
    for start, end in zip([0, *ends.tolist()], ends.tolist()):
        part = lot.slice(start, end - start)
        own = part["set_key"].to_numpy()
        sets = [np.frombuffer(s, "<i8") for s in part["shingles"].to_pylist()]
        counts = [np.frombuffer(c, "<u4") for c in part["counts"].to_pylist()]
        roots.append(own[link(sets, counts, part["n"].to_pylist(), part["cluster"].to_pylist(), percent)])
        keys.append(own)
    return pa.table({"set_key": np.concatenate(keys), "root": np.concatenate(roots)})


class Node:
    """A run of shingles that all sets below begin with, after those of the nodes above."""

    __slots__ = ("run", "children", "ends", "least_n", "longest", "one")

    def __init__(self, run, least_n, longest, one):
        self.run, self.children, self.ends = run, {}, []
        self.least_n, self.longest = least_n, longest
        #: A set below if all below are linked with it, else None.
        self.one = one


def link(sets: list[np.ndarray], counts: list[np.ndarray], sizes: list[int], clusters: list[int], percent: int) -> np.ndarray:
    """For each set the index of one that stands for all it is linked with, directly or through others.

    ``sizes`` count whole sets, of which ``sets`` leaves out shingles that no other has. Sets of one cluster are linked from the start.
    """
    all_, first, place = np.unique(np.concatenate(sets), return_index=True, return_inverse=True)
    order = np.lexsort((all_, -np.concatenate(counts)[first].astype(np.int64)))
    rank = np.empty(len(all_), np.int64)
    rank[order] = np.arange(len(all_))
    sets = [np.sort(s) for s in np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])]
    above = list(range(len(sets)))

    def top(i):
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    known = {}
    for i, cluster in enumerate(clusters):
        above[top(i)] = top(known.setdefault(cluster, i))
    mine, root = np.zeros(len(all_), bool), Node(np.empty(0, np.int64), 0, 0, None)
    for i, own in enumerate(sets):
        mine[own] = True
        _search(root, i, own, mine, sizes, percent, above, top)
        mine[own] = False
        _insert(root, i, own, sizes[i], top)
    return np.array([top(i) for i in range(len(sets))])


def _search(root, i, own, mine, sizes, percent, above, top):
    todo = [(node, 0, 0) for node in root.children.values()]
    todo.sort(key=lambda x: mine[x[0].run[0]])
    while todo:
        node, depth, hits = todo.pop()
        if node.one is not None and top(node.one) == top(i):
            continue
        depth, hits = depth + len(node.run), hits + int(np.count_nonzero(mine[node.run]))
        rest = min(len(own) - int(np.searchsorted(own, node.run[-1], "right")), node.longest - depth)
        if (100 + percent) * (hits + rest) < percent * (sizes[i] + node.least_n):
            continue
        for other in node.ends:
            if (100 + percent) * hits >= percent * (sizes[i] + sizes[other]):
                above[top(i)] = top(other)
        below = [(child, depth, hits) for child in node.children.values()]
        if node.one is None:
            tops = {top(x) for x in node.ends} | {None if c.one is None else top(c.one) for c in node.children.values()}
            node.one = tops.pop() if len(tops) == 1 else None
        todo += sorted(below, key=lambda x: mine[x[0].run[0]])


def _insert(root, i, own, n, top):
    node, at = root, 0
    while at < len(own):
        child = node.children.get(own[at])
        if child is None:
            child = node.children[own[at]] = Node(own[at:], n, len(own), i)
            child.ends.append(i)
            return
        same = min(len(child.run), len(own) - at)
        differ = np.flatnonzero(child.run[:same] != own[at : at + same])
        same = int(differ[0]) if len(differ) else same
        if same < len(child.run):
            upper = Node(child.run[:same], child.least_n, child.longest, child.one)
            child.run = child.run[same:]
            upper.children[child.run[0]] = child
            node.children[own[at]] = child = upper
        child.least_n, child.longest = min(child.least_n, n), max(child.longest, len(own))
        if child.one is not None and top(child.one) != top(i):
            child.one = None
        node, at = child, at + same
    node.ends.append(i)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (with a column text) for each class of linked texts; texts without words all stay."""
    docs = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    linked = linked_documents(docs.select(F.col("_row").alias("doc_id"), "text"))
    return docs.join(linked.where("doc_id = component_id").select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their shingle count and the class of documents they are linked with."""
    return linked_documents(table(spark, data_dir, "documents"))
