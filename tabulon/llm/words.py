"""Words of texts as numpy arrays, and a store that joins documents to facts about their words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.storage import saved

#: Bytes of text that a task holds as words at a time; a longer text is held alone.
CHUNK_BYTES = 4 << 20

STORE = "batch long, part int, ids array<long>, sizes array<int>, codes binary, words string, counts array<int>, counted binary"


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_BYTES) -> Iterator[tuple[list, ...]]:
    """The rows' columns as lists, the text (second column) as UTF-8 bytes with null as empty, up to ``most`` bytes of text at a time."""
    rows, size = [], 0
    for batch in batches:
        columns = [c.cast(pa.binary()) if i == 1 else c for i, c in enumerate(batch.columns)]
        for start in range(0, batch.num_rows, 256):
            for row in zip(*(c.slice(start, 256).to_pylist() for c in columns)):
                row = (row[0], row[1] or b"", *row[2:])
                if rows and size + len(row[1]) > most:
                    yield tuple(map(list, zip(*rows)))
                    rows, size = [], 0
                rows.append(row)
                size += len(row[1])
    if rows:
        yield tuple(map(list, zip(*rows)))
    # Workers are kept for later tasks; what this one read goes back to the machine.
    pa.default_memory_pool().release_unused()


def coded(texts: list[bytes], split: Callable[[bytes], list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words; each text's number of words; all texts' words in order, as indexes of the distinct ones."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    found = []
    for text in texts:
        words = split(text)
        found.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
    return list(index), np.array([len(x) for x in found], np.int64), np.concatenate(found) if found else np.empty(0, np.uint32)


def shingle_hashes(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its runs of ``width`` words, in order.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer words
    gives one hash of all of them; a text without words gives none.
    """
    words, sizes, codes = coded([t.lower() for t in texts], bytes.split)
    value = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[codes]
    runs = value[: max(0, len(value) - width + 1)].copy()
    for i in range(1, width):
        runs = mixed(runs) + value[i : i + len(runs)]
    runs = mixed(runs)
    start = 0
    for size in sizes.tolist():
        if size >= width:
            yield runs[start : start + size - width + 1]
        elif size:
            yield np.array([xxhash.xxh3_64_intdigest(value[start : start + size].tobytes())], np.uint64)
        else:
            yield np.empty(0, np.uint64)
        start += size


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_store(docs: DataFrame, split: Callable[[bytes], list[bytes]]) -> DataFrame:
    """Documents as codes of words, saved once; ``docs`` has an id, a text and whether its words count.

    Each chunk of documents gives a row with part -1 (ids, words per document, codes) and, for each
    part of the vocabulary, a row with the chunk's distinct words and their counts. Facts about
    words are thus looked up once per chunk and word, not per occurrence.
    """
    spark = docs.sparkSession
    parts = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    return saved(docs.mapInArrow(partial(_store, split=split, parts=parts), STORE), "words")


def _store(batches, split, parts):
    schema = pa.schema([("batch", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("words", pa.string()), ("counts", pa.list_(pa.int32())), ("counted", pa.binary())])
    first = TaskContext.get().partitionId() << 32
    for i, (ids, texts, counted) in enumerate(chunks(batches)):
        words, sizes, codes = coded(texts, split)
        counts = np.bincount(codes[np.repeat(np.array(counted, bool), sizes)], minlength=len(words))
        part = np.fromiter((crc32(w) % parts for w in words), np.int32, len(words))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        rows = [(first + i, -1, ids, sizes.tolist(), planes(place[codes]), None, None, np.array(counted, bool).tobytes())]
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if words else []:
            rows.append((first + i, int(part[own[0]]), None, None, None, b" ".join([words[j] for j in own]).decode(), counts[own].tolist(), None))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def planes(codes: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which compresses far better than number by number."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def vocabulary(store: DataFrame) -> DataFrame:
    """(part, word, n): every distinct word with its count over the documents that count."""
    n = int(store.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = store.where("part >= 0").select("part", "words", "counts").repartition(n, "part")
    return words.select("part", F.inline(F.arrays_zip(F.split("words", " ").alias("word"), F.col("counts").alias("n")))).groupBy("part", "word").agg(F.sum("n").alias("n"))


def with_word_facts(store: DataFrame, facts: DataFrame, use: Callable[..., pa.Table], schema: str, numbered: bool = False) -> DataFrame:
    """``use(ids, sizes, codes, lengths, values)`` for every chunk of documents.

    ``facts`` (part, word, value binary) covers the vocabulary. lengths has the bytes of each
    code's value, values all of them joined in the order of the codes. If ``numbered``, ``use`` also gets
    the chunk's number (``batch``) and whether each document counts (``counted``).
    """
    asked = store.where("part >= 0").select("batch", "part", "words")
    found = asked.groupBy("part").cogroup(facts.select("part", "word", "value").groupBy("part")).applyInArrow(_look_up, "batch long, part int, lengths binary, values binary")
    bodies = store.where("part = -1").select("batch", "ids", "sizes", "codes", "counted")
    return bodies.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(partial(_assemble, use=use, numbered=numbered), schema)


def _look_up(asked: pa.Table, facts: pa.Table) -> pa.Table:
    value = dict(zip(facts["word"].to_pylist(), facts["value"].to_pylist()))
    lengths, values = [], []
    for words in asked["words"]:
        found = [value[w] for w in words.as_py().split(" ")]
        lengths.append(np.fromiter(map(len, found), "<u4", len(found)).tobytes())
        values.append(b"".join(found))
    return pa.table({"batch": asked["batch"], "part": asked["part"], "lengths": pa.array(lengths, pa.binary()), "values": pa.array(values, pa.binary())})


def _assemble(body: pa.Table, found: pa.Table, use, numbered) -> pa.Table:
    found = found.sort_by("part")
    lengths = np.frombuffer(b"".join(found["lengths"].to_pylist()), "<u4").astype(np.int64)
    ids, sizes, codes = (body[c][0] for c in ("ids", "sizes", "codes"))
    if numbered:
        use = partial(use, batch=body["batch"][0].as_py(), counted=np.frombuffer(body["counted"][0].as_py(), bool))
    return use(ids.values, np.array(sizes.as_py(), np.int64), from_planes(codes.as_py()), lengths, b"".join(found["values"].to_pylist()))
