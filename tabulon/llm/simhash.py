"""SimHash fingerprints, and all pairs of them within a Hamming radius.

Every run of three words votes with the bits of its hash; a run counts as often as it occurs. A fingerprint's bit is set
where most votes are for it, so texts that share most of their runs differ in few bits.

Defined cases: white space and A-Z against a-z make no difference; a text of fewer words votes as
a whole; null, empty and blank texts have the fingerprint of zeros; equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabulon.llm.storage import saved
from tabulon.llm.words import chunks, mixed, shingle_hashes

BITS = 128
#: Words of a term.
TERM_WORDS = 3
#: Runs whose bits are unpacked at a time.
STEP = 1 << 15


def simhash(hashes: np.ndarray, bits: int = BITS) -> bytes:
    """The fingerprint of a text's term hashes; ties leave a bit unset."""
    votes = np.zeros(bits, np.int64)
    for start in range(0, len(hashes), STEP):
        some = hashes[start : start + STEP]
        words = np.stack([mixed(some + np.uint64(i)) for i in range(bits // 64)], axis=1)
        votes += np.unpackbits(words.view(np.uint8), axis=1).sum(0, dtype=np.uint32)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _fingerprint(batches, columns):
    for batch in batches:
        found = {}
        for name, column in columns.items():
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch[column]], names=["id", "text"])
            found[name] = pa.array([simhash(h).hex() for _, some in chunks([texts]) for h in shingle_hashes(some, TERM_WORDS)], pa.string())
        kept = {c: batch[c] for c in batch.schema.names if c not in columns.values()}
        yield pa.RecordBatch.from_pydict(kept | found)


def fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """``docs`` with each text column named in ``texts`` (``name=column``) replaced by its hexadecimal fingerprint ``name``."""
    docs = docs.drop(*texts.keys() - set(texts.values()))
    kept = docs.drop(*texts.values())
    shape = StructType([*kept.schema, *(StructField(name, StringType()) for name in texts)])
    return docs.mapInArrow(partial(_fingerprint, columns=texts), shape)


def distance(a: Column, b: Column) -> Column:
    """Bits in which two hexadecimal fingerprints differ."""
    part = lambda x, i: F.conv(F.substring(x, i, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, BITS // 4, 8)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(a, b) / BITS


def near_fingerprints(prints: DataFrame, radius: int, keyed_blocks: int = 2) -> DataFrame:
    """(a, b, distance): all pairs a < b of distinct values of ``prints.fingerprint`` that differ in ``radius`` bits at most.

    The bits are cut into radius + keyed_blocks blocks. Whichever bits differ, ``keyed_blocks`` blocks stay
    equal, so one table per choice of that many blocks, joined with itself on them, misses no pair.
    Each pair comes from the first table that has it.
    """
    n = radius + keyed_blocks
    ends = [BITS // 4 * i // n for i in range(n + 1)]
    block = lambda x, i: F.substring(x, ends[i] + 1, ends[i + 1] - ends[i])
    distinct = prints.select("fingerprint").dropna().distinct()
    tables = [F.struct(F.lit(t).alias("t"), F.concat_ws("-", *(block(F.col("fingerprint"), i) for i in choice)).alias("key")) for t, choice in enumerate(combinations(range(n), keyed_blocks))]
    rows = saved(distinct.select("fingerprint", F.inline(F.array(*tables))), "fingerprint-tables")
    pairs = rows.withColumnRenamed("fingerprint", "a").join(rows.withColumnRenamed("fingerprint", "b"), ["t", "key"]).where("a < b")
    return pairs.select("a", "b", distance(F.col("a"), F.col("b")).alias("distance")).where(F.col("distance") <= radius).distinct()
