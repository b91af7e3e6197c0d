"""Token ids in compact binary files for training loaders.

Ids are ranked by frequency over the whole corpus, so that the most used ones are the smallest
numbers. A rank takes 1 to 4 bytes; its length minus one is two bits of a separate control byte
that four ranks share. Decoding looks up the lengths of a control byte's ranks in a table.

A folder holds ``ranks.bin`` (the id of each rank, little-endian 32-bit) and data files. A data file is a
run of blocks: six little-endian 64-bit numbers (documents, ids, control bytes, data bytes, and two
reserved), per document its id and number of ids, then the control bytes and the data bytes.
Files and the documents in them are in ascending order of document id.

Defined cases: a null text counts as empty and gives the end id alone; rows without a document id come
first and read back with a null id; equal ids are separate documents; an empty table gives no files. Files are written
through pyarrow's file systems, under a name of its own for each attempt of a task; only the
attempts that Spark commits are listed in the manifest, so a lost executor leaves nothing wrong.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from struct import pack
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabulon.llm.storage import saved, table
from tabulon.llm.words import chunks
from tabulon.session import fresh_shared_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Stems whose ids a Python worker remembers at a time.
REMEMBERED_STEMS = 1_500_000
MARKS = b".,;:!?"
#: The small letters up to U+00FF beyond ASCII, in the form in which the tokenizer's merges know their bytes.
LETTERS = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in "ªµºßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
#: Documents of a block at most, and ids after which a block ends.
BLOCK_DOCS, BLOCK_IDS = 4096, 1 << 22
#: Stands for a missing document id in the files.
NO_ID = -(1 << 63)
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

_known: dict[str, StemIds] = {}


def encode(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = more
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]].tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode`` turned into these bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class StemIds(dict):
    """The tokenizer's ids of stems (words in lower case) as bytes; a stem is encoded when it is first asked for."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, stem: bytes) -> bytes:
        # The tokenizer never joins a letter with a mark after it, so there is no need to remember both as one.
        if len(stem) > 1 and stem[-1] in MARKS and 97 <= stem[-2] <= 122:
            return self[stem[:-1]] + self[stem[-1:]]
        if stem.isalpha() and stem.islower():
            # Nothing to normalise or to split: the merges alone make the ids of a-z.
            ids = [t.id for t in self.model.tokenize(stem.decode())]
        else:
            word = stem.decode()
            if word.isalpha() and word.islower() and max(word) <= "ÿ":
                ids = [t.id for t in self.model.tokenize(word.translate(LETTERS))]
            else:
                ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        found = self[stem] = pack(f"<{len(ids)}I", *ids)
        return found


def word_ids(texts: list[bytes], tokenizer_json: str) -> Iterator[np.ndarray]:
    """The tokenizer's ids of each text.

    The tokenizer drops white space and never joins what it separates, so each distinct word is encoded once
    and remembered.
    """
    if tokenizer_json not in _known:
        _known[tokenizer_json] = StemIds(tokenizer_json)
    known = _known[tokenizer_json]
    for text in texts:
        if len(known) > REMEMBERED_STEMS:
            known.clear()
        yield np.frombuffer(b"".join(map(known.__getitem__, stems(text))), "<u4")


def stems(text: bytes) -> list[bytes]:
    """The words of a text in lower case.

    The tokenizer takes A-Z as a-z, so the ids stay the same, and there are fewer distinct words. Texts that may
    hold the name of a special token, where case counts, are only split.
    """
    return (text if b"<|" in text else text.lower()).split()


def write_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """Writes the files of ``docs`` (doc_id, text) to ``folder``; returns their manifest (file, path, docs, ids)."""
    spark = docs.sparkSession
    files = max(1, docs.rdd.getNumPartitions())
    edges = docs.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [0.5], 10_000)).first()[0] or []
    file = F.coalesce(F.size(F.filter(F.lit(edges), lambda e: e < F.col("doc_id"))), F.lit(0)) if edges else F.lit(0)
    tokens = docs.select("doc_id", "text").mapInArrow(partial(_tokenise, tokenizer_json=tokenizer_json, end_id=end_id), "doc_id long, n_tokens long, ids binary, counts binary")
    tokens = saved(tokens, "token-ids")
    counts = tokens.where("counts is not null").select("counts").mapInArrow(_add_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the tokenizer's vocabulary at most.
    by_rank = np.array([r.id for r in counts.orderBy(F.desc("n"), "id").collect()], "<u4")
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    with system.open_output_stream(f"{root}/ranks.bin") as out:
        out.write(by_rank.tobytes())
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    coded = tokens.where("ids is not null").select(file.alias("file"), "doc_id", "n_tokens", "ids").mapInArrow(partial(_encode, rank=rank), "file int, doc_id long, n_tokens long, control binary, data binary")
    ordered = coded.repartition(files, "file").sortWithinPartitions("file", "doc_id", "n_tokens", "data")
    return saved(ordered.mapInArrow(partial(_write, folder=folder), "file int, path string, docs long, ids long"), "token-manifest")


def read_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    start counts the ids of all documents before; the checksum is of the ids as little-endian 32-bit numbers.
    """
    # The manifest has one row per file, so ordering it in one task is cheap.
    placed = manifest.withColumn("first", F.sum("ids").over(Window.orderBy("file")) - F.col("ids"))
    spread = placed.select("path", "first").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(partial(_read, folder=folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def _tokenise(batches, tokenizer_json, end_id):
    counts = np.zeros(0, np.int64)
    for doc_ids, texts in chunks(batches):
        found = [np.append(ids, np.uint32(end_id)) for ids in word_ids(texts, tokenizer_json)]
        new = np.bincount(np.concatenate(found))
        counts = np.pad(counts, (0, max(0, len(new) - len(counts))))
        counts[: len(new)] += new
        planes = [ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for ids in found]
        yield _batch(doc_id=pa.array(doc_ids, pa.int64()), n_tokens=pa.array([len(x) for x in found], pa.int64()), ids=pa.array(planes, pa.binary()), counts=pa.nulls(len(found), pa.binary()))
    if len(counts):
        yield _batch(doc_id=pa.nulls(1, pa.int64()), n_tokens=pa.nulls(1, pa.int64()), ids=pa.nulls(1, pa.binary()), counts=pa.array([counts.astype("<i8").tobytes()], pa.binary()))


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _add_counts(batches):
    for batch in batches:
        for counts in batch["counts"].to_pylist():
            n = np.frombuffer(counts, "<i8")
            used = np.flatnonzero(n)
            yield _batch(id=pa.array(used, pa.int64()), n=pa.array(n[used], pa.int64()))


def _encode(batches, rank):
    for batch in batches:
        coded = [encode(rank[np.frombuffer(ids, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()]) for ids in batch["ids"].to_pylist()]
        yield _batch(file=batch["file"], doc_id=batch["doc_id"], n_tokens=batch["n_tokens"], control=pa.array([c for c, _ in coded], pa.binary()), data=pa.array([d for _, d in coded], pa.binary()))


def _write(batches, folder):
    system, root = fs.FileSystem.from_uri(folder)
    file, out, rows, done = None, None, [], None
    closed = lambda: _batch(file=pa.array([file], pa.int32()), path=pa.array([done[0]]), docs=pa.array([done[1]], pa.int64()), ids=pa.array([done[2]], pa.int64()))
    for row in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
        if row[0] != file:
            if out:
                _write_block(out, rows)
                out.close()
                yield closed()
            file, rows, done = row[0], [], [f"{row[0]:06d}-{uuid4().hex}.bin", 0, 0]
            out = system.open_output_stream(f"{root}/{done[0]}")
        rows.append(row[1:])
        done[1:] = done[1] + 1, done[2] + row[2]
        if len(rows) == BLOCK_DOCS or sum(r[1] for r in rows[-1:]) >= BLOCK_IDS:
            _write_block(out, rows)
            rows = []
    if out:
        _write_block(out, rows)
        out.close()
        yield closed()


def _write_block(out, rows):
    if rows:
        control, data = b"".join(r[2] for r in rows), b"".join(r[3] for r in rows)
        out.write(np.array([len(rows), sum(r[1] for r in rows), len(control), len(data), 0, 0], "<i8").tobytes())
        out.write(np.array([(NO_ID if r[0] is None else r[0], r[1]) for r in rows], "<i8").tobytes())
        out.write(control)
        out.write(data)


def read_blocks(file) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Document ids and each document's ranks, block by block, of an open data file."""
    while head := file.read(48):
        n, _, n_control, n_data, _, _ = np.frombuffer(head, "<i8").tolist()
        docs = np.frombuffer(file.read(16 * n), "<i8").reshape(-1, 2)
        control, data = file.read(n_control), file.read(n_data)
        lengths, at, byte, ranks = LENGTHS[np.frombuffer(control, np.uint8)], 0, 0, []
        for size in docs[:, 1].tolist():
            groups = -(-size // 4)
            used = int(lengths[at : at + groups].ravel()[:size].sum())
            ranks.append(decode(control[at : at + groups], data[byte : byte + used], size))
            at, byte = at + groups, byte + used
        yield docs[:, 0], ranks


def _read(batches, folder):
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/ranks.bin") as f:
        by_rank = np.frombuffer(f.read(), "<u4")
    for path, start in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
        with system.open_input_stream(f"{root}/{path}") as f:
            for doc_ids, ranks in read_blocks(f):
                sizes = np.array([len(r) for r in ranks], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                crcs = [crc32(by_rank[r].tobytes()) for r in ranks]
                yield _batch(doc_id=pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID), start=pa.array(starts), n_tokens=pa.array(sizes), ids_crc32=pa.array(crcs, pa.int64()))


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = fresh_shared_path(spark, "token-files")
    folder = folder if ":/" in folder else f"file://{folder}"
    return read_files(write_files(table(spark, data_dir, "documents"), folder, tokenizer_json), folder)
