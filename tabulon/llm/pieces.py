"""SentencePiece encoding and decoding on a relational lattice.

A text falls apart into words wherever no piece of the model can reach across: before spaces, and between
characters that pieces never hold together, such as letters and full stops. Every distinct word of the
corpus is encoded once: its substrings are exploded and joined with the piece table, the matches
are the edges of the word's lattice, and an aggregate over them finds the path. For unigram models that is the
Viterbi path of the highest total score. Byte-pair models define their encoding by merges, best piece
first, so for them the aggregate follows the merges over the same edges. Documents then look up their words.

Defined cases: null and empty texts have no pieces; characters without a piece become byte pieces;
repeated ids are separate documents; an empty table gives no rows. Models must
keep texts as they are (no normalisation, spaces kept, a space added in front), and have byte pieces.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tabulon.llm.storage import per_group, saved, setting, table
from tabulon.llm.words import chunks, coded, from_planes, planes
from tabulon.session import fresh_shared_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
MARK = SPACE.encode()
#: Characters of the longest word whose lattice is worked out in Spark: a path is the set bits of a long.
#: The model's library encodes longer words, and those with late pieces (runs of spaces, as a rule).
LONGEST_WORD = 60
#: What the path loses for a character that no piece has, beyond the lowest score.
UNKNOWN_PENALTY = 10.0
#: Bytes of text whose words are looked up together: the more, the fewer words are asked for twice.
CHUNK_BYTES = 16 << 20

STORE = "batch long, part int, words binary, ids array<long>, sizes array<int>, codes binary"


@dataclass
class PieceModel:
    """The piece table (piece, id, score), the ids of the 256 byte pieces, and the library's own form.

    That form puts no space in front of a text, so that it encodes a word as it is.
    """

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    merges: bool
    proto: bytes

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as f:
            proto = f.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(proto)
        own = model.normalizer_spec
        if own.precompiled_charsmap or own.remove_extra_whitespaces or not own.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are can be used")
        kinds = type(model.pieces[0])
        pieces = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        if len(byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p, *_ in pieces):
            raise ValueError("the model needs byte pieces and no pieces that cross a space")
        own.add_dummy_prefix = False
        return cls(pieces, byte_ids, model.trainer_spec.model_type == 2, model.SerializeToString())

    def word_pattern(self) -> str:
        """Matches one word after the other: spaces, then characters that pieces hold together."""
        leader: dict[str, str] = {}

        def first(c: str) -> str:
            while leader.setdefault(c, c) != c:
                c = leader[c]
            return c

        for piece in (p.lstrip(SPACE) for p, *_ in self.pieces):
            for a, b in zip(piece, piece[1:]):
                leader[first(a)] = first(b)
        groups = defaultdict(list)
        for c in leader:
            groups[first(c)].append(c)
        runs = [f"[{re.escape(''.join(g))}]+" for g in sorted(groups.values(), key=len, reverse=True)]
        return f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+"

    def late_pieces(self) -> list[str]:
        """Pieces that are not yet in two parts when it is their turn, after all merges into better pieces.

        Any other piece is merged at its turn or never, so one pass over the edges, best first, makes all merges.
        """
        score = {p: s for p, _, s in self.pieces}
        late = []
        for piece, own in score.items() if self.merges else ():
            parts = list(piece)
            while better := [(-score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if score.get(a + b, own) > own]:
                i = min(better)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) > 2:
                late.append(piece)
        return late


def stretches(text: bytes) -> list[bytes]:
    """A text's spaces, by the model's mark, each run with what follows up to the next; one space goes before the text."""
    if b"  " in text or MARK in text or text[:1] == b" " or text[-1:] == b" ":
        marked = SPACE + text.decode().replace(" ", SPACE)
        return " ".join(re.findall(f"{SPACE}+[^{SPACE}]*", marked)).encode().split(b" ")
    return (MARK + text.replace(b" ", b" " + MARK)).split(b" ") if text else []


def split_words(found: Iterable[bytes], pattern: str) -> Iterator[list[str]]:
    """The words of each stretch by ``word_pattern``."""
    return map(re.compile(pattern).findall, map(bytes.decode, found))


def encoded_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """(part, word, ids): the piece ids of each row of ``words`` (part, word), of 1 to LONGEST_WORD characters and without late pieces."""
    spark = words.sparkSession
    longest = max((len(p) for p, *_ in model.pieces), default=1)
    # Every word also meets the empty piece, so that words without any other edge stay.
    pieces = F.broadcast(spark.createDataFrame([*model.pieces, ("", -1, 0.0)], "piece string, id int, score double"))
    starts = words.select("part", "word", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("start"))
    spans = starts.select("*", F.explode(F.expr(f"sequence(if(start = 0, 0, 1), least({longest}, length(word) - start))")).alias("size"))
    edges = spans.withColumn("piece", F.expr("substring(word, start + 1, size)")).join(pieces, "piece").withColumns({
        "stop": F.expr("start + size"),
        "ends": F.expr("shiftleft(1L, start) | shiftleft(1L, start + size)"),
        "inside": F.expr("shiftleft(1L, start + size) - shiftleft(1L, start + 1)"),
    })
    # Best pieces first, and of equal ones the leftmost.
    edge = F.struct((-F.col("score")).alias("cost"), "start", "stop", "id", "ends", "inside")
    lattice = edges.groupBy("part", "word").agg(F.sort_array(F.collect_list(edge)).alias("edges")).withColumn("edges", F.filter("edges", lambda e: e["id"] >= 0))
    # A path is a long whose set bits are the places where a piece starts or ends.
    return lattice.withColumn("path", F.expr(_merged_path() if model.merges else _best_path(min((s for *_, s in model.pieces), default=0.0)))).select("part", "word", _path_ids(model.byte_ids).alias("ids"))


def _merged_path() -> str:
    """Starts from single characters and makes each merge, best first, whose two parts are there at its turn."""
    return """aggregate(edges, shiftleft(1L, length(word) + 1) - 1L,
        (path, e) -> if((path & e.ends) = e.ends and bit_count(path & e.inside) = 1, path & ~e.inside, path))"""


def _best_path(lowest: float) -> str:
    """Viterbi: for each place the best total score of a path from the start, and that path."""
    unknown = f"struct(done[i - 1].score - {UNKNOWN_PENALTY - lowest}D as score, done[i - 1].path | shiftleft(1L, i) as path)"
    known = "transform(filter(edges, e -> e.stop = i), e -> struct(done[e.start].score - e.cost as score, done[e.start].path | shiftleft(1L, i) as path))"
    return f"""aggregate(sequence(1, length(word)), array(struct(0D as score, 1L as path)),
        (done, i) -> array_append(done, array_max(array_append({known}, {unknown}))), done -> element_at(done, -1).path)"""


def _path_ids(byte_ids: list[int]) -> Column:
    """The ids of a path's pieces; a character without a piece gives those of its bytes."""
    code = "cast(conv(substring(hex(encode(substring(word, a + 1, 1), 'UTF-8')), 2 * k - 1, 2), 16, 10) as int)"
    bytes_ = f"transform(sequence(1, octet_length(substring(word, a + 1, 1))), k -> element_at(array({', '.join(map(str, byte_ids))}), 1 + {code}))"
    taken = "sort_array(transform(filter(edges, e -> (path & e.ends) = e.ends and (path & e.inside) = 0), e -> struct(e.start as start, e.id as id)))"
    found = "transform(filter(taken, e -> e.start = a), e -> e.id)"
    starts = "filter(sequence(0, length(word) - 1), a -> getbit(path, a) = 1)"
    every = f"flatten(transform({starts}, a -> transform(array({found}), x -> if(size(x) = 0, {bytes_}, x))[0]))"
    return F.expr(f"transform(array({taken}), taken -> if(size(taken) = bit_count(path) - 1, transform(taken, e -> e.id), {every}))[0]")


def _by_library(frames, proto):
    model = SentencePieceProcessor(model_proto=proto)
    for words in frames:
        yield words.assign(ids=model.encode(words["word"].tolist(), num_threads=1))


def decoded(ids: np.ndarray, pieces: list[bytes]) -> bytes:
    """The text of piece ids; ``pieces`` has each id's bytes, with spaces for the space mark."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))[1:]


def piece_bytes(model: PieceModel) -> list[bytes]:
    out = [b""] * (1 + max([i for _, i, _ in model.pieces] + model.byte_ids))
    for piece, i, _ in model.pieces:
        out[i] = piece.replace(SPACE, " ").encode()
    for value, i in enumerate(model.byte_ids):
        out[i] = bytes([value])
    return out


def _in_parts(words: Iterable[str], parts: int) -> tuple[list[bytes], np.ndarray]:
    """Distinct words as bytes, in order of part and bytes; and the part of each."""
    words = sorted(map(str.encode, words))
    part = np.fromiter((crc32(w) % parts for w in words), np.int32, len(words))
    order = np.argsort(part, kind="stable")
    return [words[i] for i in order.tolist()], part[order]


def _store(batches, pattern, parts):
    """For each chunk its documents as places in its vocabulary; and that vocabulary, part by part."""
    schema = pa.schema([("batch", pa.int64()), ("part", pa.int32()), ("words", pa.binary()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("codes", pa.binary())])
    first = TaskContext.get().partitionId() << 32
    for batch, (ids, texts) in enumerate(chunks(batches, CHUNK_BYTES), first):
        found, sizes, codes = coded(texts, stretches)
        split = list(split_words(found, pattern))
        words, part = _in_parts(set(chain.from_iterable(split)), parts)
        place = {w.decode(): i for i, w in enumerate(words)}
        flat, lengths = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.uint32), np.fromiter(map(len, split), np.int64, len(split))
        sums = np.append(0, np.cumsum(lengths[codes]))
        sizes = np.diff(sums[np.append(0, np.cumsum(sizes))])
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
        # A chunk without words still asks, for none.
        rows = [(batch, int(part[a]) if words else 0, compress(b" ".join(words[a:b])), None, None, None) for a, b in zip(edges, edges[1:])]
        rows.append((batch, -1, None, ids, sizes.tolist(), planes(_gathered(flat, (np.cumsum(lengths) - lengths)[codes], lengths[codes]))))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _merged(rows: pa.Table) -> pa.Table:
    """A part's vocabulary in order, as a row without a chunk; and for each chunk the places of its words there, as steps."""
    lists = [text.split(b" ") if text else [] for text in map(decompress, rows["words"].to_pylist())]
    words = sorted(set().union(*lists))
    place = {w: i for i, w in enumerate(words)}
    steps = [planes(np.diff(np.fromiter(map(place.__getitem__, own), np.int64, len(own)), prepend=0)) for own in lists]
    batches = [*rows["batch"].to_pylist(), None]
    return pa.table({"part": pa.array([rows["part"][0].as_py()] * len(batches), pa.int32()), "batch": pa.array(batches, pa.int64()), "steps": pa.array([*steps, None], pa.binary()), "words": pa.array([None] * len(steps) + [b" ".join(words).decode()])})


def _gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and lengths, one after the other."""
    return flat[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))]


def _look_up(asked: pa.Table, facts: pa.Table) -> pa.Table:
    """The piece ids of each chunk's words of a part."""
    ids = facts["ids"].combine_chunks().take(pc.sort_indices(facts["word"]))
    lengths, flat = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
    starts, found = np.cumsum(lengths) - lengths, []
    for steps in asked["steps"].to_pylist():
        own = np.cumsum(from_planes(steps), dtype=np.int64)
        found.append((compress(planes(lengths[own])), compress(planes(_gathered(flat, starts[own], lengths[own])))))
    return pa.table({"batch": asked["batch"], "part": asked["part"], "lengths": pa.array([x[0] for x in found], pa.binary()), "ids": pa.array([x[1] for x in found], pa.binary())})


def _documents(rows: pa.Table, folder: str, pieces: list[bytes]) -> pa.Table:
    """Joins the ids of each document's words, for a chunk that is read from the folder, and checks them by decoding."""
    rows = rows.sort_by("part")
    lengths, flat = (np.concatenate([from_planes(decompress(x)) for x in rows[c].to_pylist()]).astype(kind) for c, kind in (("lengths", np.int64), ("ids", np.int32)))
    system, root = fs.FileSystem.from_uri(folder)
    chunk = parquet.read_table(f"{root}/batch={rows['batch'][0].as_py()}", filesystem=system, partitioning=None, columns=["ids", "sizes", "codes"], filters=[("part", "=", -1)])
    starts, codes = np.cumsum(lengths) - lengths, from_planes(chunk["codes"][0].as_py())
    out, sums, end = [], [], 0
    for size in chunk["sizes"][0].as_py():
        own = codes[end : end + size]
        end += size
        out.append(_gathered(flat, starts[own], lengths[own]))
        sums.append(crc32(decoded(out[-1], pieces)))
    sizes = np.array([len(x) for x in out], np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(out)))
    return pa.table({"doc_id": chunk["ids"][0].values, "n_pieces": pa.array(sizes), "pieces": lists, "decoded_crc32": pa.array(sums, pa.int64())})


def encoded(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and the CRC-32 of the decoded text, for every row of ``docs`` (doc_id, text).

    Documents are saved once, as codes in chunks, and never move between tasks: whoever gets the ids of a chunk's
    words reads the chunk from its file.
    """
    spark = docs.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    folder = fresh_shared_path(spark, "words")
    store = docs.select("doc_id", "text").mapInArrow(partial(_store, pattern=model.word_pattern(), parts=4 * n), STORE)
    store.write.option("compression", "zstd").partitionBy("batch").parquet(folder)
    asked = spark.read.schema(STORE).parquet(folder).where("part >= 0").select("part", "batch", "words")
    merged = saved(asked.groupBy("part").applyInArrow(per_group(_merged), "part int, batch long, steps binary, words string"), "vocabulary")
    # Parts stay together from here on, so that a word's edges are grouped without a shuffle.
    words = merged.where("batch is null and words != ''").select("part", "words").repartition(n, "part").select("part", F.explode(F.split("words", " ")).alias("word"))
    special = F.length("word") > LONGEST_WORD
    if late := model.late_pieces():
        special |= F.col("word").rlike("|".join(map(re.escape, late)))
    rest = words.where(special).mapInPandas(partial(_by_library, proto=model.proto), "part int, word string, ids array<int>")
    facts = encoded_words(words.where(~special), model).union(rest)
    places = merged.where("batch is not null").selectExpr("part as part", "batch", "steps")
    found = places.groupBy("part").cogroup(facts.groupBy("part")).applyInArrow(_look_up, "batch long, part int, lengths binary, ids binary")
    # A part has far more words than a hash aggregate keeps apart before it sorts after all.
    with setting(spark, "spark.sql.execution.useObjectHashAggregateExec", "false"):
        found = saved(found, "word-pieces")
    folder = folder if ":/" in folder else f"file://{folder}"
    return found.groupBy("batch").applyInArrow(per_group(_documents, folder=folder, pieces=piece_bytes(model)), "doc_id long, n_pieces long, pieces array<int>, decoded_crc32 long")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of all documents; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    model = PieceModel.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
    return encoded(table(spark, data_dir, "documents"), model)
