"""Quality classifier by co-training of a text view and a page view.

One logistic model sees only what a text says (hashed byte trigrams), another only facts about its page
(language, source, length, line and word lengths). They start from labelled documents. In every round each
names the unlabelled documents that it is confident about, and the other learns from them. At the
end both views are calibrated on labelled documents kept apart, and combined.

The models are fitted on at most ``LABELLED`` labelled and ``UNLABELLED`` unlabelled documents, chosen by hash of their
id; scoring covers every document in one pass without a shuffle.

Defined cases: null texts count as empty, null facts as a value of their own; documents without an id
are scored but never learned from; contradicting labels count as the lower one; without labels of both
classes every document scores 1 and is kept; an empty table gives no rows.
"""

from __future__ import annotations

from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabulon.llm.storage import table

LABELLED, UNLABELLED = 10_000, 10_000
ROUNDS = 3
#: A view is confident from this probability on, for either class.
CONFIDENT = 0.98
#: Documents with a lower combined probability of good quality are rejected.
#: Columns that scoring adds.
SCORES = ("_text_score", "_page_score", "_quality")
KEEP_FROM = 0.5
TRIGRAMS, FACTS = 1024, 64
STEPS, RATE, SHRINK = 300, 0.05, 1e-4
#: Bytes of a text whose trigrams are counted at a time.
STEP = 1 << 20
COLUMNS = ("text", "lang", "source")


def text_view(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, and how much the text repeats itself."""
    raw, counts = np.frombuffer(text, np.uint8), np.zeros(TRIGRAMS)
    for start in range(0, max(0, len(raw) - 2), STEP):
        b = raw[start : start + STEP + 2].astype(np.uint32)
        counts += np.bincount((b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761) >> 22, minlength=TRIGRAMS)
    share = counts / max(1, counts.sum())
    return np.append(np.sqrt(share), [(share**2).sum() * 10, np.log1p(np.count_nonzero(counts)) / 7, 1]).astype(np.float32)


def page_view(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source as hashed indicators, and the logarithms of length, line length and word length."""
    facts = np.zeros(FACTS, np.float32)
    for name, value in (("lang", lang), ("source", source)):
        facts[crc32(f"{name}={value}".encode()) % (FACTS - 4)] = 1
    n = len(text)
    facts[-4:] = np.log1p(n) / 10, np.log1p(n / (1 + text.count(b"\n"))) / 5, np.log1p(n / (1 + text.count(b" "))), 1
    return facts


def _views(columns: dict[str, list]) -> tuple[np.ndarray, np.ndarray]:
    texts = [t or b"" for t in columns["text"]]
    return np.stack([text_view(t) for t in texts]), np.stack([page_view(*x) for x in zip(texts, columns["lang"], columns["source"])])


def _pieces(batch: pa.RecordBatch):
    """Slices of a batch, with the columns that the views read as lists."""
    for start in range(0, batch.num_rows, 256):
        part = batch.slice(start, 256)
        yield part, {c: (part[c].cast(pa.binary()) if c == "text" else part[c]).to_pylist() for c in COLUMNS}


def _sample_views(batches):
    for part, columns in (x for batch in batches for x in _pieces(batch)):
        text, page = _views(columns)
        pack = lambda rows: pa.array([r.astype("<f2").tobytes() for r in rows], pa.binary())
        yield pa.RecordBatch.from_pydict({"quality": part["quality"], "text": pack(text), "page": pack(page)})


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Adam on all rows, both classes weighing the same."""
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
    w, m, v = np.zeros((3, x.shape[1]), np.float32)
    for step in range(1, STEPS + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) * weight
        gradient = x.T @ error + SHRINK * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def calibrate(scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``scores`` and a constant that turn them into the log-odds of class 1 (Newton's method)."""
    x, w = np.column_stack([scores, np.ones(len(y))]), np.zeros(scores.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return w


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> dict[str, np.ndarray] | None:
    """Fits both views; ``labels`` has 1, 0, or -1 for unlabelled rows. None if a class is missing."""
    known = np.flatnonzero(labels >= 0)
    apart, own = known[::4], np.delete(known, np.s_[::4])
    if min(len(np.unique(labels[apart])), len(np.unique(labels[own]))) < 2:
        return None
    free = np.flatnonzero(labels < 0)
    taught = [(own, labels[own])] * 2
    for _ in range(rounds + 1):
        models = [fit_linear(view[rows], y) for view, (rows, y) in zip(views, taught)]
        odds = [calibrate((view[apart] @ w)[:, None], labels[apart]) for view, w in zip(views, models)]
        for i, (view, w, (a, b)) in enumerate(zip(views, models, odds)):
            p = 1 / (1 + np.exp(-(view[free] @ w * a + b)))
            sure = np.maximum(p, 1 - p) >= CONFIDENT
            taught[1 - i] = np.append(own, free[sure]), np.append(labels[own], p[sure] > 0.5)
    scores = np.column_stack([view[apart] @ w for view, w in zip(views, models)])
    return {"text": models[0], "page": models[1], "text_odds": odds[0], "page_odds": odds[1], "both": calibrate(scores, labels[apart])}


def fitted(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> dict[str, np.ndarray] | None:
    """The classifier, from ``docs`` and ``labels`` (doc_id, quality)."""
    labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    others = docs.select("doc_id").dropna().distinct().join(labels, "doc_id", "left_anti")
    others = F.broadcast(others.orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled).withColumn("quality", F.lit(-1)))
    sample = docs.select("doc_id", *COLUMNS).join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int")).union(others)), "doc_id")
    rows = sample.select("quality", *COLUMNS).mapInArrow(_sample_views, "quality int, text binary, page binary").toArrow()
    if not len(rows):
        return None
    order = np.lexsort((np.array([crc32(t) for t in rows["text"].to_pylist()]), rows["quality"].to_numpy()))
    views = tuple(np.frombuffer(b"".join(rows[c].to_pylist()), "<f2").reshape(len(rows), -1)[order].astype(np.float32) for c in ("text", "page"))
    return co_train(views, rows["quality"].to_numpy()[order])


def _score(batches, model):
    chance = lambda odds: 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    for part, columns in (x for batch in batches for x in _pieces(batch)):
        if model is None:
            scores = [np.ones(part.num_rows)] * 3
        else:
            text, page = (view @ model[k] for view, k in zip(_views(columns), ("text", "page")))
            (a, b), (c, d), both = model["text_odds"], model["page_odds"], model["both"]
            scores = [chance(text * a + b), chance(page * c + d), chance(np.column_stack([text, page]) @ both[:2] + both[2])]
        yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (s.astype(np.float64) for s in scores))], names=[*part.schema.names, *SCORES])


def scored(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """``docs`` with _text_score, _page_score and their combination _quality, the probabilities
    of good quality. Columns of these names are replaced."""
    added = SCORES
    docs = docs.drop(*added)
    shape = StructType([*docs.schema, *(StructField(c, DoubleType()) for c in added)])
    return docs.mapInArrow(partial(_score, model=model), shape)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with both views' scores, the combined one, and whether they are kept."""
    docs = table(spark, data_dir, "documents")
    found = scored(docs.select("doc_id", *COLUMNS), fitted(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", F.col("_text_score").alias("text_score"), F.col("_page_score").alias("page_score"), F.col("_quality").alias("quality"), (F.col("_quality") >= KEEP_FROM).alias("keep"))
