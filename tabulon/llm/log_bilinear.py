"""Log-bilinear language model, trained with noise-contrastive estimation, and the scores it gives to texts.

Tokens are the words between ASCII white space, A-Z in lower case, and one end per text. Every word that
occurs ``LEAST`` times has vectors of its own, as context and as prediction. The two words before, as vectors
through a matrix for each distance, predict the next one in two steps: first its class, then the word within the class.
The ``LISTED`` most frequent words and the end are classes by themselves; the other words are dealt into groups, whose
number and size grow with the square root of the vocabulary. Only words that are rarer still form one
class in which a word's share comes from its count. Both steps are normalised over all that could follow.

Word counts and training cover all documents that are not held out. For the classes, every task trains on its own
documents from a common start, and Spark averages the models after each round. The vectors of a group's
words are then trained in one task, which gets all tokens that they occur in; no task or driver holds the whole vocabulary.

Defined cases: null and empty texts are an end alone; words that training never saw share one
smoothed place; without training documents scores come from the untrained model; equal rows are separate documents; an
empty table gives no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.storage import per_group, saved, table
from tabulon.llm.words import vocabulary, with_word_facts, word_store

#: Most frequent words that are classes by themselves; then come the end, the class of rare words, the place before a text, and the groups.
LISTED = 1022
END, REST, BEGIN, GROUPS = LISTED, LISTED + 1, LISTED + 2, LISTED + 3
#: Classes without the groups.
CLASSES = LISTED + 2
#: Occurrences from which on a word has its own vectors.
LEAST = 5
DIMENSIONS = 32
#: Each round trains on another share of the documents, so that all are used once.
ROUNDS = 3
BATCH, NOISE, RATE = 1024, 64, 0.1
#: Tokens that are trained on or scored at a time.
STEP = 1 << 18

Model = dict[str, np.ndarray]
SHAPES = {"context": (CLASSES + 1, DIMENSIONS), "near": (DIMENSIONS, DIMENSIONS), "far": (DIMENSIONS, DIMENSIONS), "target": (CLASSES, DIMENSIONS), "bias": (CLASSES,)}
#: A word's count, its class, and its place in the group.
FACT = np.dtype([("n", ">i8"), ("class", ">u2"), ("slot", ">u2")])
#: A vector in steps of its own size.
SMALL = np.dtype([("step", "<f4"), ("steps", "i1", DIMENSIONS)])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_words", "<i8"), ("n_known", "<i8"), ("n_rest", "<i8"), ("log_counts", "<f8"), ("log_rest", "<f8"), ("model_score", "<f8")])
#: Tokens of a chunk whose words are in one group; or, with a negative group, the chunk's documents.
MEMBERS = "group long, batch long, owners binary, learned binary, slots binary, guesses binary, documents binary"


def lower_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _small(vectors: np.ndarray) -> np.ndarray:
    out = np.empty(len(vectors), SMALL)
    out["step"] = np.maximum(np.abs(vectors).max(1), 1e-6) / 127
    out["steps"] = np.rint(vectors / out["step"][:, None])
    return out


def _vectors(small: np.ndarray) -> np.ndarray:
    return small["steps"] * small["step"][:, None]


def _classes(ids, sizes, codes, lengths, values, batch, counted):
    """The classes of each learned document's words, and their places in the groups."""
    fact = np.frombuffer(values, FACT)
    classes, slots = (fact[c].astype("<u2")[codes] for c in ("class", "slot"))
    ends = np.cumsum(sizes)
    own = [(slots[e - n : e].tobytes(), classes[e - n : e].tobytes()) for e, n, c in zip(ends.tolist(), sizes.tolist(), counted) if c]
    return pa.table({"doc_id": ids.filter(pa.array(counted)), "slots": pa.array([x[0] for x in own], pa.binary()), "classes": pa.array([x[1] for x in own], pa.binary())})


def contexts(classes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts with the two before each; and each text's number of tokens."""
    end = np.array([END], "<u2").tobytes()
    now = np.frombuffer(b"".join(c + end for c in classes), "<u2").astype(np.int64)
    sizes = np.array([len(c) // 2 + 1 for c in classes])
    starts = np.cumsum(sizes) - sizes
    near, far = np.roll(now, 1), np.roll(now, 2)
    near[starts] = far[starts] = BEGIN
    far[(starts + 1)[sizes > 1]] = BEGIN
    return now, near, far, sizes


def _lots(batches):
    """Rows as lists of columns, about STEP tokens at a time."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += len(row[-1]) // 2 + 1
            if size >= STEP:
                yield list(zip(*rows))
                rows, size = [], 0
    if rows:
        yield list(zip(*rows))


def _shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return SHAPES | {"context": (classes + 1, DIMENSIONS), "target": (classes, DIMENSIONS), "bias": (classes,)}


def untrained(noise: np.ndarray, seed: int = 5) -> Model:
    """Small random vectors; the biases alone give the noise distribution."""
    random = np.random.default_rng(seed)
    model = {k: random.normal(0, 0.1, shape).astype(np.float32) for k, shape in _shapes(len(noise)).items()}
    return model | {"near": model["near"] + np.eye(DIMENSIONS, dtype=np.float32), "far": model["far"] + np.eye(DIMENSIONS, dtype=np.float32), "bias": np.log(np.maximum(noise, 1e-30)).astype(np.float32)}


def _change(values: np.ndarray, squares: np.ndarray, rows: np.ndarray | None, gradient: np.ndarray) -> None:
    """A step of AdaGrad for some rows, or for all if ``rows`` is None."""
    if rows is not None:  # sum the gradients of equal rows
        place = np.argsort(rows.astype(np.uint16), kind="stable")
        rows = rows[place]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        rows, gradient = rows[first], np.add.reduceat(gradient[place], first, axis=0)
    at = slice(None) if rows is None else rows
    squares[at] += gradient**2
    values[at] += RATE * gradient / np.sqrt(squares[at])


class Contrast:
    """Tells what follows from noise, which is drawn by the shares ``noise``."""

    def __init__(self, noise: np.ndarray, random: np.random.Generator):
        self.log_noise = np.log(np.maximum(noise, 1e-30) * NOISE).astype(np.float32)
        self.cumulative, self.random = np.cumsum(noise), random

    def errors(self, guess, target, bias, w):
        """Drawn noise, the errors for what follows (``w``) and for the noise, and the gradient of ``guess``."""
        false = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE) * self.cumulative[-1]), len(bias) - 1)
        vw, vf = target[w], target[false]
        true_error = 1 / (1 + np.exp((guess * vw).sum(1) + bias[w] - self.log_noise[w])) / len(w)
        false_error = -1 / (1 + np.exp(-(guess @ vf.T + bias[false] - self.log_noise[false]))) / len(w)
        return false, true_error, false_error, true_error[:, None] * vw + false_error @ vf


def train(model: Model, squares: Model, tokens: tuple[np.ndarray, ...], noise: np.ndarray, random: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over the tokens; changes ``model`` and its sums of squared gradients."""
    now, near, far = tokens
    contrast, order = Contrast(noise, random), random.permutation(len(now))
    change = lambda name, rows, gradient: _change(model[name], squares[name], rows, gradient)
    for start in range(0, len(order), BATCH):
        own = order[start : start + BATCH]
        w, a, b = now[own], near[own], far[own]
        va, vb = model["context"][a], model["context"][b]
        guess = va @ model["near"] + vb @ model["far"]
        false, true_error, false_error, back = contrast.errors(guess, model["target"], model["bias"], w)
        change("target", np.concatenate([w, false]), np.concatenate([true_error[:, None] * guess, false_error.T @ guess]))
        change("bias", np.concatenate([w, false]), np.concatenate([true_error, false_error.sum(0)]))
        change("context", np.concatenate([a, b]), np.concatenate([back @ model["near"].T, back @ model["far"].T]))
        change("near", None, va.T @ back)
        change("far", None, vb.T @ back)


def _packed(model: Model) -> bytes:
    return b"".join(model[k].astype("<f4").tobytes() for k in SHAPES)


def _unpacked(data: bytes) -> Model:
    flat, out, at = np.frombuffer(data, "<f4"), {}, 0
    classes = (len(flat) - DIMENSIONS * (2 * DIMENSIONS + 1)) // (2 * DIMENSIONS + 1)
    for name, shape in _shapes(classes).items():
        out[name] = flat[at : at + int(np.prod(shape))].reshape(shape).copy()
        at += int(np.prod(shape))
    return out


def _train(batches, start, noise, groups):
    """Trains on the task's documents; gives the model with its number of tokens."""
    task = TaskContext.get().partitionId()
    model, n, random = _unpacked(start), 0, np.random.default_rng(task)
    squares = {k: np.full(v.shape, 1e-4, np.float32) for k, v in model.items()}
    for (classes,) in _lots(batches):
        now, near, far, _ = contexts(classes)
        train(model, squares, (now, near, far), noise, random)
        n += len(now)
    if n:
        yield pa.RecordBatch.from_pydict({"group": pa.array([task % groups], pa.int32()), "tokens": pa.array([n], pa.int64()), "model": pa.array([_packed(model)], pa.binary())})


def _average(rows: pa.Table) -> pa.Table:
    total, mean = 0, 0.0
    for tokens, model in zip(rows["tokens"].to_pylist(), rows["model"]):
        total += tokens
        mean = mean + (np.frombuffer(model.as_py(), "<f4").astype(np.float64) - mean) * (tokens / total)
    return pa.table({"group": pa.array([0], pa.int32()), "tokens": pa.array([total], pa.int64()), "model": pa.array([mean.astype("<f4").tobytes()], pa.binary())})


def fitted(learned: DataFrame, noise: np.ndarray) -> Model:
    """The model after ROUNDS of training in all tasks and averaging; ``learned`` has doc_id and classes."""
    model, shape = untrained(noise), "group int, tokens long, model binary"
    groups = max(1, int(learned.rdd.getNumPartitions() ** 0.5))
    for i in range(ROUNDS):
        share = learned.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == i).select("classes")
        models = share.mapInArrow(partial(_train, start=_packed(model), noise=noise, groups=groups), shape)
        # Averaged in groups first, so that no task meets the models of all others.
        means = models.groupBy("group").applyInArrow(per_group(_average), shape).groupBy("group").applyInArrow(per_group(_average), shape).collect()
        model = _unpacked(bytes(means[0].model)) if means else model
    return model


def _chosen(guess: np.ndarray, target: np.ndarray, bias: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Natural logarithm of the normalised probability of each ``w`` after its ``guess``."""
    # Powers of two take half the time of powers of e.
    out, weights = np.empty(len(w)), np.vstack([target.T, bias]) * np.float32(np.log2(np.e))
    ones = np.ones(len(bias), np.float32)
    # As many rows at a time as the processor's cache holds.
    step = max(16, (1 << 17) // len(bias))
    room = np.empty((step, len(bias)), np.float32)
    for start in range(0, len(w), step):
        some = guess[start : start + step]
        scores = np.matmul(np.column_stack([some, np.ones(len(some), np.float32)]), weights, out=room[: len(some)])
        own = scores[np.arange(len(scores)), w[start : start + step]]
        if np.abs(own).max() > 60 or scores.max() > 100:
            most = scores.max(1)
            scores, own = scores - most[:, None], own - most
        out[start : start + step] = own - np.log2(np.exp2(scores, out=scores) @ ones)
    return out * np.log(2)


def log_probabilities(model: Model, now: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's normalised probability after two classes."""
    return _chosen(model["context"][near] @ model["near"] + model["context"][far] @ model["far"], model["target"], model["bias"], now)


def _by_group(groups: np.ndarray):
    """Each group with the places that it has in ``groups``."""
    order = np.argsort(groups, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1) if len(order) else []:
        yield int(groups[own[0]]), own


def _followers(batches):
    """What follows the words of each group: the word's place in the group, the class before it, and the class after it."""
    for slots, classes in _lots(batches):
        now, near, far, _ = contexts(classes)
        slot = np.roll(np.frombuffer(b"".join(s + b"\0\0" for s in slots), "<u2"), 1)
        own = np.flatnonzero(near >= GROUPS)
        found = [(g, np.stack([slot[own[i]], far[own[i]], now[own[i]]]).astype("<u2").T.tobytes()) for g, i in _by_group(near[own])]
        yield pa.RecordBatch.from_pydict({"class": pa.array([x[0] for x in found], pa.int32()), "tokens": pa.array([x[1] for x in found], pa.binary())})


def _context_vectors(rows: pa.Table, model: bytes, noise: np.ndarray) -> pa.Table:
    """Vectors that a group's words have as context, trained from the group's common one on all that follows them."""
    model, group = _unpacked(model), rows["class"][0].as_py()
    tokens = np.frombuffer(b"".join(rows["tokens"].to_pylist()), "<u2").reshape(-1, 3)
    random = np.random.default_rng(group)
    vectors = np.tile(model["context"][group], (int(tokens[:, 0].max()) + 1, 1))
    squares, before = np.full(vectors.shape, 1e-4, np.float32), model["context"] @ model["far"]
    contrast, order = Contrast(noise, random), random.permutation(len(tokens))
    for start in range(0, len(order), BATCH):
        slot, far, now = tokens[order[start : start + BATCH]].T
        *_, back = contrast.errors(vectors[slot] @ model["near"] + before[far], model["target"], model["bias"], now)
        _change(vectors, squares, slot, back @ model["near"].T)
    return pa.table({"class": pa.array([group] * len(vectors), pa.int32()), "slot": pa.array(range(len(vectors)), pa.int32()), "vector": pa.array([v.tobytes() for v in _small(vectors)], pa.binary())})


def _guesses(ids, sizes, codes, lengths, values, batch, counted, model):
    """Scores the classes of a chunk's tokens, and deals the tokens to the groups of their words, with what the words before predict."""
    model = _unpacked(model)
    raw, starts = np.frombuffer(values, np.uint8), np.cumsum(lengths) - lengths
    fact = raw[starts[:, None] + np.arange(FACT.itemsize)].copy().view(FACT).ravel() if len(starts) else np.empty(0, FACT)
    kind, n = fact["class"].astype(np.int64), len(fact)
    # After the words come the end and the place before a text.
    context = model["context"][np.append(kind, [END, BEGIN])]
    own = np.flatnonzero(lengths > FACT.itemsize)
    if len(own):
        context[own] = _vectors(raw[starts[own, None] + FACT.itemsize + np.arange(SMALL.itemsize)].copy().view(SMALL).ravel())
    near_part, far_part = context @ model["near"], context @ model["far"]
    owner, ends = np.repeat(np.arange(len(sizes)), sizes + 1), np.cumsum(sizes + 1)
    now = np.full(len(owner), n)
    word = np.ones(len(owner), bool)
    word[ends - 1] = False
    now[word] = codes
    near, far, first = np.roll(now, 1), np.roll(now, 2), ends - sizes - 1
    near[first] = far[first] = n + 1
    far[(first + 1)[sizes > 0]] = n + 1
    classes, slots = np.append(kind, END)[now], np.append(fact["slot"], 0).astype("<u2")[now]
    score, small = np.empty(len(now)), np.empty(len(now), SMALL)
    for start in range(0, len(now), 1 << 15):
        some = slice(start, start + (1 << 15))
        guess = near_part[near[some]] + far_part[far[some]]
        score[some], small[some] = _chosen(guess, model["target"], model["bias"], classes[some]), _small(guess)

    logs, rest = np.append(np.log10(fact["n"] + 0.5), 0)[now], classes == REST
    total = lambda x: np.bincount(owner, x, len(sizes))
    documents = np.empty(len(sizes), DOCUMENT)
    facts = {"doc_id": ids.fill_null(0), "no_id": ids.is_null(), "n_words": sizes, "n_known": total(np.append(fact["n"] > 0, False)[now]), "n_rest": total(rest), "log_counts": total(logs), "log_rest": total(logs * rest), "model_score": total(score)}
    for name, column in facts.items():
        documents[name] = column
    rows = [(-1 - batch, batch, None, None, None, None, documents.tobytes())]
    grouped = np.flatnonzero(classes >= GROUPS)
    for group, i in _by_group(classes[grouped]):
        i = grouped[i]
        rows.append((group, batch, owner[i].astype("<u4").tobytes(), counted[owner[i]].tobytes(), slots[i].tobytes(), small[i].tobytes(), None))
    return pa.table({c.split()[0]: pa.array(x, pa.int64() if c.endswith("long") else pa.binary()) for c, x in zip(MEMBERS.split(", "), zip(*rows))})


def _members(rows: pa.Table) -> pa.Table:
    """Trains the vectors that a group's words have as predictions, and scores all tokens within the group."""
    group, scores = rows["group"][0].as_py(), [None] * len(rows)
    if group >= 0:
        rows = rows.sort_by("batch")
        learned, slots, small = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("learned", bool), ("slots", "<u2"), ("guesses", SMALL)))
        noise = np.bincount(slots[learned], minlength=int(slots.max()) + 1) / learned.sum()
        target, bias, random = np.zeros((len(noise), DIMENSIONS), np.float32), np.log(np.maximum(noise, 1e-30)).astype(np.float32), np.random.default_rng(group)
        squares, bias_squares = np.full(target.shape, 1e-4, np.float32), np.full(bias.shape, 1e-4, np.float32)
        contrast, order = Contrast(noise, random), random.permutation(np.flatnonzero(learned))
        for start in range(0, len(order), BATCH):
            own = order[start : start + BATCH]
            guess, w = _vectors(small[own]), slots[own]
            false, true_error, false_error, _ = contrast.errors(guess, target, bias, w)
            both = np.concatenate([w, false])
            _change(target, squares, both, np.concatenate([true_error[:, None] * guess, false_error.T @ guess]))
            _change(bias, bias_squares, both, np.concatenate([true_error, false_error.sum(0)]))
        found = np.concatenate([_chosen(_vectors(small[i : i + STEP]), target, bias, slots[i : i + STEP]) for i in range(0, len(slots), STEP)]).astype("<f4")
        ends = np.cumsum([len(x) // 4 for x in rows["owners"].to_pylist()])
        scores = [x.tobytes() for x in np.split(found, ends[:-1])]
    return pa.table({"batch": rows["batch"], "owners": rows["owners"], "scores": pa.array(scores, pa.binary()), "documents": rows["documents"]})


def _summed(rows: pa.Table) -> pa.Table:
    """A chunk's documents with the scores of both steps added up."""
    documents = np.frombuffer(next(x for x in rows["documents"].to_pylist() if x is not None), DOCUMENT).copy()
    for owners, scores in zip(rows["owners"].to_pylist(), rows["scores"].to_pylist()):
        if owners is not None:
            documents["model_score"] += np.bincount(np.frombuffer(owners, "<u4"), np.frombuffer(scores, "<f4"), len(documents))
    columns = {c: pa.array(documents[c]) for c in DOCUMENT.names if c not in ("doc_id", "no_id")}
    return pa.table({"doc_id": pa.array(documents["doc_id"], mask=documents["no_id"])} | columns)


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs`` (doc_id, text).

    Scores are log10 probabilities of whole texts: ``base_score`` from smoothed word counts, ``score`` from
    the model. ``held_out`` is an expression of doc_id.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    store = word_store(docs.select("doc_id", "text", (~held_out).alias("learned")), lower_words)
    words, n_docs = saved(vocabulary(store), "vocabulary"), docs.where(~held_out).count()
    seen = words.where("n > 0")
    known = seen.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    listed = [(r.word, i, r.n) for i, r in enumerate(seen.orderBy(F.desc("n"), "word").select("word", "n").take(LISTED))]
    alone = F.broadcast(docs.sparkSession.createDataFrame([x[:2] for x in listed], "word string, class int"))
    words = words.join(alone, "word", "left")

    grouped = words.where(F.col("class").isNull() & (F.col("n") >= LEAST))
    # Groups are as many as half the words of a group.
    n_groups = int(np.ceil((grouped.count() / 2) ** 0.5))
    grouped = grouped.withColumn("class", (GROUPS + F.pmod(F.xxhash64("word"), F.lit(max(1, n_groups)))).cast("int"))
    grouped = grouped.withColumn("slot", F.row_number().over(Window.partitionBy("class").orderBy("word")) - 1)
    others = words.where(F.col("class").isNotNull() | (F.col("n") < LEAST)).withColumns({"class": F.coalesce("class", F.lit(REST)), "slot": F.lit(0)})
    words = saved(grouped.unionByName(others), "word-classes")
    sums = {r["class"]: r for r in words.where(f"n > 0 and class >= {REST}").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    rest_n, rest_words = (sums[REST].n, sums[REST].words) if REST in sums else (0, 0)
    noise = np.array([n for *_, n in listed] + [0] * (LISTED - len(listed)) + [n_docs, rest_n]) + 0.5
    if n_groups:
        noise = np.concatenate([noise, [0], [sums[g].n if g in sums else 0 for g in range(GROUPS, GROUPS + n_groups)]])
    noise /= noise.sum()

    digits = lambda c, n: F.lpad(F.hex(c), n, "0")
    fact = F.unhex(F.concat(digits("n", 16), digits("class", 4), digits("slot", 4)))
    facts = words.select("part", "word", fact.alias("value"))
    coded = saved(with_word_facts(store, facts, _classes, "doc_id long, slots binary, classes binary", numbered=True), "classes")
    model = fitted(coded, noise)
    packed = _packed(model)
    followers = coded.select("slots", "classes").mapInArrow(_followers, "class int, tokens binary")
    vectors = followers.groupBy("class").applyInArrow(per_group(_context_vectors, model=packed, noise=noise), "class int, slot int, vector binary")
    facts = words.join(vectors, ["class", "slot"], "left").select("part", "word", F.concat(fact, F.coalesce("vector", F.lit(b""))).alias("value"))
    members = with_word_facts(store, facts, partial(_guesses, model=packed), MEMBERS, numbered=True)
    parts = members.groupBy("group").applyInArrow(per_group(_members), "batch long, owners binary, scores binary, documents binary")
    found = parts.groupBy("batch").applyInArrow(per_group(_summed), "doc_id long, n_words long, n_known long, n_rest long, log_counts double, log_rest double, model_score double")

    total, n_tokens = known.n + n_docs, F.col("n_words") + 1
    distinct = known.words + (n_docs > 0)
    base = F.col("log_counts") + float(np.log10(n_docs + 0.5)) - n_tokens * float(np.log10(total + 0.5 * (distinct + 1)))
    score = F.col("model_score") / float(np.log(10)) + F.col("log_rest") - F.col("n_rest") * float(np.log10(rest_n + 0.5 * (rest_words + 1)))
    return found.select(
        "doc_id", held_out.alias("held_out"), n_tokens.alias("n_tokens"), (F.col("n_known") + int(n_docs > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from four fifths of them."""
    return scored(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
