"""Spelling variants: words that differ by one code point, and the form that each is a variant of.

1. Every whole text is read once for its words (runs of Latin letters, A-Z in lower case) and their counts.
2. A word is described by how often it has the letters of each group in ``LETTERS``. Words in the order of these counts
   make a trie: one level for each group. The first levels part the vocabulary into subtrees, which tasks search on their own.
3. One edit adds a letter to at most one group (a surplus of one) and takes one from at most one (a deficit of one).
   The depth-first search walks down two tries at once and leaves a pair of branches when it has spent more than that.
4. The words of the leaves that it reaches are compared letter by letter.

Subtrees and those who ask in them are cut into blocks of ``BLOCK_WORDS``, every block against every block, so that
a task's memory has a bound and no pair is lost.

Defined cases: null and empty texts, and texts in other scripts, have no words; repeated rows count again;
a word without near words has none of the near columns; an empty table gives no words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.storage import per_group, saved
from tabulon.llm.words import chunks

#: Letter groups of the trie's levels, common letters alone; all other letters make one more group.
LETTERS = ("e", "n", "a", "o", "i", "t", "r", "h", "s", "u", "l", "d", "c", "fg", "bmp", "jkqvwxyz")
#: Levels that part the vocabulary into subtrees. Counts from MOST on fall together there.
TOP_LEVELS = 3
MOST = 15
#: Words of a subtree, and words that ask in it, in one task.
BLOCK_WORDS = 100_000
#: What a word does in a subtree: it asks in its own, or in another's (0: it is asked).
HOME, GUEST = 1, 2
#: Pairs that a task looks at in one step.
STEP = 1 << 20

#: Latin-1 bytes: letters stay, A-Z become lower case, all else parts words.
TO_WORDS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32 for i in range(256))


def latin_words(text: bytes) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in a UTF-8 text, a byte for each letter, A-Z in lower case."""
    return text.decode().encode("latin-1", "replace").translate(TO_WORDS).split()


def _counts(batches, least_letters):
    for (_, texts) in chunks(batches):
        found = Counter()
        for text in texts:
            found.update(latin_words(text))
        found = {w: n for w, n in found.items() if len(w) >= least_letters}
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in found], pa.string()), "n": pa.array(found.values(), pa.int64())})


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): all words of ``docs.text`` that are long and frequent enough."""
    texts = docs.select(F.lit(0).alias("id"), "text")

    def counts(batches):
        return _counts(batches, least_letters)

    found = texts.mapInArrow(counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for every word with near ones: their number, and the most frequent of them.

    ``words`` has each word once, with its count ``n``. Of equally frequent near words the smallest is the form.
    """
    level = lambda i: F.least(F.lit(MOST), F.length("word") - F.length(F.translate("word", LETTERS[i], "")))
    words = words.select("word", "n", F.array(*(level(i) for i in range(TOP_LEVELS))).alias("top"))
    # Of two subtrees within reach of each other, the words of one ask in the other. A word also asks in its own.
    steps = [(0,) * TOP_LEVELS]
    for up in range(TOP_LEVELS):
        one = tuple(int(i == up) for i in range(TOP_LEVELS))
        steps += [one, *(tuple(a - (i == down) for i, a in enumerate(one)) for down in range(up + 1, TOP_LEVELS))]
    reached = F.array(*(F.struct(F.array(*(F.col("top")[i] + d for i, d in enumerate(step))).alias("top"), F.lit(GUEST if any(step) else HOME).alias("asks")) for step in steps))
    rows = words.withColumn("asks", F.lit(0)).unionByName(words.select("word", "n", F.inline(reached)))
    blocks = lambda what: (1 + F.floor(F.count_if(what) / BLOCK_WORDS)).cast("int")
    # One row for each subtree: (MOST + 1) ** TOP_LEVELS at most.
    sizes = rows.groupBy("top").agg(blocks(F.col("asks") > 0).alias("ask_blocks"), blocks(F.col("asks") == 0).alias("blocks"), F.min("asks").alias("least")).where("least = 0").drop("least")
    rows = rows.join(F.broadcast(sizes), "top")
    own = lambda n: F.pmod(F.xxhash64("word"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = rows.where("asks > 0").withColumn("ask_block", own("ask_blocks")).withColumn("block", every("blocks"))
    asked = rows.where("asks = 0").withColumn("block", own("blocks")).withColumn("ask_block", every("ask_blocks"))
    lots = asking.unionByName(asked).select("top", "ask_block", "block", "word", "n", "asks")
    found = lots.groupBy("top", "ask_block", "block").applyInArrow(per_group(_near), "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


class Words:
    """Words of one block as a trie of their letter counts, and as letters."""

    def __init__(self, rows: pa.Table):
        words = [w.encode("latin-1") for w in rows["word"].to_pylist()]
        size = np.fromiter(map(len, words), np.int64, len(words))
        group = np.full(256, len(LETTERS))
        for i, letters in enumerate(LETTERS):
            group[list(letters.encode())] = i
        n = len(LETTERS) + 1
        letters = np.frombuffer(b"".join(words), np.uint8)
        counts = np.bincount(np.repeat(np.arange(len(words)), size) * n + group[letters], minlength=len(words) * n).reshape(-1, n)
        order = np.lexsort(counts.T[::-1])
        words = [words[i] for i in order]
        self.size, counts = size[order], counts[order]
        self.letters = np.frombuffer(b"".join(words), np.uint8)
        self.start = np.cumsum(self.size) - self.size
        self.n = rows["n"].to_numpy()[order]
        self.words = np.array([w.decode("latin-1") for w in words], object)
        #: For each level the nodes' places in the order of (node above, count), and where each node's children begin.
        self.keys, self.children = [], []
        node = np.zeros(len(words), np.int64)
        for level in range(n):
            key = node << 32 | counts[:, level]
            new = np.diff(key, prepend=-1) != 0
            self.keys.append(key[new])
            self.children.append(np.searchsorted(key[new] >> 32, np.arange(node[-1] + 2)))
            node = np.cumsum(new) - 1
        #: The words of each leaf.
        self.leaves = np.searchsorted(node, np.arange(node[-1] + 2))
        #: Hashes of each word's first and last half; the middle letter is left out (0) or belongs to both (1).
        halves = [[(hash(w[: (len(w) + d) // 2]), hash(w[len(w) - (len(w) + d) // 2 :])) for w in words] for d in (0, 1)]
        self.halves = np.array(halves, np.int64).transpose(0, 2, 1).copy()


def _expanded(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number, once for each of its members, and the members."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - (np.cumsum(sizes) - sizes)[which] + starts[which]


def _leaf_pairs(a: Words, b: Words):
    """Leaves of both tries whose letter counts are one surplus and one deficit apart at most."""
    zero = np.zeros(1, np.int64)
    todo = [(0, zero, zero, zero, zero)]
    while todo:
        level, x, y, surplus, deficit = todo.pop()
        if level == len(a.keys):
            yield x, y
            continue
        which, child = _expanded(a.children[level][x], a.children[level][x + 1])
        count, found = a.keys[level][child] & 0xFFFFFFFF, []
        for step in (-1, 0, 1):
            able = np.flatnonzero((count + step >= 0) & (surplus[which] + (step > 0) <= 1) & (deficit[which] + (step < 0) <= 1))
            w = which[able]
            key = y[w] << 32 | (count[able] + step)
            place = np.minimum(np.searchsorted(b.keys[level], key), len(b.keys[level]) - 1)
            hit = b.keys[level][place] == key
            w = w[hit]
            found.append((child[able[hit]], place[hit], surplus[w] + (step > 0), deficit[w] + (step < 0)))
        found = [np.concatenate(c) for c in zip(*found)]
        for i in range(0, len(found[0]), STEP // 8):
            todo.append((level + 1, *(c[i : i + STEP // 8] for c in found)))


def _one_edit(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether pairs of different words, the first no longer than the second, differ in one code point."""
    at = np.arange(b.size[j].max())
    over = at >= a.size[i][:, None]

    def same(x, y):
        """Letters that are equal from one end on."""
        return np.argmax(over | (a.letters[np.clip(x, 0, len(a.letters) - 1)] != b.letters[np.clip(y, 0, len(b.letters) - 1)]), 1)

    first = same(a.start[i][:, None] + at, b.start[j][:, None] + at)
    last = same((a.start + a.size)[i][:, None] - 1 - at, (b.start + b.size)[j][:, None] - 1 - at)
    return first + last >= b.size[j] - 1


def near_pairs(a: Words, b: Words):
    """Indexes of all near words, a's and b's, some at a time."""
    for x, y in _leaf_pairs(a, b):
        # Each word of a's leaf against all words of b's leaf.
        leaf, i = _expanded(a.leaves[x], a.leaves[x + 1])
        ends = np.cumsum((b.leaves[y + 1] - b.leaves[y])[leaf])
        cuts = np.searchsorted(ends, np.arange(0, ends[-1], STEP)[1:])
        for own in np.split(np.arange(len(i)), cuts):
            which, j = _expanded(b.leaves[y][leaf[own]], b.leaves[y + 1][leaf[own]])
            k, longer = i[own][which], b.size[j] - a.size[i[own][which]]
            # One half of the longer word is untouched by the edit.
            half = lambda side: a.halves[np.maximum(longer, 0), side, k] == b.halves[np.maximum(-longer, 0), side, j]
            able = np.flatnonzero(half(0) | half(1))
            k, j, longer = k[able], j[able], longer[able]
            for one, p, two, q in ((a, k[longer >= 0], b, j[longer >= 0]), (b, j[longer < 0], a, k[longer < 0])):
                differ = one.words[p] != two.words[q]
                p, q = p[differ], q[differ]
                order = np.argsort(two.size[q], kind="stable")
                at = 0
                while at < len(order):
                    # As many pairs as fit in STEP letters at the length of the longest.
                    some = order[at : at + max(1, STEP // int(two.size[q[order[min(at + STEP // 16, len(order)) - 1]]]))]
                    at += len(some)
                    near = some[_one_edit(one, p[some], two, q[some])]
                    yield (p[near], q[near]) if one is a else (q[near], p[near])


class Best:
    """For each word of a block the number of its near words and the first of them, the most frequent."""

    def __init__(self, own: Words, others: Words):
        self.own, self.others = own, others
        self.order = np.array(sorted(range(len(others.n)), key=lambda i: (-others.n[i], others.words[i])))
        self.rank = np.argsort(self.order)
        self.n_near = np.zeros(len(own.n), np.int64)
        self.first = np.full(len(own.n), len(others.n))

    def add(self, own: np.ndarray, others: np.ndarray) -> None:
        np.add.at(self.n_near, own, 1)
        np.minimum.at(self.first, own, self.rank[others])

    def table(self) -> pa.Table:
        found = np.flatnonzero(self.n_near)
        form = self.order[self.first[found]]
        return pa.table({"word": pa.array(self.own.words[found], pa.string()), "n_near": self.n_near[found], "form": pa.array(self.others.words[form], pa.string()), "form_n": self.others.n[form]})


def _near(rows: pa.Table) -> pa.Table:
    """Near words among those that ask in a subtree and its own."""
    asked = Words(rows.filter(pc.equal(rows["asks"], 0)))
    found = []
    for kind in (HOME, GUEST):
        asking = rows.filter(pc.equal(rows["asks"], kind))
        if len(asking) and len(asked.n):
            asking = Words(asking)
            theirs, ours = Best(asking, asked), Best(asked, asking)
            for i, j in near_pairs(asking, asked):
                theirs.add(i, j)
                # Words of the subtree ask themselves.
                if kind == GUEST:
                    ours.add(j, i)
            found += [theirs.table(), ours.table()]
    return pa.concat_tables(found) if found else Best(asked, asked).table()


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for all words of ``docs.text``.

    A word's form is its most frequent near word, if that is ``ratio`` times as frequent at least. root is where the
    forms lead in the end; each step at least doubles the count, so a few joins reach it.
    """
    words = saved(word_counts(docs, least_letters, least_count), "words")
    found = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"))
    found = saved(found, "near-words")
    # Every round doubles the number of steps that ``root`` has gone.
    roots = saved(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            break
        roots = moved.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
