"""Phrases whose words keep company far more often than chance would have it.

1. The words of a task's texts become numbers, and prefix sums of a polynomial over them give the Rabin-Karp fingerprint of
   every phrase in a few numpy steps. Spark adds up the counts by fingerprint: first of words, then of pairs of frequent words, then
   of longer phrases all of whose pairs are frequent. A fingerprint has 80 bits, the last 16 from a second polynomial over other hashes
   of the words, so that different phrases are not taken for one.
2. With its count each fingerprint keeps one of the shares that texts fall into by their content, in which its phrase occurs.
3. The last reading turns a frequent phrase into text only where it meets it in that share, not in all texts that have it. Filters of fixed
   size tell which phrases these are; a join with the frequent fingerprints drops the filters' chance hits.
4. Each frequent phrase is cut in two wherever it can be, and scored by how much more often it occurs than its parts would
   meet by chance; its weakest cut counts.

Defined cases: null and empty texts have no words; a null language is ``und``; repeated rows count again; an empty
table gives no phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.filters import filter_of, passes
from tabulon.llm.storage import saved, table
from tabulon.llm.words import chunks, coded, mixed

MOST_WORDS = 5
#: Parts of a language's phrases that are ranked on their own.
RANKED_PARTS = 64
#: Shares of the texts, by their content; a number of 8 bits.
SHARES = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that part pieces become full stops, tabs become spaces, A-Z become lower case.
TO_PIECES = bytes(46 if i in b".,;:!?\n\v\f\r" else 32 if i == 9 else i + 32 if 65 <= i <= 90 else i for i in range(256))
STOP = b"."


def words_and_stops(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop after each piece."""
    return [*text.translate(TO_PIECES).replace(STOP, b" . ").split(), STOP]


class Phrases:
    """All phrases of some texts: words as numbers, and fingerprints of every length."""

    def __init__(self, texts: list[bytes], langs: list):
        self.words, sizes, self.codes = coded(texts, words_and_stops)
        known = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        self.langs = list(known)
        self.lang = np.repeat([known[x] for x in langs], sizes)
        self.share = np.repeat(np.array([xxhash.xxh3_64_intdigest(t) % SHARES for t in texts], np.uint8), sizes)
        values = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, self.words)), ">u8").astype(np.uint64).reshape(-1, 2)
        stop = self.codes == self.words.index(STOP)
        #: Words until the piece ends.
        ends = np.flatnonzero(stop)
        self.left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(stop))
        powers = np.cumprod(np.full(len(stop), BASE))
        self.sums, self.check_sums = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(v[self.codes] * powers)]) for v in values.T)
        # BASE is odd and so has an inverse among the 64-bit numbers.
        self.back = np.cumprod(np.full(len(stop), np.uint64(pow(int(BASE), -1, 1 << 64))))
        self.seed = np.fromiter((xxhash.xxh3_64_intdigest(x or "") for x in self.langs), np.uint64, len(self.langs))

    def starts(self, n: int) -> np.ndarray:
        """Where phrases of ``n`` words start; one of no words stands before every word."""
        return np.flatnonzero(self.left >= max(n, 1))

    def fingerprints(self, at: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of the phrases of ``n`` words that start at ``at``; languages and lengths have their own."""
        return mixed((self.sums[at + n] - self.sums[at]) * self.back[at] + self.seed[self.lang[at]] + np.uint64(n))

    def distinct(self, at: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Of the phrases of ``n`` words that start at ``at``: both parts of each fingerprint, one of its places, and its count."""
        checks = ((self.check_sums[at + n] - self.check_sums[at]) * self.back[at] >> np.uint64(48)).astype(np.uint16)
        prints = self.fingerprints(at, n)
        order = np.argsort(prints)
        prints, checks = prints[order], checks[order]
        new = np.ones(len(at), bool)
        new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
        first = np.flatnonzero(new)
        return prints[first].view(np.int64), checks[first].view(np.int16), at[order[first]], np.diff(first, append=len(at))


def _frequent_starts(phrases: Phrases, n: int, known: Broadcast, width: int) -> np.ndarray:
    """Starts of the phrases of ``n`` words all of whose parts of ``width`` words pass the filter."""
    at = phrases.starts(width)
    able = np.zeros(len(phrases.codes), bool)
    able[at] = passes(known, phrases.fingerprints(at, width))
    at = phrases.starts(n)
    for i in range(n - width + 1):
        at = at[able[at + i]]
    return at


def _texts(batches):
    for _, texts, langs in chunks(batches):
        yield Phrases(texts, [x or "und" for x in langs])


def _count(batches, lengths, known):
    for phrases in _texts(batches):
        for n in lengths:
            at = phrases.starts(n) if known is None else _frequent_starts(phrases, n, known, min(lengths) - 1)
            prints, checks, at, counts = phrases.distinct(at, n)
            yield pa.RecordBatch.from_pydict({"print": prints, "check": checks, "share": phrases.share[at].astype(np.int16), "n": counts})


def _phrases(batches, known, places):
    """The phrases that ``known`` lets through, as texts, where ``places`` lets them through with the share of the text."""
    for phrases in _texts(batches):
        words = np.array([w.decode() for w in phrases.words], object)
        for n in range(MOST_WORDS + 1):
            at = phrases.starts(n)
            at = at[passes(known, phrases.fingerprints(at, n))]
            at = at[passes(places, phrases.fingerprints(at, n) ^ (phrases.share[at].astype(np.uint64) << np.uint64(56)))]
            prints, checks, at, _ = phrases.distinct(at, n)
            langs = [phrases.langs[i] for i in phrases.lang[at].tolist()]
            texts = [" ".join(x) for x in words[phrases.codes[at[:, None] + np.arange(n)]].tolist()]
            yield pa.RecordBatch.from_pydict({"print": prints, "check": checks, "lang": pa.array(langs, pa.string()), "phrase": pa.array(texts, pa.string())})


def phrase_texts(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """(print, check, lang, phrase) for all of ``frequent`` (print, check, share), about once each, and a few others."""
    # The share changes the top bits, by which a filter tells hashes apart.
    known = filter_of(frequent.select("print"))
    places = filter_of(frequent.select(F.col("print").bitwiseXOR(F.shiftleft(F.col("share").cast("long"), 56)).alias("place")))

    def phrases(batches):
        return _phrases(batches, known, places)

    return docs.mapInArrow(phrases, "print long, check short, lang string, phrase string")


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, f): phrases of up to MOST_WORDS words that occur ``least`` times or more in a language; an empty one stands for all words."""
    docs = docs.select(F.lit(0).alias("id"), "text", "lang")
    frequent, known = None, None
    for lengths in ((0, 1), (2,), tuple(range(3, MOST_WORDS + 1))):

        def count(batches, lengths=lengths, known=known):
            return _count(batches, lengths, known)

        found = docs.mapInArrow(count, "print long, check short, share short, n long").groupBy("print", "check").agg(F.min("share").alias("share"), F.sum("n").alias("f"))
        found = saved(found.where(F.col("f") >= least), "frequent-fingerprints")
        known = filter_of(found.select("print"))
        frequent = found if frequent is None else frequent.union(found)
    found = phrase_texts(docs, frequent).join(frequent.drop("share"), ["print", "check"])
    return saved(found.select("lang", "phrase", "f").distinct(), "frequent-phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    a, l and r count the phrase and the two parts of its weakest cut, n all words; the score is 1000 * a * n / (l * r) rounded
    down. A phrase that only ever occurs inside a longer one is left out.
    """
    counts = frequent_phrases(docs, least)
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    counts = counts.where("phrase != ''")
    words = F.split("phrase", " ")
    long = counts.withColumns({"words": words, "size": F.size(words)}).where("size > 1")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    # What holds a phrase is as frequent only if the phrase with one more word is.
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    inside = long.where("size > 2").select("lang", inner.alias("phrase"), "f").distinct()
    long = long.join(inside, ["lang", "phrase", "f"], "left_anti")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = "cast(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0)) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))"
    cuts = cuts.join(total, "lang").withColumn("score", F.expr(exact).cast("long"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Parts of a language are ranked first, so that the task that ranks all of it gets the best of each part alone.
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of all documents."""
    return collocations(table(spark, data_dir, "documents"))
