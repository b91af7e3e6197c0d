"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source is a stream of its documents in a seeded shuffled order, cut into blocks of equally
many words. Van der Corput points (a slot's number with its
bits reversed, read as a fraction of 2^62) mapped through the cumulative target shares say which source
each slot of the mix takes its next block from, so every stretch of the mix has nearly the target shares.

Defined cases: a null text has no words; a null source is a source of its own and comes last;
documents without words are never taken; an empty table gives an empty mix; equal rows are
separate documents. Sources are configuration-sized: the driver holds one row for each.
"""

from __future__ import annotations

from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.ranks import running_total
from tabulon.llm.storage import saved, table

#: Weights given to the sources in code-point order, again and again.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most so often.
MOST_REPEATS = 3
#: Words of a block.
BLOCK_WORDS = 4096
SEED = 17


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[int], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Shares the sum of ``sizes`` by weight; what a source cannot take at ``most_repeats`` is shared anew by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else level * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def schedule(spark: SparkSession, sources: list[tuple[int, int, int]], block_words: int) -> DataFrame:
    """(slot, source_no, epoch, block, first, last): which words of a source's block each slot takes.

    ``sources`` has (number, words in the source, words to take). The r-th slot of a source takes
    its block r modulo its blocks; the last slot stops at the target. Slots that the points leave
    over for a source come at the end.
    """
    total = sum(take for _, _, take in sources)
    shape = "source_no int, size long, take long, low long, high long"
    ends = [0, *accumulate(take for _, _, take in sources)]
    scale = lambda x: x * (1 << 62) // max(total, 1)
    plan = F.broadcast(spark.createDataFrame([(n, size, take, scale(a), scale(b)) for (n, size, take), a, b in zip(sources, ends, ends[1:]) if take], shape))
    slots = spark.range(-(-total // block_words)).select(F.col("id").alias("slot"), F.expr("cast(conv(reverse(lpad(bin(id), 62, '0')), 2, 10) as long)").alias("point"))
    drawn = slots.join(plan.select("source_no", "low", "high"), (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))).select("slot", "source_no")
    ranked = running_total(drawn, ["source_no"], F.shiftleft(F.col("slot"), _spread(total // block_words + 1)), F.lit(1), "turn")
    counts = ranked.groupBy("source_no").agg(F.count("*").alias("drawn"))
    # A source goes through its blocks once per epoch, the last of them shorter than the others.
    blocks, epochs = F.expr(f"(size + {block_words - 1}) div {block_words}"), F.expr("take div size")
    needed = epochs * blocks + F.expr(f"(take % size + {block_words - 1}) div {block_words}")
    late = plan.join(counts, "source_no", "left").withColumn("needed", needed).where(F.col("needed") > F.coalesce("drawn", F.lit(0)))
    late = late.select(F.lit(None).cast("long").alias("slot"), "source_no", F.explode(F.sequence(F.coalesce("drawn", F.lit(0)), F.col("needed") - 1)).alias("turn"))
    taken = ranked.select("slot", "source_no", "turn").union(late).join(plan, "source_no").withColumns({"blocks": blocks, "epoch": F.expr(f"turn div ((size + {block_words - 1}) div {block_words})")})
    taken = taken.withColumn("block", F.col("turn") % F.col("blocks")).withColumn("first", F.col("block") * block_words)
    stop = F.least(F.col("first") + block_words, F.col("size"), F.col("take") - F.col("epoch") * F.col("size"))
    return taken.withColumn("last", stop).where("last > first").select("slot", "source_no", "epoch", "block", "first", "last")


def _spread(slots: int) -> int:
    """Bits by which slot numbers are shifted to fill the 64 bits that ``running_total`` cuts into ranges."""
    return max(0, 63 - slots.bit_length())


def mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``source_size`` and ``target``; and the mix.

    ``rows`` (row, source, size, shuffled) has a unique number, the size in words, and a hash that gives the
    shuffled order. The mix has a row for each slot and document that the slot takes words of: slot,
    epoch, row, and the words taken. Its order is (slot with nulls last, block, place).
    """
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((s for s in sizes if s is not None), key=lambda s: [*map(ord, s)]) + [None] * (None in sizes)
    targets = target_sizes([sizes[s] for s in names], [w for w, _ in zip(cycle(weights), names)], most_repeats)
    spark = rows.sparkSession
    facts = F.broadcast(spark.createDataFrame([(i, s, sizes[s], t) for i, (s, t) in enumerate(zip(names, targets))], "source_no int, source string, source_size long, target double"))
    keyed = rows.join(facts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_total(keyed.where("size > 0"), ["source_no"], F.col("shuffled"), F.col("size"), "place", [F.col("row")])
    spans = placed.select("source_no", "row", "place", (F.col("place") + F.col("size")).alias("end"), F.explode(F.sequence(F.expr(f"place div {block_words}"), F.expr(f"(place + size - 1) div {block_words}"))).alias("block"))
    slots = schedule(spark, [(i, sizes[s], round(t)) for i, (s, t) in enumerate(zip(names, targets))], block_words)
    mixed = slots.join(spans, ["source_no", "block"]).withColumn("words", F.least("end", "last") - F.greatest("place", "first"))
    return keyed.drop("source_no"), mixed.where("words > 0").select("slot", "source_no", "epoch", "block", "row", "place", "words")


def shuffled(seed: int = SEED) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their source's size and target, and how many of their words the mix takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffled().alias("shuffled"))
    keyed, mixed = mix(saved(docs.withColumn("row", F.monotonically_increasing_id()), "mix-sizes"))
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    return keyed.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def mixed_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id, source and text) as the mix uses them: each row as often as its text is taken.

    The count is rounded to whole texts, which matters for the one document of a source that the end of its last turn cuts.
    """
    docs = saved(docs.withColumns({"_row": F.monotonically_increasing_id(), "_size": word_count(F.col("text")), "_shuffled": shuffled()}), "mix-documents")
    sizes = docs.select(F.col("_row").alias("row"), "source", F.col("_size").alias("size"), F.col("_shuffled").alias("shuffled"))
    _, mixed = mix(sizes)
    times = mixed.groupBy("row").agg(F.sum("words").alias("taken")).join(sizes, "row").select(F.col("row").alias("_row"), F.expr("cast(round(taken / size) as int)").alias("_times"))
    return docs.join(times.where("_times > 0"), "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_row", "_size", "_shuffled", "_times", "_copy")
