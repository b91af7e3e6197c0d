"""Even shards that keep linked documents together: balanced label propagation.

Every shard has a quota of rows. Linked documents start group by group, in shards filled in
proportion. In every round the members of a group that lies in several shards vote for those that hold most
of it, and members elsewhere move there as far as the quota leaves seats. Documents without
links take the seats that remain, so row counts come out equal whatever moved.

Defined cases: a null text counts as empty; equal texts are linked, whatever their ids; a group
larger than a shard fills as many shards as it needs; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.ranks import running_total
from tabulon.llm.storage import saved, table

SHARDS = 40
#: Rounds of moves at most; a round that moves nothing ends them.
ROUNDS = 12


def even_shards(docs: DataFrame, link: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1): row counts differ by one at most, rows of equal ``link`` lie together.

    ``docs`` needs a unique long column ``row``. Rounds work on the members of divided groups alone.
    """
    total = docs.count()
    groups = saved(docs.groupBy(F.col(link).alias("link")).agg(F.count("*").alias("size")).where("size > 1"), "groups")
    n_linked = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    starts = running_total(groups, [], F.xxhash64("link"), F.col("size"), "start", [F.col("link")])
    rows = docs.select("row", F.col(link).alias("link"))
    linked = running_total(rows.join(groups.select("link"), "link", "left_semi"), ["link"], F.xxhash64("row"), F.lit(1), "turn", [F.col("row")])
    quotas = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    ends = [total * s // shards * n_linked // max(total, 1) for s in range(1, shards)]
    place = F.size(F.filter(F.lit(ends), lambda e: e <= F.col("start") + F.col("turn"))) if ends else F.lit(0)
    now = saved(linked.join(starts, "link").select("row", "link", "size", place.alias("shard")), "shards")

    def seats(now: DataFrame) -> list[int]:
        taken = {r.shard: r["count"] for r in now.groupBy("shard").count().collect()}
        return [quota - taken.get(s, 0) for s, quota in enumerate(quotas)]

    for _ in range(rounds):
        free = seats(now)
        votes = now.groupBy("link", "size", "shard").agg(F.count("*").alias("votes")).where("votes < size")
        votes = votes.withColumn("free", F.element_at(F.lit(free), F.col("shard") + 1))
        # A group settles in the fewest shards that can hold it: those where it has most members already.
        best = Window.partitionBy("link").orderBy(F.desc("votes"), "shard").rowsBetween(Window.unboundedPreceding, -1)
        votes = votes.withColumn("before", F.coalesce(F.sum(F.col("votes") + F.col("free")).over(best), F.lit(0)))
        homes = saved(votes.where("before < size").withColumn("wanted", F.least(F.col("free"), F.col("size") - F.col("before") - F.col("votes"))), "shard-votes")
        order = Window.partitionBy("link").orderBy("shard")
        offers = homes.where("wanted > 0").withColumn("end", F.sum("wanted").over(order))
        offers = offers.select("link", F.col("shard").alias("target"), (F.col("end") - F.col("wanted")).alias("first"), "end")
        movers = now.join(offers.select("link").distinct(), "link", "left_semi").join(homes.select("link", "shard"), ["link", "shard"], "left_anti")
        movers = running_total(movers, ["link"], F.xxhash64("row"), F.lit(1), "turn", [F.col("row")])
        movers = movers.join(offers, "link").where("turn >= first and turn < end").select("row", "target")
        # Several groups may want the same seats.
        movers = running_total(movers, ["target"], F.xxhash64("row"), F.lit(1), "turn", [F.col("row")])
        moves = saved(movers.where(F.col("turn") < F.element_at(F.lit(free), F.col("target") + 1)), "shard-moves")
        if moves.isEmpty():
            break
        now = saved(now.join(moves.select("row", "target"), "row", "left").select("row", "link", "size", F.coalesce("target", "shard").alias("shard")), "shards")

    ends = [*accumulate(seats(now))]
    others = running_total(rows.join(groups.select("link"), "link", "left_anti"), [], F.xxhash64("row"), F.lit(1), "turn", [F.col("row")])
    others = others.select("row", F.size(F.filter(F.lit(ends), lambda e: e <= F.col("turn"))).alias("shard"))
    return docs.join(now.select("row", "shard").union(others), "row")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key"))
    docs = saved(docs.withColumn("row", F.monotonically_increasing_id()), "shard-sizes")
    placed = running_total(even_shards(docs, "text_key"), ["shard"], F.xxhash64("row"), F.lit(1), "slot", [F.col("row")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
