"""Exact links within groups of any size, joined in blocks that fit in a task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.llm.storage import saved


def joined_in_blocks(sets: DataFrame, limit: int, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(set_key, root) for all ``sets`` (set_key, group, weight, ...); sets that links within a group lead to have one root.

    ``join`` takes sets with a ``lot``, which names a task, and a ``cluster``, within which sets are linked already, and
    returns the same for each ``group`` alone. No task gets much more than ``limit`` by weight.
    """
    size = sets.groupBy("group").agg(F.sum("weight").alias("group_size"))
    sets = saved(sets.join(size, "group").withColumn("cluster", F.col("set_key")), "candidate-groups")
    small = sets.where(F.col("group_size") <= limit)
    lots = 1 + (small.agg(F.sum("weight")).first()[0] or 0) // (limit // 4 + 1)
    lots = max(lots, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = join(small.withColumn("lot", F.pmod(F.xxhash64("group"), F.lit(lots))))
    large = sets.where(F.col("group_size") > limit)
    return found if large.isEmpty() else found.union(large_groups(large, limit, join))


def large_groups(sets: DataFrame, limit: int, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Blocks are joined alone, then leader against leader, then pair by pair, except pairs that are one cluster by then."""
    clusters = lambda edges: connected_components(edges.select(F.col("set_key").alias("a"), F.col("root").alias("b"))).withColumnsRenamed({"node": "set_key", "component": "cluster"})
    cut = lambda size: F.pmod(F.xxhash64("set_key"), F.expr(f"1 + {size} div {limit}"))
    blocks = sets.withColumn("group", F.xxhash64("group", cut("group_size")))
    edges = saved(join(blocks.withColumn("lot", F.col("group"))), "block-links")
    # A cluster is named by one of its sets, which stands for it against the other blocks' clusters.
    named = saved(sets.drop("cluster").join(clusters(edges), "set_key"), "clusters")
    leaders = named.where("cluster = set_key")
    size = leaders.groupBy("group").agg(F.sum("weight").alias("leaders_size"))
    leaders = leaders.join(size, "group").withColumn("group", F.xxhash64("group", cut("leaders_size")))
    edges = edges.union(saved(join(leaders.withColumn("lot", F.col("group"))), "leader-links"))
    named = saved(sets.drop("cluster").join(clusters(edges), "set_key"), "clusters")
    # Blocks anew: large clusters have their own, which need no look at each other.
    size = named.groupBy("cluster").agg(F.sum("weight").alias("cluster_size"))
    alone = F.when(F.col("cluster_size") > limit, F.col("cluster"))
    named = named.join(size, "cluster").withColumns({"alone": alone, "block": F.xxhash64(F.coalesce(alone, F.lit(0)), F.when(alone.isNull(), cut("group_size")).otherwise(cut("cluster_size")))})
    named = saved(named, "clusters")
    blocks = named.select("group", "block", "alone").distinct()
    others = blocks.select("group", F.col("block").alias("other"), F.col("alone").alias("other_alone"))
    pairs = blocks.join(others, "group").where("block <= other and not (alone <=> other_alone and alone is not null)")
    # Blocks have the same numbers in every group.
    pairs = pairs.withColumn("lot", F.xxhash64("group", "block", "other"))
    pairs = pairs.select("group", "lot", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    rest = join(named.join(pairs, ["group", "block"]).withColumn("group", F.col("lot")))
    return clusters(edges.union(saved(rest, "pair-links"))).withColumnRenamed("cluster", "root")
