"""Connected components of a link table, and blocks that split large groups for exact comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warpscore.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns ``a`` and ``b``).

    A component is named by its smallest node.  Links are rewired to ever
    smaller neighbours (large-star and small-star steps) until each node points
    at the smallest; all of it stays in distributed tables.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(smaller, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(rest.union(smaller).distinct(), "links")
        inner = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi")
        if inner.isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def pair_blocks(members: DataFrame, group: str, node: str, weight: str, rows: int, total: int, sizes: DataFrame | None = None) -> DataFrame:
    """Deal the members of each group to blocks and give each pair of blocks its members.

    A block holds about ``rows`` members and ``total`` of their ``weight`` at
    most.  Added are ``block``, ``left`` and ``right``: all rows of one
    ``(group, left, right)`` meet in one task, and every two members of a group
    meet somewhere.  The pairs of blocks of one group are spread over all
    partitions.  ``sizes`` are the groups' rows ``n`` and weights ``w``, if known.
    """
    if sizes is None:
        sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("w"))
    blocks = F.ceil(F.greatest(F.col("n") / rows, F.col("w") / total)).cast("int")
    dealt = members.join(stored(sizes.select(group, blocks.alias("blocks")), "group-sizes"), group)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
    other = dealt.withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = other.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other", "blocks")
    # Without this, Spark keeps the join's partitions and a whole group stays in one task.
    return met.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), group, "left", "right")


class Union:
    """Disjoint sets over 0 to ``n`` - 1 within one task."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Merge the sets of ``i`` and ``j``; False if they were one already."""
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def enough_matches(size: int, share: float, risk: float = 5e-5) -> int:
    """The most of ``size`` coordinates that a pair equal in ``share`` of them reaches but for ``risk``."""
    below = 0.0
    for k in range(size + 1):
        below += math.comb(size, k) * share**k * (1 - share) ** (size - k)
        if below > risk:
            return k
    return size
