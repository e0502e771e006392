"""Sharding by a k-d tree over document metadata.

Each node is cut at a weighted quantile of its widest dimension, so both sides
hold bytes in proportion to the shards they will become.  The quantiles of all
nodes of a level are searched together: each pass counts bytes in equal bins
of the range still open and narrows it to the bin that holds the cut.  The
session's main process sees one row per node and pass, never the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.llm.storage import stored
from warpscore.sources.tables import read_table

BINS = 4096
#: A coordinate takes 22 bits of a key; copies of a text then lie together, and rows of one text apart.
_TEXT_BITS, _ROW_BITS = 20, 20


@dataclass
class _Node:
    leaves: int
    weight: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    cut: int | None = None


def _coordinate(value: Column, low: float, high: float) -> Column:
    """``value`` as a key that sorts by value, then by text, then by row."""
    share = F.when(value.isNull(), 0.0).otherwise((value - low) / max(high - low, 1e-9))
    scaled = F.floor(share * ((1 << 22) - 1)).cast("long")
    text = F.pmod(F.xxhash64("text_crc32"), F.lit(1 << _TEXT_BITS))
    row = F.pmod(F.xxhash64("row"), F.lit(1 << _ROW_BITS))
    return F.shiftleft(scaled, _TEXT_BITS + _ROW_BITS) + F.shiftleft(text, _ROW_BITS) + row


def _by_node(values: list[int]) -> Column:
    return F.lit(np.array(values, dtype="int64"))[F.col("node")]


def _choose_dimensions(rows: DataFrame, nodes: list[_Node], dimensions: int) -> None:
    """Give each node its byte count and the widest of its dimensions with its range."""
    keys = [F.col("keys")[d] for d in range(dimensions)]
    ranges = rows.groupBy("node").agg(
        F.sum("size").alias("weight"), *[F.min(k).alias(f"low{d}") for d, k in enumerate(keys)], *[F.max(k).alias(f"high{d}") for d, k in enumerate(keys)]
    )
    for r in ranges.collect():
        node = nodes[r["node"]]
        node.weight = r["weight"]
        # Widths are compared by coordinate alone; ties go to the first dimension.
        width = lambda d: (r[f"high{d}"] >> 40) - (r[f"low{d}"] >> 40)
        node.dimension = max(range(dimensions), key=lambda d: (width(d), -d))
        node.low, node.high = r[f"low{node.dimension}"], r[f"high{node.dimension}"]


def _search_cuts(rows: DataFrame, nodes: list[_Node], tolerance: float) -> None:
    """Set each node's ``cut``: keys from there on go right."""
    for n in nodes:
        n.below, n.cut = 0, None if n.leaves > 1 and n.weight else (1 << 62)
    while any(n.cut is None for n in nodes):
        steps = [max(1, math.ceil((n.high - n.low + 1) / BINS)) for n in nodes]
        wanted = [n.weight * (n.leaves // 2) // n.leaves - n.below for n in nodes]
        key = F.col("keys")[_by_node([n.dimension for n in nodes]).cast("int")]
        open_rows = rows.select("node", "size", key.alias("key")).where(
            (_by_node([int(n.cut is None) for n in nodes]) == 1)
            & (F.col("key") >= _by_node([n.low for n in nodes])) & (F.col("key") <= _by_node([n.high for n in nodes]))
        )
        place = F.floor((F.col("key") - _by_node([n.low for n in nodes])) / _by_node(steps)).cast("long")
        bins = open_rows.groupBy("node", place.alias("bin")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        order = Window.partitionBy("node").orderBy("bin")
        upto = bins.withColumn("upto", F.sum("bytes").over(order))
        hit = upto.where(F.col("upto") >= _by_node(wanted)).groupBy("node").agg(F.min(F.struct("bin", "bytes", "rows", "upto")).alias("hit"))
        for r in hit.select("node", "hit.*").collect():
            n = nodes[r["node"]]
            want, before = wanted[r["node"]], r["upto"] - r["bytes"]
            low = n.low + r["bin"] * steps[r["node"]]
            if r["rows"] == 1 or steps[r["node"]] == 1 or r["bytes"] <= tolerance * n.weight / n.leaves:
                n.cut = low if want - before < r["upto"] - want else low + steps[r["node"]]
            else:
                n.low, n.high, n.below = low, min(n.high, low + steps[r["node"]] - 1), n.below + before


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int, tolerance: float = 0.0005) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, with near-equal sums of ``size``.

    ``rows`` is a narrow stored table with a unique ``row``, ``size``,
    ``text_crc32`` and the numeric ``dimensions``; null coordinates sort
    first.  Copies of one text share a shard unless a cut passes through
    their group, which only happens where the group is needed to balance
    bytes.
    """
    ends = rows.agg(*[f(d).cast("double").alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]).first()
    keys = [_coordinate(F.col(d), ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0) for d in dimensions]
    placed = stored(rows.withColumns({"keys": F.array(*keys), "node": F.lit(0)}), "shard-level")
    nodes = [_Node(shards, 0)]
    while any(n.leaves > 1 for n in nodes):
        _choose_dimensions(placed, nodes, len(dimensions))
        _search_cuts(placed, nodes, tolerance)
        firsts, children = [], []
        for n in nodes:
            firsts.append(len(children))
            children += [_Node(n.leaves // 2, 0), _Node(n.leaves - n.leaves // 2, 0)] if n.leaves > 1 else [n]
        key = F.col("keys")[_by_node([n.dimension for n in nodes]).cast("int")]
        right = (key >= _by_node([n.cut for n in nodes])).cast("int")
        placed = stored(placed.withColumn("node", (_by_node(firsts) + right).cast("int")), "shard-level")
        nodes = children
    return placed.withColumnRenamed("node", "shard").drop("keys")


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``, counting from 0 within each shard, without sorting a shard in one task.

    Rows are numbered within the part of the input they came from (the upper
    bits of ``row``), and each part starts where the parts before it end.
    """
    parts = placed.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("row")
    numbered = parts.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("at")).drop("part", "start", "at")


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document in a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    A document's size is its UTF-8 bytes plus 16; null texts count as empty.
    The tree's dimensions are the size on a logarithmic scale and the
    language.  Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.pmod(F.crc32(F.col("lang").cast("binary")), F.lit(1009))).cast("double").alias("language"),
    ).withColumn("magnitude", F.log2("size"))
    return number_slots(assign_shards(stored(narrow, "shard-rows"), ["magnitude", "language"], shards))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
