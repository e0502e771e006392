"""Near-duplicate vectors through a forest of random-projection trees.

The upper splits of each tree are fitted on a bounded sample and route every
vector to a cell; vectors near a split go both ways.  Cells continue to split
at their own medians, again with overlap, down to leaves, in which all vectors
are compared.  Each leaf reports only links that join something new, so a
crowd of near copies makes as many links as it has members.  The links of all
trees are united, and the links of each vector are then counted exactly within
its group, block by block.

Equal vectors are one class, with their number, before any tree is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.llm.graph import Union, components, pair_blocks
from warpscore.llm.storage import stored
from warpscore.sources.tables import read_table

LEAF = 1024
OVERLAP = 0.01
#: A pair at the least cosine stays together at about this share of splits.
_TOGETHER = 0.9
_MISSED = 0.003


def _trees(rows: int) -> int:
    """So many trees that all but a few of the near pairs share a leaf in one of them."""
    splits = max(1.0, math.log2(max(rows, 1) / LEAF))
    return max(8, math.ceil(math.log(_MISSED) / math.log(1 - _TOGETHER**splits)))


@lru_cache(maxsize=4096)
def _direction(tree: int, level: int, size: int) -> np.ndarray:
    """The line along which a tree splits all nodes of a level."""
    line = np.random.default_rng([tree, level]).standard_normal(size)
    return line / np.linalg.norm(line)


def _fit_tree(sample: np.ndarray, tree: int, depth: int) -> np.ndarray:
    """Medians of the sample at each inner node, in heap order from 1."""
    cuts, node = np.zeros(1 << depth), np.ones(len(sample), np.int64)
    for level in range(depth):
        along = sample @ _direction(tree, level, sample.shape[1])
        medians = pd.Series(along).groupby(node).median()
        cuts[medians.index] = medians
        node = 2 * node + (along > cuts[node])
    return cuts


def _route(vectors: np.ndarray, tree: int, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their cells; rows near a cut are in both cells."""
    rows, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    for level in range(len(cuts).bit_length() - 1):
        off = (vectors @ _direction(tree, level, vectors.shape[1]))[rows] - cuts[node]
        low, high = off <= OVERLAP, off > -OVERLAP
        rows, node = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
    return rows, node


def _leaves(vectors: np.ndarray, tree: int, level: int) -> Iterator[np.ndarray]:
    """Split a cell at medians until leaves are small or no longer shrink."""
    todo = [(level, np.arange(len(vectors)))]
    while todo:
        level, rows = todo.pop()
        if len(rows) > LEAF:
            along = vectors[rows] @ _direction(tree, level, vectors.shape[1])
            along -= np.median(along)
            sides = rows[along <= OVERLAP], rows[along > -OVERLAP]
            if max(map(len, sides)) < 0.9 * len(rows):
                todo += [(level + 1, side) for side in sides]
                continue
        yield rows


def _spanning_links(near: np.ndarray, groups: Union, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links of a comparison matrix that join something new."""
    return [(rows[i], columns[j]) for i, j in zip(*np.nonzero(near)) if groups.join(int(rows[i]), int(columns[j]))]


def _cell_links(least: float):
    """Links between two blocks of a cell, or within one, that join something new."""

    def of(cell: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v, np.float64) for v in cell["unit"]])
        nodes, groups, links = cell["node"].to_numpy(), Union(len(cell)), []
        side, left, right = cell["block"].to_numpy(), cell["left"].iloc[0], cell["right"].iloc[0]
        for leaf in _leaves(vectors, int(cell["tree"].iloc[0]), int(cell["level"].iloc[0])):
            first, second = leaf[side[leaf] == left], leaf[side[leaf] == right]
            for begin in range(0, len(first), LEAF):
                rows = first[begin : begin + LEAF]
                for other in range(begin if left == right else 0, len(second), LEAF):
                    columns = second[other : other + LEAF]
                    near = vectors[rows] @ vectors[columns].T >= least
                    if left == right and other == begin:
                        near = np.triu(near, 1)
                    links += _spanning_links(near, groups, rows, columns)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return of


def _count_links(least: float):
    """How many vectors of the other block (or the same one) each class is linked with, itself included."""

    def of(block: pd.DataFrame) -> pd.DataFrame:
        vectors, side = np.stack([np.frombuffer(v, np.float64) for v in block["unit"]]), block["block"].to_numpy()
        left, right = side == block["left"].iloc[0], side == block["right"].iloc[0]
        near = vectors[left] @ vectors[right].T >= least
        copies, counts = block["copies"].to_numpy(), np.zeros(len(block), np.int64)
        counts[left] = near @ copies[right]
        if block["left"].iloc[0] != block["right"].iloc[0]:
            counts[right] = copies[left] @ near
        return pd.DataFrame({"node": block["node"], "n": counts})

    return of


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors as bytes; null where a vector is null or zero, or has a null or non-finite part."""

    def unit(vector) -> bytes | None:
        if vector is None or not len(vector):
            return None
        values = np.array(vector, dtype=np.float64)
        top = np.abs(values).max()
        if not np.isfinite(top) or not top:
            return None
        values /= top
        return (values / np.linalg.norm(values)).tobytes()

    for batch in batches:
        yield batch[["vec_id"]].assign(unit=[unit(v) for v in batch["embedding"]])


def near_vectors(vectors: DataFrame, least: float = 0.95, sample_rows: int = 50_000, cell_rows: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vec_id`` and ``embedding``.

    Vectors are linked if their cosine is at least ``least``; ``component_id``
    is the smallest vec_id that links lead to.  Null, empty, zero and non-finite
    vectors link with nothing; the others are compared with those of their own
    length.  Repeated rows count as vectors of their own.  The trees' upper
    splits are fitted on about ``sample_rows`` vectors; all vectors are searched.
    Other columns are not used.
    """
    units = vectors.select("vec_id", "embedding").mapInPandas(_units, "vec_id long, unit binary")
    units = stored(units.withColumns({"h1": F.xxhash64(F.lit(1), "unit"), "h2": F.xxhash64(F.lit(2), "unit")}), "unit-vectors")
    classes = units.where("unit is not null").groupBy("h1", "h2", "unit").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    lengths = {r["size"]: r["count"] for r in classes.groupBy(F.length("unit").alias("size")).count().where(F.col("count") > cell_rows).collect()}
    share = min(1.0, sample_rows / max(sum(lengths.values()), 1))
    chosen = classes.where(F.length("unit").isin(list(lengths)) & (F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    sampled = chosen.select("unit").toPandas()["unit"]
    forests = {}
    for size, total in lengths.items():
        sample = np.frombuffer(b"".join(v for v in sampled if len(v) == size), np.float64).reshape(-1, size // 8)
        depth = 0
        while total >> depth > cell_rows and len(sample) >> depth > 32:
            depth += 1
        forests[size] = [_fit_tree(sample, tree, depth) for tree in range(_trees(total))]
    single = [np.zeros(1)] * _trees(cell_rows)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["unit"].map(len)):
                points = np.frombuffer(b"".join(own["unit"]), np.float64).reshape(-1, size // 8)
                for tree, cuts in enumerate(forests.get(size, single)):
                    rows, cells = _route(points, tree, cuts)
                    yield own.iloc[rows][["node", "unit"]].assign(place=[f"{size} {tree} {c}" for c in cells], tree=tree, level=len(cuts).bit_length() - 1)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in placed(batches):
            yield rows.groupby("place").size().rename("n").reset_index()

    routed = classes.select("node", "unit").mapInPandas(placed, "node long, unit binary, place string, tree int, level int")
    sizes = classes.select("node", "unit").mapInPandas(counted, "place string, n long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("n").alias("w"))
    # A crowd of near copies lies within the overlap of any cut, so large cells are dealt to pairs of blocks.
    dealt = pair_blocks(routed, "place", "node", "n", 2 * cell_rows, 2 * cell_rows, sizes)
    links = dealt.groupBy("place", "left", "right").applyInPandas(_cell_links(least), "a long, b long")
    groups = stored(components(links), "vector-groups")
    members = classes.join(groups, "node").withColumn("one", F.lit(1))
    blocks = pair_blocks(members, "component", "node", "one", 2048, 2048)
    counts = blocks.groupBy("component", "left", "right").applyInPandas(_count_links(least), "node long, n long").groupBy("node").agg(F.sum("n").alias("linked"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = groups.join(first, "component").join(counts, "node").select("node", "linked", "component_id")
    # A class without other classes near it still links its own copies.
    found = classes.drop("unit").join(grouped, "node", "left").select(
        "h1", "h2", (F.coalesce("linked", "copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return units.drop("unit").join(found, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the first of each group is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
