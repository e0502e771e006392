"""MinHash near-duplicates through an inverted index on signature coordinates.

1. Every text becomes its set of word shingles and a MinHash signature; texts
   with equal sets are one class from then on.
2. Classes are posted under each pair of coordinate and value.  Two texts that
   agree in ``t`` of ``K`` coordinates share one of their ``K - t + 1`` rarest
   postings, so the others, which hold the crowded lists, are skipped.
3. Each list links its classes to one lead (another for each coordinate), and
   links whose signatures collide often enough join classes to families.  Where
   several families meet in one list, their classes are then compared pair by
   pair, in blocks, so no two signatures that collide often enough are parted.
4. Within a family every two shingle sets are compared exactly, in blocks, and
   only links that join something new are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.llm.graph import Union, components, enough_matches, pair_blocks
from warpscore.llm.shingles import mixed, shingle_sets, text_pieces
from warpscore.llm.storage import stored
from warpscore.sources.tables import read_table

COORDINATES = 32
#: How many classes of a crowded list meet as one block.
BLOCK = 1024
_ROWS_AT_ONCE = 256
_SALTS = mixed(np.arange(101, 101 + COORDINATES, dtype=np.uint64))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each non-empty set, as rows."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    columns = [np.minimum.reduceat((flat ^ salt) * (salt | np.uint64(1)), starts) >> np.uint64(32) for salt in _SALTS]
    return np.stack(columns, axis=1).astype(np.uint32).view(np.int32)


def _fingerprints(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                sets = shingle_sets(data, offsets, width)
                counts = np.array([len(s) for s in sets])
                signatures = np.zeros((len(sets), COORDINATES), np.int32)
                if counts.any():
                    signatures[counts > 0] = _signatures([s for s in sets if len(s)])
                digests = [np.array([s.sum(dtype=np.uint64) if i == 0 else mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for i in (0, 1)]
                keys = batch.slice(row, len(sets))
                lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, signatures.ravel())
                yield pa.RecordBatch.from_arrays(
                    [keys.column("doc_id"), keys.column("node"), pa.array(counts, pa.int64()), pa.array(digests[0]), pa.array(digests[1]), lists],
                    names=["doc_id", "node", "n_shingles", "h1", "h2", "signature"],
                )

    return of


def _full_sets(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                sets = shingle_sets(data, offsets, width)
                keys = batch.slice(row, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [keys.column("family"), keys.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64())],
                    names=["family", "node", "shingles", "n"],
                )

    return of


def _exact_links(percent: int):
    """Links between two blocks of a family that join something new; ``percent`` is the least similarity."""

    def of(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        nodes, sides = block["node"].to_numpy(), block["block"].to_numpy()
        crossing = block["left"].iloc[0] != block["right"].iloc[0]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
        groups, links = Union(len(sets)), []
        for i in range(len(sets) if crossing else len(sets) - 1):
            if crossing and sides[i] != block["left"].iloc[0]:
                continue
            present = np.zeros(len(distinct), np.int64)
            present[ids[starts[i] : starts[i] + sizes[i]]] = 1
            first = 0 if crossing else i + 1
            shared = np.add.reduceat(present[ids[starts[first] :]], starts[first:] - starts[first])
            similar = 100 * shared >= percent * (sizes[i] + sizes[first:] - shared)
            for j in np.flatnonzero(similar) + first:
                if (not crossing or sides[j] != sides[i]) and groups.join(i, int(j)):
                    links.append((nodes[i], nodes[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return of


def _collision_links(matches: int):
    """Links between families within a part of a crowded list that join something new."""

    def of(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("family", ignore_index=True)
        nodes, families, sides = part["node"].to_numpy(), part["family"].to_numpy(), part["block"].to_numpy()
        signatures = np.stack(part["signature"].to_numpy()).T.copy()
        groups, links = Union(len(part)), []
        for i in np.flatnonzero(families[1:] == families[:-1]):
            groups.join(int(i), int(i) + 1)
        left, right = (np.flatnonzero(sides == part[side].iloc[0]) for side in ("left", "right"))
        for begin in range(0, len(left), _ROWS_AT_ONCE):
            rows = left[begin : begin + _ROWS_AT_ONCE]
            equal = np.zeros((len(rows), len(right)), np.uint8)
            for values in signatures:
                equal += values[rows, None] == values[right]
            near = (equal >= matches) & (families[rows, None] != families[right])
            links += [(nodes[rows[i]], nodes[right[j]]) for i, j in zip(*np.nonzero(near)) if groups.join(int(rows[i]), int(right[j]))]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return of


def _prefixes(classes: DataFrame, matches: int) -> DataFrame:
    """The shared postings of each class that any near-duplicate shares one of: ``(node, n, coordinate, lead)``.

    ``n`` is the length of the posting's list; ``coordinate`` and ``lead`` identify it.
    """
    postings = classes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    turn = F.xxhash64("coordinate")
    lists = postings.groupBy("coordinate", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("node").bitwiseXOR(turn)).bitwiseXOR(turn).alias("lead")
    )
    shared = postings.join(lists.where("n > 1"), ["coordinate", "value"])
    ranked = shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "lead"))).alias("lists"))
    # Postings that nobody shares are the rarest, so they use up the prefix first.
    prefix = F.slice("lists", F.lit(1), F.greatest(F.lit(0), F.size("lists") - (matches - 1)))
    return ranked.select("node", F.inline(prefix))


def _crowded_parts(prefixes: DataFrame, families: DataFrame, classes: DataFrame) -> DataFrame:
    """Lists in which several families meet, dealt to pairs of blocks.

    The members of a list's largest family are linked already, so their blocks
    meet those of the other members only.
    """
    key = ["coordinate", "lead"]
    crowded = prefixes.where("n > 2").join(families, "node", "left").select("node", *key, F.coalesce("family", "node").alias("family"))
    crowded = stored(crowded, "crowded-lists")
    sizes = crowded.groupBy(*key, "family").agg(F.count(F.lit(1)).alias("n"))
    lists = sizes.groupBy(*key).agg(F.sum("n").alias("n"), F.max(F.struct("n", "family")).alias("largest")).where("n > largest.n")
    blocks = [F.ceil(n / F.lit(BLOCK)).cast("int") for n in (F.col("largest.n"), F.col("n") - F.col("largest.n"))]
    lists = lists.select(*key, F.col("largest.family").alias("largest"), blocks[0].alias("own"), blocks[1].alias("others"))
    dealt = crowded.join(lists, key).withColumn("main", F.col("family") == F.col("largest"))
    block = F.when(F.col("main"), F.pmod(F.xxhash64("node"), "own")).otherwise(F.col("own") + F.pmod(F.xxhash64("node"), "others"))
    dealt = dealt.withColumn("block", block.cast("int")).join(classes, "node")
    partners = F.sequence(F.when(F.col("main"), F.col("own")).otherwise(F.lit(0)), F.col("own") + F.col("others") - 1)
    met = dealt.select(*key, "node", "family", "signature", "block", F.explode(partners).alias("other"))
    return met.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other")


def _families(classes: DataFrame, matches: int) -> DataFrame:
    """Classes that may be near-duplicates of others, by family: ``(node, family)``."""
    prefixes = stored(_prefixes(classes, matches), "prefixes")
    pairs = prefixes.select("node", "lead").where("node <> lead").distinct()
    left = classes.select("node", F.col("signature").alias("own"))
    right = classes.select(F.col("node").alias("lead"), F.col("signature").alias("led"))
    collisions = F.aggregate(F.zip_with("own", "led", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    links = pairs.join(left, "node").join(right, "lead").where(collisions >= matches)
    links = stored(links.select(F.col("node").alias("a"), F.col("lead").alias("b")), "lead-links")
    families = components(links).withColumnRenamed("component", "family")
    parts = _crowded_parts(prefixes, families, classes)
    others = parts.groupBy("coordinate", "lead", "left", "right").applyInPandas(_collision_links(matches), "a long, b long")
    return components(links.union(others)).withColumnRenamed("component", "family")


def near_duplicates(documents: DataFrame, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_key``, ``group_key``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Texts are linked if their sets of ``width``-word shingles overlap in at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id
    that links lead to, the row's own included.  Words are runs without ASCII
    white space, A-Z in lower case.  Null texts and texts without words link
    with nothing.  Rows are told apart by id and text (``text_key``), so repeated
    and null ids work; ``group_key`` is equal for all rows of a group and null
    for texts without words.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", text).alias("node"), F.col(text).alias("text"))
    prints = stored(
        keyed.mapInArrow(_fingerprints(width), "doc_id long, node long, n_shingles long, h1 long, h2 long, signature array<int>"), "fingerprints"
    )
    equal = stored(prints.where("n_shingles > 0").groupBy("h1", "h2").agg(F.min("node").alias("class"), F.min("doc_id").alias("first_doc")), "classes")
    classes = prints.join(equal.select(F.col("class").alias("node")), "node", "left_semi").dropDuplicates(["node"]).select("node", "signature")
    families = stored(_families(stored(classes, "signatures"), enough_matches(COORDINATES, percent / 100)), "families")
    # The families grow with the corpus, so this join always shuffles and never broadcasts them.
    members = keyed.join(families.hint("merge"), "node").mapInArrow(_full_sets(width), "family long, node long, shingles binary, n long")
    blocks = pair_blocks(stored(members, "sets"), "family", "node", "n", 600, 300_000)
    links = blocks.groupBy("family", "left", "right").applyInPandas(_exact_links(percent), "a long, b long")
    reached = equal.join(components(links).withColumnRenamed("node", "class"), "class", "left")
    reached = stored(reached.select("h1", "h2", "first_doc", F.coalesce("component", "class").alias("component")), "reached")
    first = reached.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = prints.join(reached.join(first, "component").select("h1", "h2", "component", "component_id"), ["h1", "h2"], "left")
    own, group = (F.when(F.col("n_shingles") > 0, F.col(c)) for c in ("component_id", "component"))
    return found.select("doc_id", F.col("node").alias("text_key"), group.alias("group_key"), "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at four-word shingles; the first of each group is kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), width=4)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def keep_first(documents: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that with the smallest id, null last.

    Repeated rows and rows without an id count like any others.  Texts without
    words are in no group, so all of them stay.
    """
    found = stored(near_duplicates(documents).where("group_key is not null").select("doc_id", "text_key", "group_key"), "near-duplicates")
    rows = found.groupBy("group_key", "text_key", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    marked = rows.join(first, "group_key").select(F.col("text_key").alias("marked_key"), (F.col("text_key") == F.col("first.text_key")).alias("leads"), "n")
    key = F.xxhash64("doc_id", "text")
    others = documents.join(marked.where("not leads or n > 1").select("marked_key").distinct(), key == F.col("marked_key"), "left_anti")
    # Of equal rows that lead their group, one comes back.
    repeated = documents.join(marked.where("leads and n > 1").select("marked_key"), key == F.col("marked_key"))
    return others.unionByName(repeated.dropDuplicates(["marked_key"]).drop("marked_key"))
