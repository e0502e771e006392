"""Near-duplicate texts and vectors, components and shards against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from warpscore.llm import graph, kd_shards, minhash_dedup, vector_dedup


def roots(n: int, links) -> list[int]:
    sets = graph.Union(n)
    for a, b in links:
        sets.join(a, b)
    return [sets.find(i) for i in range(n)]


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots(400, links)
    touched = {x for a, b in links if a != b for x in (a, b)}
    assert found == {x: expected[x] for x in touched}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text: str | None, width: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_texts_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [None, "", "   ", "one two", "One  TWO", "é", "É"]
    for family in range(6):
        base = rng.choices(words, k=120)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[10]] * 40
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    sets = [shingles(t, 5) for t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in minhash_dedup.near_duplicates(rows).collect())
    assert found == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, roots(len(sets), links)))]
    kept = minhash_dedup.keep_first(rows)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c in roots(len(sets), links)}) and kept.columns == rows.columns
    assert minhash_dedup.near_duplicates(rows.limit(0)).count() == 0


def test_long_near_duplicates_in_different_blocks_are_linked_in_both_row_orders():
    long = np.arange(200_000, dtype=np.uint64)
    members = pd.DataFrame({"node": [1, 2], "shingles": [long.tobytes(), long[5000:].tobytes()], "block": [0, 1], "left": 0, "right": 1})
    for rows in (members, members[::-1]):
        assert minhash_dedup._exact_links(80)(rows).to_numpy().tolist() == [[1, 2]]


def test_colliding_signatures_meet_in_crowded_lists(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 40, raising=False)
    rng = np.random.default_rng(10)
    signatures = rng.integers(0, 6, (900, 32))
    signatures[1:300, ::2] = signatures[0, ::2]
    signatures[301:400:2, ::2] = signatures[300:400:2, ::2]
    near = [((signatures == own).sum(axis=1) >= 16) for own in signatures]
    expected = roots(len(near), zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))))
    classes = spark.createDataFrame(list(enumerate(signatures.tolist())), "node long, signature array<int>")
    found = {r.node: r.family for r in minhash_dedup._families(classes, 16).collect()}
    assert [found.get(i, i) for i in range(len(near))] == expected


def test_near_duplicates_made_of_common_passages_are_found(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"{rng.getrandbits(40):x}" for _ in range(n)]
    passages = [fresh(60) for _ in range(6)]
    texts = [passages[i % 6] + fresh(240) for i in range(3000)]
    for first in (0, 1, 2):
        shared = [w for p in passages[first : first + 4] for w in p]
        texts += [shared[first * 9 :] + fresh(12), shared[first * 9 :] + fresh(12)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    extra = minhash_dedup.near_duplicates(rows).where("doc_id <> component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in extra) == [(3001, 3000), (3003, 3002), (3005, 3004)]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((300, 32))
    crowd = centres[0] + 0.1 * rng.standard_normal((2500, 32))
    others = centres[rng.integers(1, 300, 700)] + 0.15 * rng.standard_normal((700, 32))
    copies = np.repeat(rng.standard_normal((1, 32)), 40, axis=0)
    points = np.concatenate([crowd, others, np.repeat(others[:5], 60, axis=0), copies])
    odd = [None, [0.0] * 32, [float("nan")] * 32, [], [1.0, None] + [0.0] * 30]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*points.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= 0.95, 1)
    links = np.zeros(len(points) + len(odd), int)
    links[: len(points)] = near.sum(axis=0) + near.sum(axis=1)
    expected = roots(len(links), zip(*(x.tolist() for x in np.nonzero(near))))
    found = vector_dedup.near_vectors(rows, cell_rows=1000).orderBy("vec_id").collect()
    assert [r.component_id for r in found] == expected
    assert [r.n_links for r in found] == links.tolist()
    assert vector_dedup.near_vectors(rows.limit(0)).count() == 0


def test_no_task_holds_a_whole_crowd_of_near_copies(spark, monkeypatch):
    links_of = vector_dedup._cell_links

    def bounded(least):
        compare = links_of(least)

        def of(cell):
            assert len(cell) < 1400
            return compare(cell)

        return of

    monkeypatch.setattr(vector_dedup, "_cell_links", bounded)
    rng = np.random.default_rng(11)
    crowd = rng.standard_normal(16) + 0.001 * rng.standard_normal((2000, 16))
    rows = spark.createDataFrame(list(enumerate(crowd.tolist())), "vec_id long, embedding array<double>")
    found = vector_dedup.near_vectors(rows, cell_rows=250).groupBy("component_id", "n_links").count().collect()
    assert [tuple(r) for r in found] == [(0, 1999, 2000)]


def test_vectors_meet_those_of_their_own_length(spark):
    rng = np.random.default_rng(12)
    points = [v for size in (3, 8, 3, 5) for v in np.repeat(rng.standard_normal((1, size)), 2, axis=0) * [[1.0], [2.5]] + 1e-4 * rng.standard_normal((2, size))]
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(points)], "vec_id long, embedding array<double>, place int")
    found = vector_dedup.near_vectors(rows).orderBy("vec_id").collect()
    assert [(r.component_id, r.n_links) for r in found] == [(i // 2 * 2, 1) for i in range(8)]


def test_planted_near_vectors_are_found(spark):
    rng = np.random.default_rng(13)
    for size in (8, 64):
        base = rng.standard_normal((20_000, size))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        away = rng.standard_normal((400, size))
        away -= (away * base[:400]).sum(axis=1, keepdims=True) * base[:400]
        away /= np.linalg.norm(away, axis=1, keepdims=True)
        near = 0.952 * base[:400] + np.sqrt(1 - 0.952**2) * away
        rows = pd.DataFrame({"vec_id": range(20_400), "embedding": [*base.tolist(), *near.tolist()]})
        found = vector_dedup.near_vectors(spark.createDataFrame(rows), cell_rows=3000, sample_rows=5000).toPandas().set_index("vec_id")["component_id"]
        assert (found[np.arange(400)].to_numpy() == found[np.arange(20_000, 20_400)].to_numpy()).mean() >= 0.99


def test_block_pairs_of_one_group_run_in_several_tasks(spark):
    members = spark.range(1000).select(F.lit("all").alias("group"), F.col("id").alias("node"), F.lit(1).alias("one"))
    blocks = graph.pair_blocks(members, "group", "node", "one", 50, 50)
    placed = blocks.groupBy("group", "left", "right").applyInPandas(
        lambda part: pd.DataFrame({"task": [TaskContext.get().partitionId()], "rows": [len(part)]}), "task int, rows long"
    )
    tasks = placed.groupBy("task").agg(F.sum("rows").alias("rows")).collect()
    assert len(tasks) >= 6 and max(r.rows for r in tasks) < 0.4 * sum(r.rows for r in tasks)


def test_shards_balance_bytes_and_number_slots(spark):
    rng = random.Random(8)
    texts = ["same text " * 5] * 800 + [None, ""] + ["x" * rng.randrange(1, 400) for _ in range(3000)]
    rows = spark.createDataFrame([(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    placed = kd_shards.shard_documents(rows, 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(texts) and list(sizes.index) == list(range(7))
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean()
    for _, part in placed.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert kd_shards.shard_documents(rows.limit(0), 7).count() == 0
    assert kd_shards.shard_documents(rows.limit(3), 7).agg(F.count("*")).first()[0] == 3


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    text = "one text that several rows hold in full"
    rows = [(1, text, "a"), (1, text, "b"), (None, text, "c"), (2, text, "d"), (None, "another text of seven words or so", "e"), (None, "another text of seven words or so", "f")]
    rows += [(7, None, "g"), (7, None, "h"), (8, "", "i"), (9, "a text that stands alone in here", "j")]
    table = spark.createDataFrame(rows, "doc_id long, text string, marked_by string")
    kept = [tuple(r) for r in minhash_dedup.keep_first(table).collect()]
    assert sorted((r[0] or 0, r[1] or "") for r in kept) == sorted([(1, text), (0, rows[4][1]), (7, ""), (7, ""), (8, ""), (9, rows[9][1])])
