"""Benchmark decontamination: find test passages in training documents, even with words replaced.

Spaced seeds are fixed masks of word positions; a mask's hash ignores the words
between its positions.  ``MASKS`` are chosen so that any 13 words in a row of
which at most two were replaced still share a seed.  Seeds of documents are
joined to seeds of benchmark items, hits are counted by diagonal (document
position minus item position), and the words around each hit are compared one
by one.  Items too short for a mask are looked up by the hash of all their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.llm.words import let, positions, word_array
from warpscore.sources.tables import read_table

MASKS = [(0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8)]
WINDOW = 13
REPLACED = 2
#: Shorter items have no place for every mask and are searched for as a whole.
SEEDED = max(mask[-1] for mask in MASKS) + 1


def _seeds(words: Column, mask: tuple[int, ...]) -> Column:
    """The mask's hash at every word where the whole mask fits."""
    number = F.lit(MASKS.index(mask) if mask in MASKS else -len(mask))
    return F.transform(positions(F.size(words) - mask[-1]), lambda i: F.xxhash64(number, *[words[i + k] for k in mask]))


def _with_seeds(rows: DataFrame, keep: list[str], words: Column, masks: list[tuple[int, ...]]) -> DataFrame:
    """One row for each seed: ``at`` is its first word, ``seed`` its hash."""
    by_mask = let(words, lambda w: F.array(*[_seeds(w, mask) for mask in masks]))
    each = rows.select(*keep, F.explode_outer(by_mask).alias("seeds"))
    return each.select(*keep, F.posexplode_outer("seeds").alias("at", "seed")).where("seed is not null")


def benchmark_items(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Distinct passages as words; equal passages are known by their smallest ``item_id``, those without words are left out."""
    words = benchmark.select("item_id", word_array(F.col(text)).alias("item_words"))
    return words.where(F.size("item_words") > 0).groupBy("item_words").agg(F.min("item_id").alias("item_id"))


def _overlap(words: Column, item: Column, diagonal: Column) -> Column:
    """Where ``item`` lies on ``words`` at ``diagonal``: first and last word of the good windows, best match; null if none."""
    start = F.greatest(F.lit(0), -diagonal)
    stop = F.least(F.size(item), F.size(words) - diagonal)
    width = F.least(F.lit(WINDOW), F.size(item))
    same = F.transform(positions(stop - start), lambda i: (item[i + start] == words[i + start + diagonal]).cast("int"))

    def windows(equal: Column) -> Column:
        return F.transform(
            positions(F.size(equal) - width + 1),
            lambda i: F.struct(F.aggregate(F.slice(equal, i + 1, width), F.lit(0), lambda a, b: a + b).alias("matched"), i.alias("at")),
        )

    def span(good: Column) -> Column:
        first = F.array_min(F.transform(good, lambda g: g["at"])) + start + diagonal
        last = F.array_max(F.transform(good, lambda g: g["at"])) + start + diagonal + width - 1
        best = F.array_max(F.transform(good, lambda g: g["matched"])) / width
        return F.when(
            F.size(good) > 0,
            F.struct(first.cast("long").alias("first_word"), last.cast("long").alias("last_word"), best.alias("identity")),
        )

    # Shorter items are one window, in which one word may be replaced, or none if no mask fits.
    allowed = F.when(width < SEEDED, F.lit(0)).when(width < WINDOW, F.lit(1)).otherwise(REPLACED)
    return let(let(same, lambda equal: F.filter(windows(equal), lambda g: g["matched"] >= width - allowed)), span)


def _small_enough(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` if a count proves it small; else the join shuffles both sides."""
    return F.broadcast(df) if df.count() <= rows else df


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", broadcast_rows: int = 2_000_000) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    ``documents`` holds ``doc_id`` and the text column, ``benchmark`` holds
    ``item_id`` and a column ``text``.  Returned are ``doc_id``, ``text_key``
    (a hash of id and text, which tells rows of a repeated id apart),
    ``item_id``, ``first_word``, ``last_word`` and ``identity``, the share of
    equal words in the best window.  Items of fewer than ``SEEDED`` words are
    found where all their words stand in a row, and reported at the first such
    place.  Null and empty texts share nothing;
    repeated rows give one result.
    """
    items = benchmark_items(benchmark)
    length = F.size("item_words")
    whole = [tuple(range(n)) for (n,) in items.where(length < SEEDED).select(length).distinct().collect()]
    parts = [(items.where(length >= SEEDED), MASKS), *((items.where(length == len(mask)), [mask]) for mask in whole)]
    own = [_with_seeds(part, ["item_id"], F.col("item_words"), masks).withColumn("whole", F.lit(masks is not MASKS)) for part, masks in parts]
    searched = _small_enough(reduce(DataFrame.unionByName, own).withColumnRenamed("at", "item_at"), broadcast_rows)
    keyed = documents.select("doc_id", F.col(text).alias("text"), text_key("doc_id", text).alias("text_key"))
    seeds = _with_seeds(keyed, ["text_key"], word_array(F.col("text")), MASKS + whole)
    hits = seeds.join(searched, "seed").select("text_key", "item_id", "whole", (F.col("at") - F.col("item_at")).alias("diagonal"))
    # A short phrase may stand in a text many times; its first place is enough.
    one = hits.groupBy("text_key", "item_id", F.when(~F.col("whole"), F.col("diagonal")).alias("place")).agg(F.min("diagonal").alias("diagonal"))
    places = one.join(_small_enough(items, broadcast_rows // 50), "item_id")
    compared = keyed.join(places, "text_key").select(
        "doc_id", "text_key", "item_id", let(word_array(F.col("text")), lambda w: _overlap(w, F.col("item_words"), F.col("diagonal"))).alias("found")
    )
    best = compared.where("found is not null").groupBy("doc_id", "text_key", "item_id").agg(
        F.max(F.struct("found.identity", "found.first_word", "found.last_word")).alias("found")
    )
    return best.select("doc_id", "text_key", "item_id", "found.first_word", "found.last_word", "found.identity")


def text_key(doc_id: str, text: str) -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the words it covers."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return find_leaks(documents, benchmark).drop("text_key")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Passages of fewer than ``SEEDED`` words stand in clean texts too and remove nothing.
    """
    long = benchmark.where(F.size(word_array(F.col("text"))) >= SEEDED)
    leaks = find_leaks(documents, long).select(F.col("text_key").alias("leaked_key")).distinct()
    return documents.join(leaks, text_key("doc_id", "text") == F.col("leaked_key"), "left_anti")
