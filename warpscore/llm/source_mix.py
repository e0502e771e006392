"""Mix sources to target shares by repeating whole documents.

The words of each source are summed, the target words are shared out by
weight, and target / size is the source's repetition rate.  A document is taken
floor(rate) times, and once more with a probability equal to the fraction; a
hash of the document draws, so every run takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.llm.storage import stored
from warpscore.sources.tables import read_table

_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and empty texts have none."""
    # Each word with the space after it becomes one mark; space before the first word is left over.
    marks = F.regexp_replace(text, r"[^ \x09-\x0D]+[ \x09-\x0D]*", "x")
    return F.coalesce(F.length(F.translate(marks, _SPACE, "")), F.lit(0)).cast("long")


def source_rates(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` of every source of ``source`` and ``size`` rows.

    Sources in code-point order, null last as a source of its own, take the
    ``weights`` in turn and share ``share`` times all words by them.  No target
    passes ``most`` times its source's size; what is over goes to the others by
    weight.  A source without words has target and rate 0.  One row per source
    is sorted in a single task; the rows of documents are summed before.
    """
    sums = sized.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    shares = sums.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources fill up in the order of cap / weight. If those before a source are full, the rest
    # is shared at `level` words per weight; the highest level that fits under its own cap holds.
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / open_weight
    filled = shares.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    target = F.least("cap", F.coalesce(F.max(fits).over(everything) * F.col("weight"), F.col("cap")))
    return filled.withColumn("target", target).select(
        "source",
        F.col("source_size").cast("long").alias("source_size"),
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def with_copies(rows: DataFrame, rates: DataFrame, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``copies``, how often the mix takes each row, with ``source_size`` and ``target`` of its source.

    ``keys`` are the columns that draw: rows equal in all of them are taken
    alike.  Columns of the added names are replaced; ``rows`` keep all others.
    """
    added = ("source_size", "target", "copies")
    own = rates.select(F.struct("source_size", "target", "rate").alias("_mix"), F.col("source").alias("_mix_source"))
    found = rows.drop(*added).join(own, F.col("source").eqNullSafe(F.col("_mix_source")), "left")
    rate = F.col("_mix.rate")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return found.withColumns({"source_size": F.col("_mix.source_size"), "target": F.col("_mix.target"), "copies": copies}).drop("_mix", "_mix_source")


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: every document of ``doc_id``, ``text`` and ``source`` as many times as it is taken.

    All columns stay; ``copy`` counts from 1.  Null texts have no words, and
    rows equal in doc_id and text are taken alike.
    """
    sized = documents.select("source", word_count(F.col("text")).alias("size"))
    rates = stored(source_rates(sized, weights, share, most), "source-rates")
    taken = with_copies(documents.select(F.struct("*").alias("row"), "source", "doc_id", "text"), rates, ("doc_id", "text"), seed)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*", "copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the size and target of its source."""
    documents = read_table(spark, data_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    sized = stored(sized, "document-sizes")
    rates = stored(source_rates(sized), "source-rates")
    taken = with_copies(sized, rates, ("doc_id", "text_hash"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
