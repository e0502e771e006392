"""From raw documents to token pieces: drop unreadable texts, near-duplicates and benchmark leaks, then encode.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written
and read again as the next stage's documents, so a lost executor costs no more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpscore.llm import decontamination, language_id, minhash_dedup, pieces
from warpscore.llm.storage import stored
from warpscore.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in some language."""
    return language_id.keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash_dedup.keep_first(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document as digests, with what they decode to."""
    return pieces.piece_digests(docs, pieces.read_model())


STAGES = [
    ("language ID", identified),
    ("MinHash near-dedup", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
