"""Pairing series for comparison, with equi-joins only.

Every unordered pair of a catalogue is required output, so the pair table
has S(S-1)/2 rows.  Names are dealt to blocks by hash; each name is copied
once per partner block, and names meet in a join on the pair of blocks.  The
work is spread alike at every catalogue size, and nothing is ranked or
counted first.  Only names travel here; the series themselves come later.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 64
# A block holds about this many series, so two blocks make some tens of pairs.
SERIES_PER_BLOCK = 8
# Few series are spread over many blocks, so that each long pair is a piece of work of its own.
LEAST_BLOCKS = 64
TASKS_PER_CORE = 8


def block_of(name: str | Column, blocks: int) -> Column:
    """The block, 0 to ``blocks`` - 1, that a name is dealt to."""
    return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")


def cross_pairs(left_names: DataFrame, right_names: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Every pair of a name from one catalogue with a name from another; null names are left out."""
    every = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    lefts = left_names.select(left).distinct().filter(F.col(left).isNotNull())
    rights = right_names.select(right).distinct().filter(F.col(right).isNotNull())
    lefts = lefts.select(left, block_of(left, BLOCKS).alias("_l"), every.alias("_r"))
    rights = rights.select(right, every.alias("_l"), block_of(right, BLOCKS).alias("_r"))
    return lefts.join(rights, on=["_l", "_r"], how="inner").select(left, right)


def unordered_pairs(names: DataFrame, name: str = "name") -> DataFrame:
    """Every pair ``(left, right)`` of distinct names with ``left < right``."""
    lefts, rights = (names.select(F.col(name).alias(side)) for side in ("left", "right"))
    return cross_pairs(lefts, rights).filter(F.col("left") < F.col("right"))


def compare_in_blocks(pairs: DataFrame, series: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Run ``compare(pairs, series)`` on pandas frames of the pairs of two blocks and the series they name.

    ``pairs`` hold the names ``left`` and ``right``; ``series`` one row per
    ``name``.  Each series travels once to every block it has a partner in.
    The number of tasks follows the cores and not the pairs, so that large
    catalogues don't drown in tasks and few heavy pairs are still spread.
    """
    blocks = max(LEAST_BLOCKS, math.ceil(series.count() / SERIES_PER_BLOCK))
    own = block_of("left", blocks), block_of("right", blocks)
    dealt = pairs.select("left", "right", F.least(*own).alias("low"), F.greatest(*own).alias("high")).distinct()
    wanted = dealt.select(F.explode(F.array("left", "right")).alias("name"), F.col("low").alias("one"), F.col("high").alias("other")).distinct()
    arrays = wanted.join(series, on="name")
    # A fixed count keeps small tables of heavy pairs from being merged into few tasks.
    tasks = min(blocks * (blocks + 1) // 32, TASKS_PER_CORE * series.sparkSession.sparkContext.defaultParallelism)
    pairs_by_blocks = dealt.repartition(tasks, "low", "high").groupBy("low", "high")
    return pairs_by_blocks.cogroup(arrays.repartition(tasks, "one", "other").groupBy("one", "other")).applyInPandas(compare, schema)


def pairs_by_entity(left_names: DataFrame, right_names: DataFrame, entity: list[str]) -> DataFrame:
    """Pair the series of one entity on the left with those of the same entity on the right.

    An equi-join on the entity: series of different entities never meet.
    Other columns of both sides (names, measure labels) are kept.
    """
    return left_names.join(right_names, on=entity, how="inner")
