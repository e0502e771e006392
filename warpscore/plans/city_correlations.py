"""Which hourly city measures follow each other: rank correlations, and the time shift at which two agree best."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.operators.aligned import best_shift, compare_aligned, packed_hours, rank_correlation
from warpscore.operators.pairs import unordered_pairs
from warpscore.operators.similarity import materialise
from warpscore.plans.city_catalogue import CATALOGUE, city_hourly_series

WEEK = 168


def _packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series of the catalogue, packed and stored once for all its pairs."""
    return materialise(packed_hours(city_hourly_series(spark, data_dir).withColumn("name", F.concat_ws(".", "dataset", "measure"))))


def _pairs(spark: SparkSession) -> DataFrame:
    """All pairs of catalogue measures, whether or not they have data."""
    names = [f"{d}.{m}" for d, measures in CATALOGUE.items() for m in measures]
    return unordered_pairs(spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("name")))


def city_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every two hourly measures over the hours that both have."""
    return compare_aligned(_pairs(spark), _packed(spark, data_dir), rank_correlation, (0, None), "hours long, rank_correlation double")


def city_lead_lag(spark: SparkSession, data_dir: str, max_lag: int = WEEK) -> DataFrame:
    """For measures of two different datasets, the shift in hours at which they agree best.

    ``lag`` is positive if the left measure moves first.
    """
    part = lambda side, at: F.substring_index(side, ".", at)
    pairs = _pairs(spark).where(part("left", 1) != part("right", 1))
    schema = "lag int, correlation double, hours long, unshifted double"
    found = compare_aligned(pairs, _packed(spark, data_dir), partial(best_shift, most=max_lag), (None,) * 4, schema)
    names = [part(side, at).alias(f"{side}_{name}") for side in ("left", "right") for name, at in (("dataset", 1), ("measure", -1))]
    return found.select(*names, "lag", "correlation", "hours", "unshifted")
