"""Which hours the warping similarity matches with each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.operators.pairs import compare_in_blocks, cross_pairs
from warpscore.operators.series import clean_points, standardised
from warpscore.operators.similarity import materialise
from warpscore.operators.warping import warping_path
from warpscore.plans.screening import HOURLY_DATASETS, hourly_city_series, hourly_names


def _paths(pairs: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    z = {name: np.asarray(values) for name, values in zip(series["name"], series["z"])}
    found = [pd.DataFrame({"left": [], "right": [], "step": [], "left_at": [], "right_at": [], "cost": []})]
    for left, right in zip(pairs["left"], pairs["right"]):
        if left in z and right in z:
            i, j = warping_path(z[left], z[right]).T
            steps = np.arange(1, len(i) + 1)
            found.append(pd.DataFrame({"left": left, "right": right, "step": steps, "left_at": i + 1, "right_at": j + 1, "cost": np.abs(z[left][i] - z[right][j])}))
    return pd.concat(found[1:] or found)


def matched_hours(pairs: DataFrame, long: DataFrame) -> DataFrame:
    """A cheapest warping path for each pair of series: one row per step with both hours and their cost.

    ``long`` holds ``name``, ``hour`` and ``value``; each series is standardised
    alone.  Pairs with an empty or constant series have no path.
    """
    points = materialise(clean_points(long))
    series = materialise(standardised(points, "name", "hour", "value")).where(F.size("z") > 0).select("name", "z")
    steps = compare_in_blocks(pairs, series, _paths, "left string, right string, step int, left_at int, right_at int, cost double")
    places = points.select("name", "hour", F.row_number().over(Window.partitionBy("name").orderBy("hour")).alias("at"))
    for side in ("left", "right"):
        steps = steps.join(places.select(F.col("name").alias(side), F.col("at").alias(f"{side}_at"), F.col("hour").alias(f"{side}_hour")), [side, f"{side}_at"])
    return steps.select("left", "right", "step", "left_hour", "right_hour", "cost")


def taxi_bike_warping_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi hours matched with bike hours, for every pair of their measures."""
    chosen = tuple(d for d in HOURLY_DATASETS if d[0] in ("taxi", "bike"))
    taxi, bike = (hourly_names(spark, d).withColumnRenamed("name", side) for d, side in (("taxi", "left"), ("bike", "right")))
    found = matched_hours(cross_pairs(taxi, bike), hourly_city_series(spark, data_dir, chosen))
    measure = lambda side: F.substring_index(side, ".", -1).alias(f"{side}_measure")
    return found.select(measure("left"), measure("right"), "step", "left_hour", "right_hour", "cost")
