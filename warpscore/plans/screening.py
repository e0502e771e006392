"""Screening hourly city series against each other.

Eleven hourly measures come from four datasets: the taxi profile (mean
distance, fare and tip, trips), bike volume (mean duration, trips),
collision casualties (injured, killed, collisions) and 311 status counts
(closed, other).  Each is a series ordered by hour and standardised alone;
hours are not aligned and gaps are not filled.  Scores use zero baselines
of length n + m.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.operators import series as ser
from warpscore.operators.pairs import cross_pairs, unordered_pairs
from warpscore.operators.similarity import (
    materialise,
    score_pairs,
    score_sql,
    standardised_sql,
    warping_sql,
)
from warpscore.plans.bike import HOURLY_DURATION_VOLUME_SQL, bike_hourly_duration_volume
from warpscore.plans.collisions import HOURLY_CASUALTIES_SQL, collisions_hourly_casualties
from warpscore.plans.requests import HOURLY_STATUS_SQL, requests_hourly_status
from warpscore.plans.taxi import HOURLY_PROFILE_SQL, taxi_hourly_profile
from warpscore.plans.weather import weather_hourly_temperature

# Dataset name and its hourly measures, in the order they are published.
HOURLY_DATASETS = (
    ("taxi", ("mean_distance", "mean_fare", "mean_tip", "trips")),
    ("bike", ("mean_duration", "trips")),
    ("collisions", ("injured", "killed", "collisions")),
    ("requests", ("closed", "other")),
)
SIMILAR_ABOVE = 0.55


def _long(df: DataFrame, dataset: str, measures) -> DataFrame:
    wide = df.select("hour", *[F.col(m).cast("double").alias(m) for m in measures])
    long = wide.unpivot(["hour"], list(measures), "measure", "value")
    return long.select(F.concat(F.lit(dataset + "."), F.col("measure")).alias("name"), "hour", "value")


def hourly_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "taxi": taxi_hourly_profile(spark, data_dir),
        "bike": bike_hourly_duration_volume(spark, data_dir),
        "collisions": collisions_hourly_casualties(spark, data_dir),
        "requests": requests_hourly_status(spark, data_dir),
    }


def hourly_city_series(spark: SparkSession, data_dir: str, datasets=HOURLY_DATASETS) -> DataFrame:
    """Long table ``(name, hour, value)`` with names ``<dataset>.<measure>``."""
    tables = hourly_tables(spark, data_dir)
    parts = [_long(tables[name], name, measures) for name, measures in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_names(spark: SparkSession, *datasets: str) -> DataFrame:
    """Names of the hourly series of some datasets (all by default), whether or not they hold any hour."""
    names = [f"{d}.{m}" for d, measures in HOURLY_DATASETS if not datasets or d in datasets for m in measures]
    return spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("name"))


def standardised_hourly(spark: SparkSession, data_dir: str, datasets=HOURLY_DATASETS) -> DataFrame:
    """The hourly series, standardised and checkpointed."""
    return materialise(ser.standardised(hourly_city_series(spark, data_dir, datasets), "name", "hour", "value"))


def dtw_measure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxi hourly measure against every bike hourly measure."""
    chosen = tuple(d for d in HOURLY_DATASETS if d[0] in ("taxi", "bike"))
    s = standardised_hourly(spark, data_dir, chosen)
    taxi = hourly_names(spark, "taxi").withColumnRenamed("name", "left")
    bike = hourly_names(spark, "bike").withColumnRenamed("name", "right")
    scored = score_pairs(cross_pairs(taxi, bike), s, baseline="sum")
    return scored.select(
        F.substring_index("left", ".", -1).alias("left_measure"),
        F.substring_index("right", ".", -1).alias("right_measure"),
        "n_left", "n_right", "distance", "score",
    )


def all_series_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair among the eleven hourly series."""
    return score_pairs(unordered_pairs(hourly_names(spark)), standardised_hourly(spark, data_dir), baseline="sum")


def dtw_screen_datasets(spark: SparkSession, data_dir: str, threshold: float = SIMILAR_ABOVE) -> DataFrame:
    """Every pair of datasets, flagged when any of their measure pairs scores above ``threshold``."""
    s = standardised_hourly(spark, data_dir)
    pairs = unordered_pairs(hourly_names(spark))
    pairs = pairs.withColumn("left_dataset", F.substring_index("left", ".", 1)).withColumn(
        "right_dataset", F.substring_index("right", ".", 1)
    ).filter(F.col("left_dataset") != F.col("right_dataset"))
    scored = score_pairs(pairs, s, baseline="sum")
    return scored.groupBy("left_dataset", "right_dataset").agg(
        F.count("score").cast("int").alias("pairs_scored"),
        F.max("score").alias("max_score"),
        F.coalesce(F.bool_or(F.col("score") > F.lit(threshold)), F.lit(False)).alias("similar"),
    )


def weather_series_screening_approx(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR_ABOVE, radius: int = 1, margin: float = 0.05
) -> DataFrame:
    """Screen all hourly series, station temperatures included, with the approximate distance.

    The approximate distance is the cost of a valid path, so its score never
    exceeds the exact one.  Pairs whose approximate score clears
    ``threshold - margin`` are confirmed with the exact distance; the rest
    keep a null exact score.  The approximate pass is checkpointed so the
    confirmation reads its result instead of recomputing it.
    """
    temps = weather_hourly_temperature(spark, data_dir).select(
        F.concat(F.lit("weather."), F.col("station_id")).alias("name"), "hour", F.col("mean_temperature").alias("value")
    )
    long = hourly_city_series(spark, data_dir).unionByName(temps)
    s = materialise(ser.standardised(long, "name", "hour", "value"))
    pairs = unordered_pairs(s, "name")
    approx = score_pairs(pairs, s, baseline="sum", method="approx", radius=radius)
    approx = approx.select("left", "right", F.col("score").alias("approx_score")).checkpoint()
    candidates = approx.filter(F.col("approx_score") > F.lit(threshold - margin)).select("left", "right")
    exact = score_pairs(candidates, s, baseline="sum").select("left", "right", F.col("score").alias("exact_score"))
    return approx.join(exact, on=["left", "right"], how="left")


# --- Equivalent SQL (DuckDB) ---

_HOURLY_POINTS = f"""
taxi AS ({HOURLY_PROFILE_SQL}),
bike AS ({HOURLY_DURATION_VOLUME_SQL}),
collisions AS ({HOURLY_CASUALTIES_SQL}),
requests AS ({HOURLY_STATUS_SQL}),
raw_points AS (
    {" UNION ALL ".join(f"SELECT '{d}.{m}' AS name, hour AS o, CAST({m} AS DOUBLE) AS v FROM {d}" for d, ms in HOURLY_DATASETS for m in ms)}
),
points AS (SELECT * FROM raw_points WHERE v IS NOT NULL AND isfinite(v))"""


def _hourly_pairs_sql(condition: str, extra: str = "") -> str:
    return f"""WITH RECURSIVE {_HOURLY_POINTS},
{standardised_sql("points")},
pairs AS (
    SELECT a.name || '~' || b.name AS k, a.name AS "left", b.name AS "right", a.n AS n_left, b.n AS n_right,
           CASE WHEN a.n <= b.n THEN a.z ELSE b.z END AS x, CASE WHEN a.n <= b.n THEN b.z ELSE a.z END AS y {extra}
    FROM series a JOIN series b ON {condition}
),
{warping_sql("pairs", keyed=True)},
scored AS (SELECT p.*, w.distance, {score_sql("sum")} AS score FROM pairs p LEFT JOIN warped w USING (k))"""


MEASURE_MATRIX_SQL = _hourly_pairs_sql("a.name LIKE 'taxi.%' AND b.name LIKE 'bike.%'") + """
SELECT substr("left", 6) AS left_measure, substr("right", 6) AS right_measure, CAST(n_left AS INTEGER) AS n_left,
       CAST(n_right AS INTEGER) AS n_right, distance, score
FROM scored"""

ALL_SERIES_SCREENING_SQL = _hourly_pairs_sql("a.name < b.name") + """
SELECT "left", "right", CAST(n_left AS INTEGER) AS n_left, CAST(n_right AS INTEGER) AS n_right, distance, score
FROM scored"""

SCREEN_DATASETS_SQL = _hourly_pairs_sql(
    "a.name < b.name AND split_part(a.name, '.', 1) <> split_part(b.name, '.', 1)"
) + f"""
SELECT split_part("left", '.', 1) AS left_dataset, split_part("right", '.', 1) AS right_dataset,
       CAST(count(score) AS INTEGER) AS pairs_scored, max(score) AS max_score,
       coalesce(bool_or(score > {SIMILAR_ABOVE}), false) AS similar
FROM scored GROUP BY 1, 2"""
