"""Which 311 complaint categories have the most similar daily volume?

The daily count series of each keyword category is standardised on its own
mean and population deviation, packed in day order, and compared with every
other category under dynamic time warping.  Days are not aligned across
series: the warping absorbs shifts and the series may differ in length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.operators import series as ser
from warpscore.operators.similarity import score_catalogue, score_sql, standardised_sql, warping_sql, zero_distance
from warpscore.plans.requests import DAILY_CATEGORY_COUNTS_SQL, daily_category_counts


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised daily series per category, named by the category."""
    counts = daily_category_counts(spark, data_dir).withColumnRenamed("category", "name")
    return ser.standardised(counts, "name", "day", "requests")


def series_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily counts with their z-score within the category."""
    counts = daily_category_counts(spark, data_dir)
    return ser.zscore(counts, "category", "requests").select("category", "day", "requests", "z")


def series_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's days and counts as two arrays in day order."""
    counts = daily_category_counts(spark, data_dir)
    return ser.pack(counts, "category", "day", "requests", order_out="days").select("category", "n", "days", "values")


def dtw_zero_baseline(spark: SparkSession, data_dir: str, length: int | None = None) -> DataFrame:
    """Distance from each standardised category series to a flat zero series.

    ``length`` is the zero series' length (at least each series' own); by
    default each series is compared with as many zeros as it has points.
    """
    s = category_series(spark, data_dir)
    target = F.col("n") if length is None else F.greatest(F.lit(int(length)), F.col("n"))
    zero = zero_distance(F.col("sum_abs"), F.col("min_abs"), F.col("n"), target)
    return s.select(F.col("name").alias("category"), F.col("n"), F.when(F.col("z").isNotNull(), zero).alias("zero_distance"))


def _category_scores(spark: SparkSession, data_dir: str, baseline: str = "max", method: str = "exact", radius: int = 1) -> DataFrame:
    counts = daily_category_counts(spark, data_dir)
    return score_catalogue(counts, "category", "day", "requests", baseline=baseline, method=method, radius=radius)


def dtw_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact warping distance for every unordered pair of categories."""
    return _category_scores(spark, data_dir).select("left", "right", "n_left", "n_right", "distance")


def dtw_distance_approx(spark: SparkSession, data_dir: str, radius: int = 1) -> DataFrame:
    """Approximate (multi-resolution) warping distance for the same pairs."""
    scores = _category_scores(spark, data_dir, method="approx", radius=radius)
    return scores.select("left", "right", "n_left", "n_right", "distance")


def dtw_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity in [0, 1] per category pair, zero baselines of the longer length."""
    return _category_scores(spark, data_dir, baseline="max")


def dtw_score_sum_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening variant: zero baselines of length n + m."""
    return _category_scores(spark, data_dir, baseline="sum")


def nearest_by_score(scores: DataFrame, left: str = "left", right: str = "right", name: str = "category") -> DataFrame:
    """For each name, the partner with the highest score (ties to the smaller name)."""
    both = scores.select(F.col(left).alias(name), F.col(right).alias("nearest"), "score").unionByName(
        scores.select(F.col(right).alias(name), F.col(left).alias("nearest"), "score")
    ).filter(F.col("score").isNotNull())
    best = both.groupBy(name).agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("nearest"))).alias("b"))
    return best.select(name, F.col("b.nearest").alias("nearest"), (-F.col("b.neg")).alias("score"))


def category_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the other category whose daily volume moves most alike."""
    return nearest_by_score(dtw_score(spark, data_dir))


# --- Equivalent SQL (DuckDB) ---

SERIES_ZSCORE_SQL = f"""
WITH counts AS ({DAILY_CATEGORY_COUNTS_SQL}),
stats AS (SELECT category, avg(requests) AS m, stddev_pop(requests) AS sd FROM counts GROUP BY category)
SELECT c.category, c.day, c.requests, CASE WHEN s.sd > 0 THEN (c.requests - s.m) / s.sd END AS z
FROM counts c JOIN stats s USING (category)
"""

SERIES_PACK_SQL = f"""
WITH counts AS ({DAILY_CATEGORY_COUNTS_SQL})
SELECT category, CAST(count(*) AS INTEGER) AS n, list(day ORDER BY day) AS days,
       list(CAST(requests AS DOUBLE) ORDER BY day) AS "values"
FROM counts GROUP BY category
"""

ZERO_BASELINE_SQL = f"""
WITH z AS ({SERIES_ZSCORE_SQL})
SELECT category, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN count(z) = count(*) THEN sum(abs(z)) END AS zero_distance
FROM z GROUP BY category
"""

_CATEGORY_SCORED_CTE = f"""
counts AS ({DAILY_CATEGORY_COUNTS_SQL}),
points AS (SELECT category AS name, day AS o, CAST(requests AS DOUBLE) AS v FROM counts),
{standardised_sql("points")},
pairs AS (
    SELECT a.name || '|' || b.name AS k, a.name AS "left", b.name AS "right",
           a.n AS n_left, b.n AS n_right, a.z AS x, b.z AS y
    FROM series a JOIN series b ON a.name < b.name
),
{warping_sql("pairs")},
scored AS (SELECT p.*, w.distance FROM pairs p LEFT JOIN warped w USING (k))"""

DISTANCE_SQL = f"""WITH RECURSIVE {_CATEGORY_SCORED_CTE}
SELECT "left", "right", CAST(n_left AS INTEGER) AS n_left, CAST(n_right AS INTEGER) AS n_right, distance FROM scored"""

SCORE_SQL = f"""WITH RECURSIVE {_CATEGORY_SCORED_CTE}
SELECT "left", "right", CAST(n_left AS INTEGER) AS n_left, CAST(n_right AS INTEGER) AS n_right, distance,
       {score_sql("max")} AS score
FROM scored"""

SCORE_SUM_BASELINE_SQL = f"""WITH RECURSIVE {_CATEGORY_SCORED_CTE}
SELECT "left", "right", CAST(n_left AS INTEGER) AS n_left, CAST(n_right AS INTEGER) AS n_right, distance,
       {score_sql("sum")} AS score
FROM scored"""

NEAREST_NEIGHBOUR_SQL = f"""WITH RECURSIVE {_CATEGORY_SCORED_CTE},
scores AS (SELECT "left", "right", {score_sql("max")} AS score FROM scored),
both_ways AS (
    SELECT "left" AS category, "right" AS nearest, score FROM scores WHERE score IS NOT NULL
    UNION ALL
    SELECT "right", "left", score FROM scores WHERE score IS NOT NULL
)
SELECT category, arg_min(nearest, (-score, nearest)) AS nearest, max(score) AS score
FROM both_ways GROUP BY category"""
