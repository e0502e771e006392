"""How complaints of each offence follow the weather: by season, by day, and by temperature band.

Counts and weather means are series of their own, ordered by month or day;
periods without complaints or valid readings are absent, not zero.  Scores
use the warping similarity with zero baselines of the longer length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.rounding import exact_mean, exact_mean_sql
from warpscore.operators.series import standardised
from warpscore.operators.similarity import materialise, score_pairs, score_sql, standardised_sql, warping_sql
from warpscore.plans.crime import VALID_COMPLAINTS_SQL, valid_complaints
from warpscore.plans.weather import SENTINELS, obs_day, observations, valid

# Offences by police code; the total counts every complaint.
OFFENSES = {"total": None, "murder": 101, "burglary": 107, "vehicle_theft": 110, "assault": 344, "traffic": 348}
MEASURES = tuple(SENTINELS)
YEARS = (2011, 2012, 2013, 2014, 2015, 2016, 2017)
# Bands in degrees Fahrenheit.
BANDS = ("freezing", "cold", "mild", "hot")


def _offense_counts() -> list[Column]:
    return [F.count_if(F.lit(True) if code is None else F.col("ky_cd") == code).alias(name) for name, code in OFFENSES.items()]


def _combinations(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """One row for each choice of one value per column; the lists are short and fixed."""
    rows = spark.range(1).select()
    for name, values in columns.items():
        rows = rows.select("*", F.explode(F.array(*map(F.lit, values))).alias(name))
    return rows


def _scored(spark: SparkSession, data_dir: str, within: Column, group: Column, step: Column, groups: Sequence) -> DataFrame:
    """Every offence against every measure in each of ``groups``; ``group`` and ``step`` are taken from ``day``."""
    crime = valid_complaints(spark, data_dir, within, ("day", "ky_cd"))
    crime = crime.groupBy(group.alias("group"), step.alias("step")).agg(*_offense_counts())
    crime = crime.unpivot(["group", "step"], list(OFFENSES), "kind", "value").filter("value > 0")
    weather = observations(spark, data_dir).select(obs_day().alias("day"), *[valid(m).alias(m) for m in MEASURES]).filter(within)
    # Exact sums: equal readings give equal means whatever order they are added in.
    means = [F.try_divide(F.sum(F.col(m).cast("decimal(24,6)")).cast("double"), F.count(m)).alias(m) for m in MEASURES]
    weather = weather.groupBy(group.alias("group"), step.alias("step")).agg(*means)
    weather = weather.unpivot(["group", "step"], list(MEASURES), "kind", "value")
    name = lambda kind: F.concat_ws("|", F.col("group").cast("string"), kind)
    long = crime.withColumn("value", F.col("value").cast("double")).unionByName(weather).withColumn("name", name("kind"))
    series = materialise(standardised(long, "name", "step", "value"))
    pairs = _combinations(spark, group=groups, offense=list(OFFENSES), measure=MEASURES)
    return score_pairs(pairs.withColumns({"left": name("offense"), "right": name("measure")}), series, baseline="max")


def offense_weather_monthly_similarity(spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS) -> DataFrame:
    """For each year, monthly complaints of each offence against monthly weather: which crimes follow the seasons."""
    scored = _scored(spark, data_dir, F.year("day").isin(list(years)), F.year("day"), F.month("day"), years)
    return scored.select(F.col("group").alias("year"), "offense", "measure", "n_left", "n_right", "distance", "score")


def offense_weather_daily_similarity(
    spark: SparkSession, data_dir: str, first: str = "2011-01-01", last: str = "2017-12-31"
) -> DataFrame:
    """Daily complaints of each offence against daily weather, over all days from ``first`` to ``last`` as one series."""
    within = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    scored = _scored(spark, data_dir, within, F.lit("all"), F.col("day"), ["all"])
    return scored.select("offense", "measure", "n_left", "n_right", "distance", "score")


def crime_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per day of each offence on freezing, cold, mild and hot days.

    Compared are the days with a temperature between the first and the last
    day with a complaint; a day without complaints of an offence counts as zero.
    """
    crime = valid_complaints(spark, data_dir, columns=("day", "ky_cd")).groupBy("day").agg(*_offense_counts())
    obs = observations(spark, data_dir).select(obs_day().alias("day"), valid("temperature").alias("t"))
    daily = obs.filter("day is not null and t is not null").groupBy("day").agg(exact_mean("t", 2).alias("t"))
    covered = F.col("day").between(crime.select(F.min("day")).scalar(), crime.select(F.max("day")).scalar())
    t = F.col("t")
    band = F.when(t < 32, BANDS[0]).when(t < 41, BANDS[1]).when(t <= 89.6, BANDS[2]).otherwise(BANDS[3])
    by_band = daily.filter(covered).join(crime, on="day", how="left").groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("days"), *[F.coalesce(F.sum(o), F.lit(0)).alias(o) for o in OFFENSES]
    )
    counts = by_band.unpivot(["band", "days"], list(OFFENSES), "offense", "complaints")
    every = _combinations(spark, offense=list(OFFENSES), band=BANDS).join(counts, on=["offense", "band"], how="left")
    filled = every.fillna(0, ["days", "complaints"])
    return filled.withColumn("mean_complaints", F.try_divide(F.col("complaints").cast("double"), F.col("days")))


# --- Equivalent SQL (DuckDB) ---

_OFFENSES = "offenses(offense, code) AS (VALUES " + ", ".join(f"('{o}', {c or 'NULL'})" for o, c in OFFENSES.items()) + ")"
_READINGS = r"""obs AS (
    SELECT * FROM (SELECT *, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day FROM weather_obs
                   WHERE regexp_full_match(obs_date, '\d{8}')) WHERE day IS NOT NULL
),
readings AS (""" + " UNION ALL ".join(
    f"SELECT day, '{m}' AS measure, {m} AS reading FROM obs WHERE {m} <> {missing}" for m, missing in SENTINELS.items()
) + ")"


def _similarity_sql(groups: str, group: str, step: str, within: str, key: str) -> str:
    return f"""WITH RECURSIVE v AS ({VALID_COMPLAINTS_SQL}),
{_OFFENSES},
{_READINGS},
points AS (
    SELECT {group} || '|' || offense AS name, {step} AS o, CAST(count(*) AS DOUBLE) AS v
    FROM v JOIN offenses ON code IS NULL OR code = ky_cd WHERE {within} GROUP BY 1, 2
    UNION ALL
    SELECT {group} || '|' || measure, {step}, sum(CAST(reading AS DECIMAL(24, 6))) / count(*) FROM readings WHERE {within} GROUP BY 1, 2
),
{standardised_sql("points")},
pairs AS (
    SELECT g || '|' || offense || '|' || measure AS k, g, offense, measure,
           coalesce(a.n, 0) AS n_left, coalesce(b.n, 0) AS n_right, a.z AS x, b.z AS y
    FROM (SELECT unnest({groups}) AS g) CROSS JOIN offenses CROSS JOIN (SELECT unnest({list(MEASURES)}) AS measure)
    LEFT JOIN series a ON a.name = g || '|' || offense LEFT JOIN series b ON b.name = g || '|' || measure
),
{warping_sql("pairs", keyed=True)},
scored AS (SELECT p.*, w.distance FROM pairs p LEFT JOIN warped w USING (k))
SELECT {key} offense, measure, CAST(n_left AS INTEGER) AS n_left, CAST(n_right AS INTEGER) AS n_right, distance, {score_sql("max")} AS score
FROM scored"""


MONTHLY_SIMILARITY_SQL = _similarity_sql(str(list(YEARS)), "year(day)", "month(day)", f"year(day) IN {YEARS}", "CAST(g AS INTEGER) AS year,")

TEMPERATURE_BAND_SQL = f"""WITH v AS ({VALID_COMPLAINTS_SQL}),
{_OFFENSES},
{_READINGS},
temperatures AS (
    SELECT day, {exact_mean_sql("reading")} AS t FROM readings WHERE measure = 'temperature' GROUP BY day
),
days AS (
    SELECT day, CASE WHEN t < 32 THEN 'freezing' WHEN t < 41 THEN 'cold' WHEN t <= 89.6 THEN 'mild' ELSE 'hot' END AS band
    FROM temperatures WHERE day BETWEEN (SELECT min(day) FROM v) AND (SELECT max(day) FROM v)
),
counts AS (
    SELECT offense, band, count(*) AS complaints FROM v JOIN days USING (day) JOIN offenses ON code IS NULL OR code = ky_cd GROUP BY 1, 2
),
sizes AS (SELECT band, count(*) AS days FROM days GROUP BY 1)
SELECT offense, band, coalesce(days, 0) AS days, coalesce(complaints, 0) AS complaints, coalesce(complaints, 0) / days AS mean_complaints
FROM offenses CROSS JOIN (SELECT unnest({list(BANDS)}) AS band) LEFT JOIN sizes USING (band) LEFT JOIN counts USING (offense, band)"""
