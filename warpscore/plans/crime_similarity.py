"""Complaints against weather, city indicators and poverty.

Each comparison standardises both series alone over the chosen period and
scores them with the warping similarity (zero baselines of the longer
length).  Periods are matched by key, never by row position: days within
a month, years within a borough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.operators import series as ser
from warpscore.operators.pairs import pairs_by_entity
from warpscore.operators.similarity import materialise, score_pairs, score_sql, standardised_sql, warping_sql
from warpscore.plans.crime import (
    BOROUGH_OFFENSES,
    BOROUGH_YEAR_COUNTS_SQL,
    DAILY_COUNT_SQL,
    VALID_COMPLAINTS_SQL,
    borough_year_crime_counts,
    crime_daily_count,
    crime_yearly_count,
)
from warpscore.plans.poverty import RATES_SQL, poverty_rates
from warpscore.plans.weather import daily_city_means, observations, obs_day
from warpscore.sources.tables import read_table

WEATHER_MEASURES = ("temperature", "snow_depth", "precipitation", "wind_speed")
RATES = ("poverty_rate", "low_education_rate")
OFFENSES = ("total",) + tuple(name for name, _ in BOROUGH_OFFENSES)
TARGET = "complaints"


def crime_vs_indicators_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly complaint totals against each yearly city indicator."""
    demo = read_table(spark, data_dir, "demographics")
    indicators = [c for c in demo.columns if c != "year"]
    years = demo.select(F.col("year").cast("int").alias("year")).distinct()
    crime = crime_yearly_count(spark, data_dir).join(years, on="year", how="inner")
    crime_long = crime.select(F.lit(TARGET).alias("name"), "year", F.col("complaints").cast("double").alias("value"))
    ind_long = demo.select(F.col("year").cast("int").alias("year"), *[F.col(c).cast("double") for c in indicators]).unpivot(
        ["year"], indicators, "name", "value"
    )
    s = materialise(ser.standardised(crime_long.unionByName(ind_long.select("name", "year", "value")), "name", "year", "value"))
    names = ind_long.select(F.lit(TARGET).alias("left"), F.col("name").alias("right")).distinct()
    scored = score_pairs(names, s, baseline="max")
    return scored.select(
        F.col("right").alias("indicator"), F.col("n_left").alias("n_crime"), F.col("n_right").alias("n_indicator"),
        "distance", "score",
    )


def _months(df: DataFrame, day: str = "day") -> DataFrame:
    return df.select(F.year(day).alias("year"), F.month(day).alias("month")).distinct()


def _month_name(kind) -> F.Column:
    return F.concat_ws("|", F.col("year").cast("string"), F.col("month").cast("string"), kind)


def crime_weather_similarity(spark: SparkSession, data_dir: str, measures=WEATHER_MEASURES) -> DataFrame:
    """Per calendar month, daily complaints against each daily city weather mean."""
    crime = crime_daily_count(spark, data_dir)
    weather = daily_city_means(spark, data_dir, measures)

    crime_long = crime.select(
        F.year("day").alias("year"), F.month("day").alias("month"), "day", F.col("complaints").cast("double").alias("value")
    ).withColumn("name", _month_name(F.lit(TARGET)))
    w_long = weather.unpivot(["day"], list(measures), "measure", "value").select(
        F.year("day").alias("year"), F.month("day").alias("month"), "day", "measure", "value"
    ).withColumn("name", _month_name(F.col("measure")))
    long = crime_long.select("name", "year", "month", "day", "value").unionByName(
        w_long.select("name", "year", "month", "day", "value")
    )
    s = materialise(ser.standardised(long, ["name", "year", "month"], "day", "value"))

    # Months with complaints (from the stored series) and with any weather row.
    obs_months = _months(observations(spark, data_dir).select(obs_day().alias("day")).filter(F.col("day").isNotNull()))
    crime_months = s.filter(F.col("name").endswith("|" + TARGET)).select("year", "month")
    months = crime_months.join(obs_months, on=["year", "month"], how="inner")
    left = months.withColumn("left", _month_name(F.lit(TARGET)))
    right = months.withColumn("measure", F.explode(F.array(*[F.lit(m) for m in measures])))
    right = right.withColumn("right", _month_name(F.col("measure")))
    pairs = pairs_by_entity(left.select("year", "month", "left"), right.select("year", "month", "measure", "right"), ["year", "month"])
    scored = score_pairs(pairs, s, baseline="max")
    return scored.select("year", "month", "measure", "n_left", "n_right", "distance", "score")


def poverty_crime_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each borough, poverty and education rates by year against complaints by offence.

    Series are named ``<borough>|<rate or offence>``; pairs are read back
    from the checkpointed series, so the counts behind them run once.  A
    borough is compared when it has series on both sides, i.e. it appears
    (with a name) in both the rates and the complaint counts.
    """
    rates = poverty_rates(spark, data_dir).filter(F.col("borough").isNotNull())
    crime = borough_year_crime_counts(spark, data_dir).filter(F.col("borough").isNotNull())
    rate_long = rates.unpivot(["borough", "year"], list(RATES), "kind", "value")
    crime_long = crime.select("borough", "year", *[F.col(o).cast("double") for o in OFFENSES]).unpivot(
        ["borough", "year"], list(OFFENSES), "kind", "value"
    )
    long = rate_long.unionByName(crime_long).withColumn("name", F.concat_ws("|", "borough", "kind"))
    s = materialise(ser.standardised(long, ["name", "borough", "kind"], "year", "value"))

    left = s.filter(F.col("kind").isin(list(RATES))).select("borough", F.col("kind").alias("rate"), F.col("name").alias("left"))
    right = s.filter(F.col("kind").isin(list(OFFENSES))).select(
        "borough", F.col("kind").alias("offense"), F.col("name").alias("right")
    )
    pairs = pairs_by_entity(left, right, ["borough"])
    scored = score_pairs(pairs, s, baseline="max")
    return scored.select("borough", "rate", "offense", "n_left", "n_right", "distance", "score")


def crime_weather_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily complaints and daily mean temperature side by side, raw and standardised."""
    crime = crime_daily_count(spark, data_dir)
    temp = daily_city_means(spark, data_dir, ("temperature",)).select("day", F.col("temperature").alias("mean_temperature"))
    zc = ser.zscore(crime.withColumn("_k", F.lit(1)), "_k", "complaints", "z_complaints").drop("_k")
    zt = ser.zscore(
        temp.filter(F.col("mean_temperature").isNotNull()).withColumn("_k", F.lit(1)), "_k", "mean_temperature", "z_temperature"
    ).drop("_k")
    return zc.join(zt, on="day", how="full").select(
        "day", "complaints", "mean_temperature", "z_complaints", "z_temperature"
    )


# --- Equivalent SQL (DuckDB) ---

_DAY_OBS = r"""
obs AS (
    SELECT CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day, temperature, snow_depth, precipitation, wind_speed
    FROM weather_obs WHERE regexp_full_match(obs_date, '\d{8}')
),
obs_days AS (SELECT * FROM obs WHERE day IS NOT NULL),
weather_daily AS (
    SELECT day,
           avg(CASE WHEN temperature <> 999.9 THEN temperature END) AS temperature,
           avg(CASE WHEN snow_depth <> 999.9 THEN snow_depth END) AS snow_depth,
           avg(CASE WHEN precipitation <> 999.9 THEN precipitation END) AS precipitation,
           avg(CASE WHEN wind_speed <> 999.0 THEN wind_speed END) AS wind_speed
    FROM obs_days GROUP BY day
)"""


def _scored_select(key_cols: str) -> str:
    return f"""SELECT {key_cols}, CAST(n_left AS INTEGER) AS n_left, CAST(n_right AS INTEGER) AS n_right, distance,
       {score_sql("max")} AS score
FROM scored"""


VS_INDICATORS_SQL = f"""WITH RECURSIVE
v AS ({VALID_COMPLAINTS_SQL}),
ind AS (UNPIVOT demographics ON COLUMNS(* EXCLUDE (year)) INTO NAME name VALUE v),
points AS (
    SELECT '{TARGET}' AS name, year(day) AS o, CAST(count(*) AS DOUBLE) AS v
    FROM v WHERE year(day) IN (SELECT year FROM demographics) GROUP BY year(day)
    UNION ALL
    SELECT name, year AS o, v FROM ind WHERE v IS NOT NULL AND isfinite(v)
),
{standardised_sql("points")},
pairs AS (
    SELECT i.name AS k, i.name AS indicator, coalesce(a.n, 0) AS n_left, coalesce(b.n, 0) AS n_right, a.z AS x, b.z AS y
    FROM (SELECT DISTINCT name FROM ind) i
    LEFT JOIN series a ON a.name = '{TARGET}'
    LEFT JOIN series b ON b.name = i.name
),
{warping_sql("pairs")},
scored AS (SELECT p.*, w.distance FROM pairs p LEFT JOIN warped w USING (k))
SELECT indicator, CAST(n_left AS INTEGER) AS n_crime, CAST(n_right AS INTEGER) AS n_indicator, distance,
       {score_sql("max")} AS score
FROM scored"""

WEATHER_SIMILARITY_SQL = f"""WITH RECURSIVE
crime AS ({DAILY_COUNT_SQL}),
{_DAY_OBS},
months AS (
    SELECT DISTINCT year(day) AS yr, month(day) AS mo FROM crime
    INTERSECT
    SELECT DISTINCT year(day), month(day) FROM obs_days
),
points AS (
    SELECT year(day) || '|' || month(day) || '|{TARGET}' AS name, day AS o, CAST(complaints AS DOUBLE) AS v FROM crime
    {"".join(f"UNION ALL SELECT year(day) || '|' || month(day) || '|{m}', day, {m} FROM weather_daily WHERE {m} IS NOT NULL " for m in WEATHER_MEASURES)}
),
{standardised_sql("points")},
kinds AS (SELECT unnest([{", ".join(f"'{m}'" for m in WEATHER_MEASURES)}]) AS measure),
pairs AS (
    SELECT mo.yr || '|' || mo.mo || '|' || k.measure AS k, mo.yr AS year, mo.mo AS month, k.measure,
           coalesce(a.n, 0) AS n_left, coalesce(b.n, 0) AS n_right, a.z AS x, b.z AS y
    FROM months mo CROSS JOIN kinds k
    LEFT JOIN series a ON a.name = mo.yr || '|' || mo.mo || '|{TARGET}'
    LEFT JOIN series b ON b.name = mo.yr || '|' || mo.mo || '|' || k.measure
),
{warping_sql("pairs")},
scored AS (SELECT p.*, w.distance FROM pairs p LEFT JOIN warped w USING (k))
{_scored_select("CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, measure")}"""

POVERTY_SIMILARITY_SQL = f"""WITH RECURSIVE
rates AS (SELECT * FROM ({RATES_SQL}) WHERE borough IS NOT NULL),
crime AS (SELECT * FROM ({BOROUGH_YEAR_COUNTS_SQL}) WHERE borough IS NOT NULL),
long AS (
    {" UNION ALL ".join(f"SELECT borough, '{r}' AS kind, year AS o, {r} AS v FROM rates WHERE {r} IS NOT NULL" for r in RATES)}
    UNION ALL
    {" UNION ALL ".join(f"SELECT borough, '{o}' AS kind, year AS o, CAST({o} AS DOUBLE) AS v FROM crime" for o in OFFENSES)}
),
points AS (SELECT borough || '|' || kind AS name, o, v FROM long),
meta AS (SELECT DISTINCT borough, kind, borough || '|' || kind AS name FROM long),
{standardised_sql("points")},
pairs AS (
    SELECT l.name || '~' || r.name AS k, l.borough, l.kind AS rate, r.kind AS offense,
           a.n AS n_left, b.n AS n_right, a.z AS x, b.z AS y
    FROM meta l JOIN meta r ON l.borough = r.borough
    JOIN series a ON a.name = l.name JOIN series b ON b.name = r.name
    WHERE l.kind IN ({", ".join(f"'{r}'" for r in RATES)}) AND r.kind IN ({", ".join(f"'{o}'" for o in OFFENSES)})
),
{warping_sql("pairs")},
scored AS (SELECT p.*, w.distance FROM pairs p LEFT JOIN warped w USING (k))
{_scored_select("borough, rate, offense")}"""

OVERLAY_SQL = f"""WITH
crime AS ({DAILY_COUNT_SQL}),
{_DAY_OBS},
temps AS (SELECT day, temperature AS mean_temperature FROM weather_daily WHERE temperature IS NOT NULL),
cz AS (
    SELECT day, complaints,
           CASE WHEN stddev_pop(complaints) OVER () > 0
                THEN (complaints - avg(complaints) OVER ()) / stddev_pop(complaints) OVER () END AS z_complaints
    FROM crime
),
tz AS (
    SELECT day, mean_temperature,
           CASE WHEN stddev_pop(mean_temperature) OVER () > 0
                THEN (mean_temperature - avg(mean_temperature) OVER ()) / stddev_pop(mean_temperature) OVER () END AS z_temperature
    FROM temps
)
SELECT day, complaints, mean_temperature, z_complaints, z_temperature FROM cz FULL OUTER JOIN tz USING (day)"""
