"""Weather observations: hourly, daily and monthly means, null profile, unit scaling.

Observations carry no nulls: a missing reading is written as a sentinel,
999.9 for most measures and 999.0 for wind speed.  Each measure skips its
own sentinel, so a row can hold a valid temperature and a missing snow depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.parse import COMPACT_DATE, COMPACT_DATE_HOUR, parse_wallclock
from warpscore.functions.rounding import exact_mean, exact_mean_sql as _exact
from warpscore.operators import series as ser
from warpscore.operators.profile import null_profile
from warpscore.operators.profile import null_report_lines
from warpscore.sources.sinks import append_report_lines, write_headerless_csv
from warpscore.sources.tables import read_table

# Missing-reading sentinel per measure.
SENTINELS = {
    "temperature": 999.9,
    "wind_speed": 999.0,
    "precipitation": 999.9,
    "snow_depth": 999.9,
}


def valid(measure: str) -> Column:
    """The reading, or null when it is the measure's sentinel."""
    value = F.col(measure)
    return F.when(value != F.lit(SENTINELS[measure]), value)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def obs_day() -> Column:
    return parse_wallclock("obs_date", [COMPACT_DATE]).cast("date")


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid temperatures ``t`` with a readable ``hour``, by station; repeated readings stay."""
    obs = observations(spark, data_dir).select("station_id", "obs_date", "obs_time", "temperature")
    hour = parse_wallclock(F.concat(F.col("obs_date"), F.substring("obs_time", 1, 2)), [COMPACT_DATE_HOUR])
    typed = obs.select("station_id", hour.alias("hour"), valid("temperature").alias("t"))
    return typed.filter(F.col("hour").isNotNull() & F.col("t").isNotNull())


def weather_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of valid temperatures per station and hour, and their number."""
    readings = hourly_readings(spark, data_dir)
    return readings.groupBy("station_id", "hour").agg(F.avg("t").alias("mean_temperature"), F.count(F.lit(1)).alias("readings"))


def weather_daily_mean_temperature(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Daily mean of valid temperatures per station, exact and rounded to two places.

    ``start`` and ``end`` bound an inclusive day range (ISO dates).
    """
    obs = observations(spark, data_dir).select("station_id", "obs_date", "temperature")
    # A valid yyyyMMdd text sorts like its date, so the range also prunes the scan.
    if start is not None:
        obs = obs.filter(F.col("obs_date") >= F.lit(start.replace("-", "")))
    if end is not None:
        obs = obs.filter(F.col("obs_date") <= F.lit(end.replace("-", "")))
    typed = obs.select("station_id", obs_day().alias("day"), valid("temperature").alias("t"))
    typed = typed.filter(F.col("day").isNotNull() & F.col("t").isNotNull())
    if start is not None:
        typed = typed.filter(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        typed = typed.filter(F.col("day") <= F.lit(end).cast("date"))
    return typed.groupBy("station_id", "day").agg(exact_mean("t", 2).alias("mean_temperature"))


def weather_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly exact means (two places) of four measures per station, each skipping its sentinel."""
    obs = observations(spark, data_dir)
    day = obs_day()
    typed = obs.select(
        "station_id", F.year(day).alias("year"), F.month(day).alias("month"),
        *[valid(m).alias(m) for m in SENTINELS],
    ).filter(F.col("year").isNotNull())
    return typed.groupBy("station_id", "year", "month").agg(
        *[exact_mean(m, 2).alias(f"mean_{m}") for m in ("temperature", "wind_speed", "precipitation", "snow_depth")]
    )


def weather_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts for every weather column; sentinels count as present."""
    return null_profile(observations(spark, data_dir))


def daily_station_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded daily mean of valid temperatures per station."""
    obs = observations(spark, data_dir).select("station_id", "obs_date", "temperature")
    typed = obs.select("station_id", obs_day().alias("day"), valid("temperature").alias("t")).filter(
        F.col("day").isNotNull() & F.col("t").isNotNull()
    )
    return typed.groupBy("station_id", "day").agg(F.avg("t").alias("mean_temperature"))


def publish_daily_temperature(
    spark: SparkSession, data_dir: str, out_dir: str, start: str | None = None, end: str | None = None
) -> None:
    """Profile the observations' nulls first, then write the daily series as headerless CSV."""
    append_report_lines(null_report_lines(weather_null_profile(spark, data_dir)), f"{out_dir}/null_report")
    daily = weather_daily_mean_temperature(spark, data_dir, start, end)
    write_headerless_csv(daily, f"{out_dir}/daily_temperature", ["station_id", "day"])


def series_scale_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily mean temperature scaled to unit range (two-branch rule)."""
    daily = daily_station_temperature(spark, data_dir)
    return ser.scale_unit(daily, "station_id", "mean_temperature").select("station_id", "day", "mean_temperature", "scaled")


def daily_city_means(spark: SparkSession, data_dir: str, measures=tuple(SENTINELS)) -> DataFrame:
    """Per day, the unrounded mean over all stations of each measure's valid readings."""
    obs = observations(spark, data_dir)
    typed = obs.select(obs_day().alias("day"), *[valid(m).alias(m) for m in measures]).filter(F.col("day").isNotNull())
    return typed.groupBy("day").agg(*[F.avg(m).alias(m) for m in measures])


# --- Equivalent SQL (DuckDB) ---

_DAY = r"CASE WHEN regexp_full_match(obs_date, '\d{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END"

HOURLY_TEMPERATURE_SQL = r"""
WITH typed AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date || substr(obs_time, 1, 2), '\d{10}')
                THEN try_strptime(obs_date || substr(obs_time, 1, 2), '%Y%m%d%H') END AS hour,
           CASE WHEN temperature <> 999.9 THEN temperature END AS t
    FROM weather_obs
)
SELECT station_id, hour, avg(t) AS mean_temperature, count(*) AS readings
FROM typed WHERE hour IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""

DAILY_MEAN_TEMPERATURE_SQL = f"""
WITH typed AS (SELECT station_id, {_DAY} AS day, CASE WHEN temperature <> 999.9 THEN temperature END AS t FROM weather_obs)
SELECT station_id, day, {_exact('t')} AS mean_temperature
FROM typed WHERE day IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_MEANS_SQL = f"""
WITH typed AS (
    SELECT station_id, {_DAY} AS day,
           CASE WHEN temperature <> 999.9 THEN temperature END AS t,
           CASE WHEN wind_speed <> 999.0 THEN wind_speed END AS w,
           CASE WHEN precipitation <> 999.9 THEN precipitation END AS p,
           CASE WHEN snow_depth <> 999.9 THEN snow_depth END AS s
    FROM weather_obs
)
SELECT station_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       {_exact('t')} AS mean_temperature, {_exact('w')} AS mean_wind_speed,
       {_exact('p')} AS mean_precipitation, {_exact('s')} AS mean_snow_depth
FROM typed WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""

SCALE_UNIT_SQL = f"""
WITH daily AS (
    SELECT station_id, day, avg(t) AS mean_temperature FROM (
        SELECT station_id, {_DAY} AS day, CASE WHEN temperature <> 999.9 THEN temperature END AS t FROM weather_obs
    ) WHERE day IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
),
bounds AS (SELECT station_id, min(mean_temperature) AS lo, max(mean_temperature) AS hi FROM daily GROUP BY 1)
SELECT d.station_id, d.day, d.mean_temperature,
       CASE WHEN b.lo < 0 THEN CASE WHEN b.hi - b.lo <> 0 THEN (d.mean_temperature - b.lo) / (b.hi - b.lo) END
            ELSE CASE WHEN b.hi <> 0 THEN d.mean_temperature / b.hi END END AS scaled
FROM daily d JOIN bounds b USING (station_id)
"""

WEATHER_COLUMNS = (
    "station_id", "obs_date", "obs_time", "wind_speed", "visibility", "temperature", "precipitation",
    "snow_depth", "snow_water", "snow_accum",
)
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS column_position, '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"count({c}) AS non_null_count FROM weather_obs"
    for i, c in enumerate(WEATHER_COLUMNS)
)

DAILY_CITY_MEANS_SQL = f"""
WITH typed AS (
    SELECT {_DAY} AS day,
           CASE WHEN temperature <> 999.9 THEN temperature END AS t,
           CASE WHEN wind_speed <> 999.0 THEN wind_speed END AS w,
           CASE WHEN precipitation <> 999.9 THEN precipitation END AS p,
           CASE WHEN snow_depth <> 999.9 THEN snow_depth END AS s
    FROM weather_obs
)
SELECT day, avg(t) AS temperature, avg(w) AS wind_speed, avg(p) AS precipitation, avg(s) AS snow_depth
FROM typed WHERE day IS NOT NULL GROUP BY day
"""
