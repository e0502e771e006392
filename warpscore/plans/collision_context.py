"""What went on around each collision: the weather before it, and the shared bikes on the road."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.parse import COMPACT_MINUTE, parse_wallclock
from warpscore.operators.timeline import covered_days, latest_before, totals_at
from warpscore.plans.bike import _PARSED_CTE, bike_trips_ingest
from warpscore.plans.collisions import crashed_at
from warpscore.plans.weather import observations, valid
from warpscore.sources.tables import read_table

MEASURES = ("temperature", "precipitation", "wind_speed")
#: Longer trips than this many seconds last beyond any collision on record.
_FOREVER = 1e11


def _timed_collisions(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    """Each collision with a readable time once; copies are identical."""
    table = read_table(spark, data_dir, "collisions").select("collision_id", crashed_at().alias("crash_at"), *columns)
    return table.where(F.col("crash_at").isNotNull()).dropDuplicates(["collision_id"])


def collisions_weather_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collision with the latest valid reading of each weather measure before it, and the reading's age in minutes.

    A reading is the mean over all stations that reported in that minute.
    """
    minute = parse_wallclock(F.concat("obs_date", "obs_time"), [COMPACT_MINUTE])
    readings = observations(spark, data_dir).select(minute.alias("crash_at"), *[valid(m).alias(m) for m in MEASURES])
    means = readings.groupBy("crash_at").agg(*[F.avg(m).alias(m) for m in MEASURES])
    collisions = _timed_collisions(spark, data_dir)
    found = collisions.join(latest_before(collisions, means, MEASURES, "crash_at"), "crash_at")
    age = lambda m: F.expr(f"timestampdiff(MINUTE, {m}_at, crash_at)").alias(f"{m}_age")
    return found.select("collision_id", "crash_at", *[c for m in MEASURES for c in (F.col(m), age(m))])


def collisions_bikes_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collision with the bike trips under way at its moment, and how many different bikes made them.

    Trips open at their start and close after their duration.  Bikes are
    counted over the time that all trips of a bike cover together, since one
    bike may have overlapping trips.
    """
    hurt = (F.col("cyclists_injured") + F.col("cyclists_killed")).cast("int").alias("cyclists_hurt")
    collisions = _timed_collisions(spark, data_dir, hurt)
    first, last = collisions.agg(F.min("crash_at"), F.max("crash_at") + F.expr("interval 1 second")).first()
    moved = bike_trips_ingest(spark, data_dir).select("bike_id", "start_at", F.least("duration_s", F.lit(_FOREVER)).alias("duration_s"))
    end = F.timestamp_add("MICROSECOND", F.round(F.col("duration_s") * 1_000_000).cast("long"), F.col("start_at"))
    bound = lambda column, value, pick: pick(column, F.lit(value).cast("timestamp_ntz")) if value else column
    # Time without collisions needs no account.
    trips = moved.select("bike_id", bound(F.col("start_at"), first, F.greatest).alias("start"), bound(end, last, F.least).alias("end")).where("start < end")
    ridden = covered_days(trips.where("bike_id is not null"), "start", "end", ["bike_id"])

    def changes(spans: DataFrame, trips: int, bikes: int) -> DataFrame:
        turns = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
        return spans.select(turns.alias("t")).select(F.col("t.at").alias("crash_at"), (F.col("t.by") * trips).alias("trips"), (F.col("t.by") * bikes).alias("bikes"))

    open_then = totals_at(collisions, changes(trips, 1, 0).unionByName(changes(ridden, 0, 1)), ["trips", "bikes"], "crash_at")
    return collisions.join(open_then, "crash_at").select("collision_id", "crash_at", "cyclists_hurt", "trips", "bikes")


# --- Equivalent SQL (DuckDB) ---

_CRASHES = r"""
crashes AS (
    SELECT * FROM (
        SELECT DISTINCT ON (collision_id) collision_id, cyclists_injured + cyclists_killed AS cyclists_hurt,
               CASE WHEN regexp_full_match(crash_date || ' ' || crash_time, '\d{2}/\d{2}/\d{4} \d{1,2}:\d{2}')
                    THEN try_strptime(crash_date || ' ' || crash_time, '%m/%d/%Y %H:%M') END AS crash_at
        FROM collisions
    ) WHERE crash_at IS NOT NULL
)"""


def _latest_sql(measure: str, sentinel: float) -> str:
    return f"""
{measure}s AS (SELECT read_at, avg({measure}) AS value FROM readings WHERE read_at IS NOT NULL AND {measure} <> {sentinel} GROUP BY read_at),
{measure}_then AS (
    SELECT collision_id, value AS {measure}, date_diff('minute', read_at, crash_at) AS {measure}_age
    FROM crashes ASOF LEFT JOIN {measure}s ON crash_at >= read_at
)"""


WEATHER_BEFORE_SQL = rf"""
WITH {_CRASHES},
readings AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date || obs_time, '\d{{12}}') THEN try_strptime(obs_date || obs_time, '%Y%m%d%H%M') END AS read_at
    FROM weather_obs
),
{_latest_sql("temperature", 999.9)}, {_latest_sql("precipitation", 999.9)}, {_latest_sql("wind_speed", 999.0)}
SELECT collision_id, crash_at, temperature, temperature_age, precipitation, precipitation_age, wind_speed, wind_speed_age
FROM crashes JOIN temperature_then USING (collision_id) JOIN precipitation_then USING (collision_id) JOIN wind_speed_then USING (collision_id)
"""

BIKES_UNDER_WAY_SQL = rf"""
WITH {_CRASHES}, {_PARSED_CTE},
trips AS (
    SELECT DISTINCT ON (file_name, line_no) start_at, start_at + to_microseconds(CAST(round(least(duration_s, 1e11) * 1000000) AS BIGINT)) AS end_at,
           CASE WHEN regexp_full_match(f[12], '[+-]?\d+') THEN TRY_CAST(f[12] AS BIGINT) END AS bike_id
    FROM typed WHERE start_at IS NOT NULL AND duration_s IS NOT NULL
)
SELECT collision_id, crash_at, CAST(any_value(cyclists_hurt) AS INTEGER) AS cyclists_hurt, count(start_at) AS trips, count(DISTINCT bike_id) AS bikes
FROM crashes LEFT JOIN trips ON start_at <= crash_at AND crash_at < end_at
GROUP BY collision_id, crash_at
"""
