"""Collisions: people injured and killed per hour, from text date and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.buckets import hour_bucket
from warpscore.functions.parse import US_DATE_SHORT_TIME, parse_wallclock
from warpscore.sources.tables import read_table

# The overall count and the per-group counts are all added, as published.
INJURED = ("persons_injured", "pedestrians_injured", "cyclists_injured", "motorists_injured")
KILLED = ("persons_killed", "pedestrians_killed", "cyclists_killed", "motorists_killed")


def crashed_at() -> Column:
    """The crash time, null if its date or time is missing or unreadable."""
    stamp = parse_wallclock(F.concat_ws(" ", "crash_date", "crash_time"), [US_DATE_SHORT_TIME])
    return F.when(F.col("crash_date").isNotNull() & F.col("crash_time").isNotNull(), stamp)


def typed_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per collision id with its crash hour (null if unreadable), injured and killed.

    A null in any of the eight counts makes ``injured`` or ``killed`` null,
    which rejects the row.  Copies share the id and are identical, so they
    are removed after projecting to these few columns.
    """
    df = read_table(spark, data_dir, "collisions").select("collision_id", "crash_date", "crash_time", *INJURED, *KILLED)
    injured = sum((F.col(c).cast("bigint") for c in INJURED[1:]), F.col(INJURED[0]).cast("bigint"))
    killed = sum((F.col(c).cast("bigint") for c in KILLED[1:]), F.col(KILLED[0]).cast("bigint"))
    typed = df.select("collision_id", hour_bucket(crashed_at()).alias("hour"), injured.alias("injured"), killed.alias("killed"))
    return typed.dropDuplicates(["collision_id"])


def _accepted():
    return F.col("hour").isNotNull() & F.col("injured").isNotNull() & F.col("killed").isNotNull()


def collisions_hourly_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured, killed and collisions per crash hour, over accepted rows."""
    typed = typed_collisions(spark, data_dir).filter(_accepted())
    return typed.groupBy("hour").agg(
        F.sum("injured").alias("injured"), F.sum("killed").alias("killed"), F.count(F.lit(1)).alias("collisions")
    )


def collisions_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of collisions rejected for an unreadable time or a missing count."""
    typed = typed_collisions(spark, data_dir)
    return typed.agg(F.count_if(~_accepted()).alias("rejected"), F.count(F.lit(1)).alias("collisions"))


# --- Equivalent SQL (DuckDB) ---

HOURLY_CASUALTIES_SQL = r"""
WITH once AS (SELECT DISTINCT ON (collision_id) * FROM collisions),
typed AS (
    SELECT CASE WHEN regexp_full_match(crash_date || ' ' || crash_time, '\d{2}/\d{2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(crash_date || ' ' || crash_time, '%m/%d/%Y %H:%M') END AS ts,
           persons_injured + pedestrians_injured + cyclists_injured + motorists_injured AS injured,
           persons_killed + pedestrians_killed + cyclists_killed + motorists_killed AS killed
    FROM once
)
SELECT date_trunc('hour', ts) AS hour, CAST(sum(injured) AS BIGINT) AS injured,
       CAST(sum(killed) AS BIGINT) AS killed, count(*) AS collisions
FROM typed WHERE ts IS NOT NULL AND injured IS NOT NULL AND killed IS NOT NULL
GROUP BY 1
"""

REJECTS_SQL = r"""
WITH once AS (SELECT DISTINCT ON (collision_id) * FROM collisions),
typed AS (
    SELECT CASE WHEN regexp_full_match(crash_date || ' ' || crash_time, '\d{2}/\d{2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(crash_date || ' ' || crash_time, '%m/%d/%Y %H:%M') END AS ts,
           persons_injured + pedestrians_injured + cyclists_injured + motorists_injured AS injured,
           persons_killed + pedestrians_killed + cyclists_killed + motorists_killed AS killed
    FROM once
)
SELECT count(*) FILTER (WHERE ts IS NULL OR injured IS NULL OR killed IS NULL) AS rejected, count(*) AS collisions
FROM typed
"""
