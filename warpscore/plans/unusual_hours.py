"""Hours in which a city measure departs from its own recent weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.plans.city_catalogue import CITY_HOURLY_SERIES_SQL, city_hourly_series

#: Values equal to this many decimals are the same.
DECIMALS = 9


def against_recent_days(
    values: DataFrame, keys: Sequence[str], days: int = 28, least: int = 7, limit: float = 3.0, hour: str = "hour", value: str = "value"
) -> DataFrame:
    """Judge each value by the same key's values at the same hour of the ``days`` days before.

    Rows with fewer than ``least`` such values are left out.  A task holds one
    key's values at one hour of the day, so series of any length are split.
    """
    day = F.datediff(F.col(hour).cast("date"), F.lit("1970-01-01").cast("date"))
    rounded = F.round(value, DECIMALS)
    recent = Window.partitionBy(*keys, F.hour(hour)).orderBy(day).rangeBetween(-days, -1)
    known = values.where(F.col(value).isNotNull() & ~F.isnan(value))
    found = known.withColumns(
        {
            "baseline_hours": F.count(value).over(recent).cast("int"),
            "baseline_mean": F.avg(value).over(recent),
            "_spread": F.stddev_pop(value).over(recent),
            "_low": F.min(rounded).over(recent),
            "_high": F.max(rounded).over(recent),
        }
    ).where(F.col("baseline_hours") >= least)
    z = F.when(F.col("_low") < F.col("_high"), F.try_divide(F.col(value) - F.col("baseline_mean"), "_spread"))
    judged = found.withColumn("z", z)
    unusual = F.when(F.col("z").isNotNull(), F.round(F.abs("z"), DECIMALS) > limit).otherwise(rounded != F.col("_low"))
    return judged.withColumn("unusual", unusual).select(*keys, hour, value, "baseline_hours", "baseline_mean", "z", "unusual")


def city_unusual_hours(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Every hourly city value with at least a week of baseline, and whether it is unusual."""
    return against_recent_days(city_hourly_series(spark, data_dir), ["dataset", "measure"], days)


# --- Equivalent SQL (DuckDB) ---

UNUSUAL_HOURS_SQL = f"""
WITH series AS ({CITY_HOURLY_SERIES_SQL}),
judged AS (
    SELECT a.dataset, a.measure, a.hour, a.value, count(*) AS baseline_hours, avg(b.value) AS mean, stddev_pop(b.value) AS spread,
           min(round(b.value, 9)) AS low, max(round(b.value, 9)) AS high
    FROM series a JOIN series b ON a.dataset = b.dataset AND a.measure = b.measure AND hour(a.hour) = hour(b.hour)
         AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 28 DAY
    GROUP BY ALL HAVING count(*) >= 7
),
scored AS (SELECT *, CASE WHEN low < high THEN (value - mean) / spread END AS z FROM judged)
SELECT dataset, measure, hour, value, CAST(baseline_hours AS INTEGER) AS baseline_hours, mean AS baseline_mean, z,
       CASE WHEN z IS NULL THEN round(value, 9) <> low ELSE round(abs(z), 9) > 3 END AS unusual
FROM scored
"""
