"""The catalogue of published hourly city series, and its screen for measures that move together.

Eleven datasets: taxi trips, bike trips, collisions, 311 status, 311 keyword
categories (city-wide and for each borough) and temperature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.functions.buckets import hour_bucket
from warpscore.functions.rounding import exact_mean_sql, mean_to_cents
from warpscore.operators.pairs import unordered_pairs
from warpscore.operators.series import standardised
from warpscore.operators.similarity import materialise, score_pairs
from warpscore.plans.bike import HOURLY_DURATION_VOLUME_SQL, TRIPS_INGEST_SQL, bike_rejected_lines, bike_trips_ingest
from warpscore.plans.collisions import HOURLY_CASUALTIES_SQL, collisions_rejects
from warpscore.plans.requests import (
    BOROUGHS, CATEGORIES, HOURLY_BOROUGH_CATEGORIES_SQL, HOURLY_CATEGORIES_SQL, HOURLY_STATUS_SQL,
    requests_hourly_borough_categories, with_request_time,
)
from warpscore.plans.screening import HOURLY_DATASETS, SIMILAR_ABOVE, hourly_tables
from warpscore.plans.taxi import HOURLY_PROFILE_SQL, SERIES_TEXT_ROUNDTRIP_SQL, clean_trips, taxi_line_rejects
from warpscore.plans.weather import hourly_readings
from warpscore.session import new_state_dir
from warpscore.sources import series_files
from warpscore.sources.tables import read_table

CITY_WIDE = "categories"
_BOROUGH_DATASETS = {b: f"{CITY_WIDE}_{b.lower().replace(' ', '_')}" for b in BOROUGHS}
#: Measures by dataset.
CATALOGUE = dict(HOURLY_DATASETS) | {d: CATEGORIES for d in (CITY_WIDE, *_BOROUGH_DATASETS.values())} | {"weather": ("temperature",)}

#: The measures that are means; all others are counts.
MEANS = ("mean_distance", "mean_fare", "mean_tip", "mean_duration", "temperature")


def _category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts by dataset and hour; one pass serves the boroughs and the whole city."""
    counts = requests_hourly_borough_categories(spark, data_dir)
    own = F.coalesce(*[F.when(F.col("borough") == b, F.lit(d)) for b, d in _BOROUGH_DATASETS.items()])
    each = counts.withColumn("dataset", F.explode(F.array_compact(F.array(F.lit(CITY_WIDE), own))))
    return each.groupBy("dataset", "hour").agg(*[F.sum(c).alias(c) for c in CATEGORIES])


def city_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published hourly series from the raw tables: ``dataset``, ``measure``, ``hour``, ``value``."""
    tables = [(table.withColumn("dataset", F.lit(name)), CATALOGUE[name]) for name, table in hourly_tables(spark, data_dir).items()]
    tables.append((_category_series(spark, data_dir), CATEGORIES))
    temperature = hourly_readings(spark, data_dir).groupBy("hour").agg(F.avg("t").alias("temperature"))
    tables.append((temperature.withColumn("dataset", F.lit("weather")), CATALOGUE["weather"]))
    out = None
    for table, measures in tables:
        values = table.select("dataset", "hour", *[F.col(m).cast("double").alias(m) for m in measures])
        long = values.unpivot(["dataset", "hour"], list(measures), "measure", "value")
        out = long if out is None else out.unionByName(long)
    return out.select("dataset", "measure", "hour", "value")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each source could not be used: ``source``, ``rejected``."""
    taxi = taxi_line_rejects(spark, data_dir).filter(~F.col("reason").isin("clean", "duplicate")).agg(F.sum("lines"))
    requests = read_table(spark, data_dir, "service_requests").select("created_date")
    weather = read_table(spark, data_dir, "weather_obs")
    counts = {
        "taxi": taxi,
        "bike": bike_rejected_lines(spark, data_dir).select(F.count(F.lit(1))),
        "collisions": collisions_rejects(spark, data_dir).select("rejected"),
        "requests": requests.select(F.count(F.lit(1)) - with_request_time(requests).select(F.count(F.lit(1))).scalar()),
        "weather": weather.select(F.count(F.lit(1)) - hourly_readings(spark, data_dir).select(F.count(F.lit(1))).scalar()),
    }
    out = None
    for name, count in counts.items():
        row = count.toDF("rejected").select(F.lit(name).alias("source"), F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))
        out = row if out is None else out.unionByName(row)
    return out


def _cents(mean: Column) -> Column:
    # A mean that rounds to zero prints without a sign.
    return F.format_string("%.2f", F.when(mean == 0, F.lit(0.0)).otherwise(mean))


def printed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as printed: ``dataset``, ``hour`` and ``numbers``, in catalogue order.

    Means are those of the numbers as recorded, rounded once to two places,
    halves away from zero; counts are whole numbers.
    """
    trips, rides, readings = clean_trips(spark, data_dir), bike_trips_ingest(spark, data_dir), hourly_readings(spark, data_dir)
    count = F.count(F.lit(1)).alias("trips")
    tables = hourly_tables(spark, data_dir) | {
        "taxi": trips.groupBy(hour_bucket("pickup_at").alias("hour")).agg(*[mean_to_cents(c).alias(f"mean_{c}") for c in ("distance", "fare", "tip")], count),
        "bike": rides.groupBy(hour_bucket("start_at").alias("hour")).agg(mean_to_cents("duration_s").alias("mean_duration"), count),
        "weather": readings.groupBy("hour").agg(mean_to_cents("t").alias("temperature")),
    }
    printed = [(table.withColumn("dataset", F.lit(name)), CATALOGUE[name]) for name, table in tables.items()]
    out = None
    for table, measures in [*printed, (_category_series(spark, data_dir), CATEGORIES)]:
        numbers = [_cents(F.col(m)) if m in MEANS else F.col(m).cast("long").cast("string") for m in measures]
        rows = table.select("dataset", "hour", F.array(*numbers).alias("numbers"))
        out = rows if out is None else out.unionByName(rows)
    return out


def city_series_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every hourly dataset as text files, a new folder by default, and read the printed numbers back."""
    folder = folder or new_state_dir(spark, "series-files")
    series_files.publish(printed_series(spark, data_dir), folder, list(CATALOGUE))
    return series_files.values(series_files.read_published(spark, folder))


def city_catalogue_screening(spark: SparkSession, data_dir: str, threshold: float = SIMILAR_ABOVE) -> DataFrame:
    """Score every pair of measures from two different datasets of the catalogue.

    ``similar`` says of two datasets whether any of their pairs scores above
    ``threshold``.  Datasets without data keep their pairs, with length 0.
    """
    long = city_hourly_series(spark, data_dir).withColumn("name", F.concat_ws(".", "dataset", "measure"))
    series = materialise(standardised(long, "name", "hour", "value"))
    names = [f"{d}.{m}" for d, measures in CATALOGUE.items() for m in measures]
    pairs = unordered_pairs(spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("name")))
    part = lambda side, at: F.substring_index(side, ".", at)
    scored = score_pairs(pairs.filter(part("left", 1) != part("right", 1)), series, baseline="sum")
    datasets = Window.partitionBy("left_dataset", "right_dataset")
    found = scored.select(
        part("left", 1).alias("left_dataset"), part("left", -1).alias("left_measure"),
        part("right", 1).alias("right_dataset"), part("right", -1).alias("right_measure"), "n_left", "n_right", "distance", "score",
    )
    return found.withColumn("similar", F.coalesce(F.max("score").over(datasets) > threshold, F.lit(False)))


# --- Equivalent SQL (DuckDB) ---


def _long_sql(dataset: str, table: str, where: str = "true") -> str:
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{m}' AS measure, hour, CAST({m} AS DOUBLE) AS value FROM {table} WHERE {where}" for m in CATALOGUE[dataset]
    )


CITY_HOURLY_SERIES_SQL = rf"""WITH
taxi AS ({HOURLY_PROFILE_SQL}), bike AS ({HOURLY_DURATION_VOLUME_SQL}), casualties AS ({HOURLY_CASUALTIES_SQL}),
status AS ({HOURLY_STATUS_SQL}), city AS ({HOURLY_CATEGORIES_SQL}), boroughs_hourly AS ({HOURLY_BOROUGH_CATEGORIES_SQL}),
readings AS (
    SELECT CASE WHEN regexp_full_match(obs_date || substr(obs_time, 1, 2), '\d{{10}}')
                THEN try_strptime(obs_date || substr(obs_time, 1, 2), '%Y%m%d%H') END AS hour, temperature
    FROM weather_obs WHERE temperature <> 999.9
),
temperatures AS (SELECT hour, avg(temperature) AS temperature FROM readings WHERE hour IS NOT NULL GROUP BY hour)
""" + " UNION ALL ".join(
    [_long_sql("taxi", "taxi"), _long_sql("bike", "bike"), _long_sql("collisions", "casualties"), _long_sql("requests", "status"),
     _long_sql(CITY_WIDE, "city"), *[_long_sql(d, "boroughs_hourly", f"borough = '{b}'") for b, d in _BOROUGH_DATASETS.items()],
     _long_sql("weather", "temperatures")]
)

_POSITIONS = ", ".join(f"('{d}', '{m}', {i})" for d, measures in CATALOGUE.items() for i, m in enumerate(measures) if m not in MEANS)
CITY_SERIES_FILES_SQL = f"""
SELECT s.dataset, s.hour, p.position, s.value
FROM ({CITY_HOURLY_SERIES_SQL}) s JOIN (VALUES {_POSITIONS}) p(dataset, measure, position) USING (dataset, measure)
UNION ALL SELECT 'taxi', hour, measure, value FROM ({SERIES_TEXT_ROUNDTRIP_SQL}) WHERE measure < 3
UNION ALL SELECT 'bike', date_trunc('hour', start_at), 0, {exact_mean_sql('duration_s')} FROM ({TRIPS_INGEST_SQL}) GROUP BY 2
UNION ALL SELECT 'weather', try_strptime(obs_date || substr(obs_time, 1, 2), '%Y%m%d%H') AS hour, 0, {exact_mean_sql('temperature')}
FROM weather_obs WHERE temperature <> 999.9 AND regexp_full_match(obs_date || substr(obs_time, 1, 2), '\\d{{10}}') GROUP BY 2 HAVING hour IS NOT NULL
"""
