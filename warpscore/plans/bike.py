"""Bike-share jobs: parse both file styles, hourly duration and volume.

2016 files quote every field and write times ``M/d/yyyy HH:mm:ss``; 2017
files quote only fields holding a comma and write ``yyyy-MM-dd HH:mm:ss``,
sometimes with fractional seconds.  Lines are parsed with the JVM's CSV
reader (``from_csv``), which handles quoted commas and doubled quotes.
Header lines repeat inside files; they contain 'rip' (as in 'tripduration').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.buckets import hour_bucket
from warpscore.functions.parse import BIKE_TIME_LAYOUTS, finite_number, integer_or_null, long_or_null, parse_wallclock
from warpscore.sources.series_text import format_series_line, write_series_text
from warpscore.sources.tables import read_table

# The fifteen fields of a trip line, in file order.
BIKE_FIELDS = (
    "trip_duration", "start_time", "stop_time", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bike_id", "user_type", "birth_year", "gender",
)
HEADER_MARK = "rip"
_SCHEMA = ", ".join(f"{name} string" for name in BIKE_FIELDS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header, non-empty lines with their fields parsed, start time and duration typed."""
    lines = read_table(spark, data_dir, "bike_lines").select("file_name", "line_no", "line")
    lines = lines.filter((F.length("line") > 0) & ~F.col("line").contains(HEADER_MARK))
    parsed = lines.withColumn("f", F.from_csv(F.col("line"), _SCHEMA, _CSV_OPTIONS))
    return parsed.withColumn("start_at", parse_wallclock(F.col("f.start_time"), BIKE_TIME_LAYOUTS)).withColumn(
        "duration_s", finite_number(F.col("f.trip_duration"))
    )


def _accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("start_at").isNotNull() & F.col("duration_s").isNotNull())


def bike_hourly_duration_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration and trip count per start hour."""
    trips = _accepted(parsed_lines(spark, data_dir)).select("start_at", "duration_s")
    return trips.groupBy(hour_bucket("start_at").alias("hour")).agg(
        F.avg("duration_s").alias("mean_duration"), F.count(F.lit(1)).alias("trips")
    )


def bike_station_hourly_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trips per start station and start hour.

    One station is far busier than the rest; partial counts per task keep it
    from landing whole on one reducer.
    """
    trips = bike_trips_ingest(spark, data_dir).select("start_station_id", "start_at")
    return trips.groupBy("start_station_id", hour_bucket("start_at").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def bike_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped for an unreadable start time or duration."""
    df = parsed_lines(spark, data_dir)
    return df.filter(F.col("start_at").isNull() | F.col("duration_s").isNull()).select("file_name", "line_no", "line")


def _birth_year():
    text = F.col("f.birth_year")
    return F.when(text != "\\N", integer_or_null(text))


def bike_trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips, one row per accepted line."""
    df = _accepted(parsed_lines(spark, data_dir))
    return df.select(
        "file_name",
        "line_no",
        "duration_s",
        "start_at",
        parse_wallclock(F.col("f.stop_time"), BIKE_TIME_LAYOUTS).alias("stop_at"),
        integer_or_null(F.col("f.start_station_id")).alias("start_station_id"),
        F.col("f.start_station_name").alias("start_station_name"),
        integer_or_null(F.col("f.end_station_id")).alias("end_station_id"),
        F.col("f.end_station_name").alias("end_station_name"),
        long_or_null(F.col("f.bike_id")).alias("bike_id"),
        F.col("f.user_type").alias("user_type"),
        _birth_year().alias("birth_year"),
        integer_or_null(F.col("f.gender")).alias("gender"),
    )


def publish_hourly(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write mean duration and trips per hour as text series ordered by hour; return the rejected-line count."""
    hourly = bike_hourly_duration_volume(spark, data_dir)
    line = format_series_line(F.substring(F.col("hour").cast("string"), 1, 13), [F.col("mean_duration")], F.col("trips"))
    write_series_text(hourly.select("hour", line.alias("line")), f"{out_dir}/hourly")
    return bike_rejected_lines(spark, data_dir).count()


def write_trips(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed trips and the quarantine of rejected lines."""
    bike_trips_ingest(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/trips")
    bike_rejected_lines(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


# --- Equivalent SQL (DuckDB) ---

# A CSV field: a quoted run (doubled quotes inside) or anything up to a comma.
_FIELD = r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _time_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({text}, '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?') THEN TRY_CAST({text} AS TIMESTAMP)
    END"""


def _int_sql(text: str, kind: str = "INTEGER") -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS {kind}) END"


_PARSED_CTE = rf"""
kept AS (SELECT file_name, line_no, line FROM bike_lines WHERE length(line) > 0 AND NOT contains(line, 'rip')),
split AS (
    SELECT file_name, line_no, line,
           list_transform(regexp_extract_all(line, '{_FIELD}', 1),
                          lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
    FROM kept
),
typed AS (
    SELECT *, {_time_sql("f[2]")} AS start_at,
           CASE WHEN regexp_full_match(f[1], '{_NUMBER}') AND isfinite(TRY_CAST(f[1] AS DOUBLE)) THEN TRY_CAST(f[1] AS DOUBLE) END AS duration_s
    FROM split
)"""

HOURLY_DURATION_VOLUME_SQL = f"""
WITH {_PARSED_CTE}
SELECT date_trunc('hour', start_at) AS hour, avg(duration_s) AS mean_duration, count(*) AS trips
FROM typed WHERE start_at IS NOT NULL AND duration_s IS NOT NULL GROUP BY 1
"""

TRIPS_INGEST_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_name, line_no, duration_s, start_at, {_time_sql("f[3]")} AS stop_at,
       {_int_sql("f[4]")} AS start_station_id, nullif(f[5], '') AS start_station_name,
       {_int_sql("f[8]")} AS end_station_id, nullif(f[9], '') AS end_station_name,
       {_int_sql("f[12]", "BIGINT")} AS bike_id, nullif(f[13], '') AS user_type,
       {_int_sql("f[14]")} AS birth_year, {_int_sql("f[15]")} AS gender
FROM typed WHERE start_at IS NOT NULL AND duration_s IS NOT NULL
"""

REJECTED_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_name, line_no, line FROM typed WHERE start_at IS NULL OR duration_s IS NULL
"""

STATION_HOURLY_STARTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT {_int_sql("f[4]")} AS start_station_id, date_trunc('hour', start_at) AS hour, count(*) AS trips
FROM typed WHERE start_at IS NOT NULL AND duration_s IS NOT NULL GROUP BY 1, 2
"""
