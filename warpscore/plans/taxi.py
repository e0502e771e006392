"""Taxi jobs: hourly and daily trip series, hourly profile, rejects and ingest.

Each job parses the raw lines with native expressions, filters, projects to
the few columns it needs and only then removes copies on the record key, so
the shuffle carries numbers rather than whole lines.  Copies are identical,
so filtering before removing them gives the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.buckets import day_bucket, hour_bucket
from warpscore.functions.parse import DAY_KEY, HOUR_KEY, TAXI_TIME_LAYOUTS, finite_number, integer_or_null, parse_wallclock
from warpscore.functions.rounding import exact_mean_sql, mean_to_cents
from warpscore.functions.text import contains_any, field, prefix
from warpscore.session import shared_dir
from warpscore.sources import taxi as src
from warpscore.sources.series_text import format_series_line, read_series_text, write_series_text
from warpscore.sources.tables import read_table

# Month filters of the published hourly series.
TRIP_COUNT_MONTH = "2016-02"
MEAN_MONTH = "2016-01"
# Value text containing this token is treated as a sentinel.
SENTINEL_TOKEN = "999"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_lines").select("file_name", "line_no", "line")


def dropoff_hour_records(spark: SparkSession, data_dir: str, month: str | list[str]) -> DataFrame:
    """Records with ``hour`` from the first 13 characters of the dropoff time, kept
    when that key holds ``month`` (or any of several months) and is a real hour."""
    recs = src.records(_lines(spark, data_dir))
    key = F.substring(field("fields", 2), 1, 13)
    months = [month] if isinstance(month, str) else list(month)
    recs = recs.withColumn("_key", key).filter(contains_any("_key", months))
    return recs.withColumn("hour", parse_wallclock("_key", [HOUR_KEY])).filter(F.col("hour").isNotNull())


def taxi_hourly_trip_count(spark: SparkSession, data_dir: str, month: str = TRIP_COUNT_MONTH) -> DataFrame:
    """Trips per dropoff hour within one month."""
    recs = dropoff_hour_records(spark, data_dir, month).select("file_name", "line_no", "hour")
    return src.once_per_record(recs).groupBy("hour").agg(F.count(F.lit(1)).alias("trips"))


def taxi_daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dropoff day over all files."""
    recs = src.records(_lines(spark, data_dir))
    day = parse_wallclock(F.substring(field("fields", 2), 1, 10), [DAY_KEY]).cast("date")
    recs = recs.select("file_name", "line_no", day.alias("day")).filter(F.col("day").isNotNull())
    return src.once_per_record(recs).groupBy("day").agg(F.count(F.lit(1)).alias("trips"))


def sentinel_free_number(text: Column, token: str = SENTINEL_TOKEN) -> Column:
    """The number in ``text``, or null when it holds the token or is not a finite number."""
    return F.when(~F.coalesce(text.contains(token), F.lit(False)), finite_number(text))


def _hourly_mean(spark, data_dir, month, position: int, out: str, token: str) -> DataFrame:
    recs = dropoff_hour_records(spark, data_dir, month)
    value = sentinel_free_number(field("fields", position), token)
    recs = recs.select("file_name", "line_no", "hour", value.alias("_v")).filter(F.col("_v").isNotNull())
    return src.once_per_record(recs).groupBy("hour").agg(F.avg("_v").alias(out), F.count(F.lit(1)).alias("n"))


def taxi_hourly_mean_fare(spark: SparkSession, data_dir: str, month: str = MEAN_MONTH, token: str = SENTINEL_TOKEN) -> DataFrame:
    """Mean fare (seventh field from the end) per dropoff hour for one month."""
    return _hourly_mean(spark, data_dir, month, -7, "mean_fare", token)


def taxi_hourly_mean_toll(spark: SparkSession, data_dir: str, month: str = MEAN_MONTH, token: str = SENTINEL_TOKEN) -> DataFrame:
    """Mean toll (third field from the end) per dropoff hour for one month."""
    return _hourly_mean(spark, data_dir, month, -3, "mean_toll", token)


def taxi_hourly_mean_distance(spark: SparkSession, data_dir: str, month: str = MEAN_MONTH, token: str = SENTINEL_TOKEN) -> DataFrame:
    """Mean trip distance (field 4) per dropoff hour for one month."""
    return _hourly_mean(spark, data_dir, month, 4, "mean_distance", token)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with pickup time, distance, fare and tip; one row per record."""
    typed = src.with_trip_fields(_lines(spark, data_dir))
    typed = typed.select("file_name", "line_no", "reason", "pickup_at", "distance", "fare", "tip")
    return src.clean_records(typed)


def taxi_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance, fare and tip and the trip count per pickup hour."""
    trips = clean_trips(spark, data_dir)
    return trips.groupBy(hour_bucket("pickup_at").alias("hour")).agg(
        F.avg("distance").alias("mean_distance"),
        F.avg("fare").alias("mean_fare"),
        F.avg("tip").alias("mean_tip"),
        F.count(F.lit(1)).alias("trips"),
    )


def taxi_zone_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup zone and pickup hour.

    A few zones carry a large share of all trips; the count is a hash
    aggregate with map-side partial counts, so a busy zone is reduced in
    every task before the shuffle rather than gathered into one.
    """
    trips = taxi_trips_ingest(spark, data_dir).select("pickup_zone", "pickup_at")
    return trips.groupBy("pickup_zone", hour_bucket("pickup_at").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def taxi_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per reason (duplicate, blank, header, bad_time, bad_number, too_far, clean).

    Each line is classified where it is read; only the key and the reason
    travel to the shuffle that finds copies.
    """
    typed = src.with_trip_fields(_lines(spark, data_dir))
    keyed = typed.select("file_name", "line_no", F.coalesce("reason", F.lit("clean")).alias("reason"))
    per_record = keyed.groupBy("file_name", "line_no", "reason").agg(F.count(F.lit(1)).alias("copies"))
    by_reason = per_record.groupBy("reason").agg(F.count(F.lit(1)).alias("firsts"), F.sum(F.col("copies") - 1).alias("extra"))
    first = F.struct("reason", F.col("firsts").alias("lines"))
    extra = F.struct(F.lit("duplicate").alias("reason"), F.col("extra").alias("lines"))
    totals = by_reason.select(F.inline(F.array(first, extra))).groupBy("reason").agg(F.sum("lines").alias("lines"))
    return totals.filter(F.col("lines") > 0)


def _trip_row(fields: str = "fields") -> list[Column]:
    p = F.col("pickup_at")
    return [
        integer_or_null(field(fields, 0)).alias("vendor_id"),
        p.alias("pickup_at"),
        parse_wallclock(field(fields, 2), TAXI_TIME_LAYOUTS).alias("dropoff_at"),
        integer_or_null(field(fields, 3)).alias("passengers"),
        F.col("distance"),
        integer_or_null(src.layout_field(p, src.ZONE_POSITIONS)).alias("pickup_zone"),
        F.col("fare"),
        F.col("tip"),
        finite_number(src.layout_field(p, src.TOLL_POSITIONS)).alias("toll"),
        finite_number(field(fields, -1)).alias("total"),
    ]


def taxi_trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips, one row per clean record, across all three layouts."""
    typed = src.with_trip_fields(_lines(spark, data_dir))
    trips = typed.select("file_name", "line_no", "reason", *_trip_row())
    return src.clean_records(trips)


def taxi_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not clean trips, with their reason (one row per record)."""
    typed = src.with_trip_fields(_lines(spark, data_dir)).select("file_name", "line_no", "line", "reason")
    return src.once_per_record(src.settled(typed).filter(F.col("reason").isNotNull()))


def write_trips(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed trips by pickup month and source file, and the quarantine by source file.

    Late trips lie in the file of the next month, so both columns name a
    partition: loading files again replaces what those files brought and
    leaves the rows of all others.  Many tasks may write one month.
    """
    trips = taxi_trips_ingest(spark, data_dir)
    month = F.substring(F.col("pickup_at").cast("string"), 1, 7)
    _replace_partitions(trips.withColumn("pickup_month", month), ["pickup_month", "file_name"], f"{out_dir}/trips")
    _replace_partitions(taxi_quarantine(spark, data_dir), ["file_name"], f"{out_dir}/quarantine")


def _replace_partitions(df: DataFrame, by: list[str], path: str) -> None:
    writer = df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)


def field_prefix_distribution(spark: SparkSession, data_dir: str, position: int = 1, width: int = 5) -> DataFrame:
    """Records per first ``width`` characters of field ``position`` (headers included)."""
    df = src.split_line(_lines(spark, data_dir)).filter(~src.is_blank())
    value = F.when(F.size("fields") > position, prefix(field("fields", position), width))
    recs = df.select("file_name", "line_no", value.alias("prefix"))
    return recs.distinct().groupBy("prefix").agg(F.count(F.lit(1)).alias("records"))


def taxi_daily_fare_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact trips and approximate median and 90th percentile fare per pickup day.

    ``percentile_approx`` keeps a mergeable sketch per day, so a busy day is
    combined from partial sketches rather than gathered into one task; with
    the default accuracy the rank error is at most 1/10000 of the day's trips.
    """
    trips = clean_trips(spark, data_dir)
    q = F.percentile_approx("fare", [0.5, 0.9], accuracy)
    daily = trips.groupBy(day_bucket("pickup_at").alias("day")).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return daily.select("day", "trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))


def hourly_series_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile as published text lines, one per hour.

    Each mean is that of the numbers as written, rounded once, so a true tie
    (6.915) goes up and a mean just below one does not.
    """
    trips = clean_trips(spark, data_dir)
    profile = trips.groupBy(hour_bucket("pickup_at").alias("hour")).agg(
        *[mean_to_cents(c).alias(short) for c, short in (("distance", "d"), ("fare", "fa"), ("tip", "t"))],
        F.count(F.lit(1)).alias("trips"),
    )
    line = format_series_line(
        F.substring(F.col("hour").cast("string"), 1, 13), [F.col("d"), F.col("fa"), F.col("t")], F.col("trips")
    )
    return profile.select("hour", line.alias("line"))


def publish_hourly_profile(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the hourly profile as text series ordered by hour, with the reject counts beside it."""
    write_series_text(hourly_series_text(spark, data_dir), f"{out_dir}/hourly_profile")
    taxi_line_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/rejects")


def series_text_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the hourly profile as text series, then read it back as numeric series.

    Values are the printed two-decimal numbers.  By default the text goes
    to a fresh folder under the session's shared checkpoint folder.
    """
    if path is None:
        path = f"{shared_dir(spark)}/series_text/{uuid.uuid4().hex}"
    write_series_text(hourly_series_text(spark, data_dir), path)
    return read_series_text(spark, path)


# --- Equivalent SQL (DuckDB), stating the same results over the raw table ---

_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_LINES_CTE = r"""
lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, replace(line, chr(0), '') AS text
    FROM taxi_lines
),
recs AS (
    SELECT file_name, line_no, text, string_split(text, ',') AS f
    FROM lines
    WHERE length(text) > 0 AND NOT contains(text, 'pickup_datetime')
)"""
_PICKUP = r"""CASE
    WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(f[2], '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[2], '%m/%d/%Y %H:%M:%S')
    WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%S.%g')
END"""


def _num(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def _by_layout(early: int, middle: int, late: int) -> str:
    return (f"CASE WHEN year(p) = 2014 THEN f[{early}] WHEN year(p) = 2016 AND month(p) >= 10 THEN f[{late}] "
            f"ELSE f[{middle}] END")


HOURLY_TRIP_COUNT_SQL = f"""
WITH {_LINES_CTE},
keyed AS (SELECT substr(f[3], 1, 13) AS k FROM recs)
SELECT CAST(try_strptime(k, '%Y-%m-%d %H') AS TIMESTAMP) AS hour, count(*) AS trips
FROM keyed
WHERE contains(k, '2016-02') AND regexp_full_match(k, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}')
  AND try_strptime(k, '%Y-%m-%d %H') IS NOT NULL
GROUP BY 1
"""

DAILY_TRIP_COUNT_SQL = f"""
WITH {_LINES_CTE},
keyed AS (SELECT substr(f[3], 1, 10) AS k FROM recs)
SELECT CAST(try_strptime(k, '%Y-%m-%d') AS DATE) AS day, count(*) AS trips
FROM keyed
WHERE regexp_full_match(k, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(k, '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""


def _hourly_mean_sql(position: str, out: str) -> str:
    return f"""
WITH {_LINES_CTE},
keyed AS (SELECT substr(f[3], 1, 13) AS k, f[{position}] AS v FROM recs),
valued AS (
    SELECT CAST(try_strptime(k, '%Y-%m-%d %H') AS TIMESTAMP) AS hour, {_num('v')} AS x
    FROM keyed
    WHERE contains(k, '2016-01') AND regexp_full_match(k, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}')
      AND NOT contains(v, '999')
)
SELECT hour, avg(x) AS {out}, count(*) AS n
FROM valued WHERE hour IS NOT NULL AND x IS NOT NULL
GROUP BY hour
"""


HOURLY_MEAN_FARE_SQL = _hourly_mean_sql("-7", "mean_fare")
HOURLY_MEAN_TOLL_SQL = _hourly_mean_sql("-3", "mean_toll")
HOURLY_MEAN_DISTANCE_SQL = _hourly_mean_sql("5", "mean_distance")

_TYPED_CTE = f"""
all_lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, replace(line, chr(0), '') AS text
    FROM taxi_lines
),
split AS (SELECT file_name, line_no, text, string_split(text, ',') AS f FROM all_lines),
timed AS (SELECT *, {_PICKUP} AS p FROM split),
typed AS (
    SELECT *,
        {_num('f[5]')} AS distance,
        {_num(_by_layout(-6, -7, -9))} AS fare,
        {_num(_by_layout(-3, -4, -6))} AS tip
    FROM timed
),
classified AS (
    SELECT *, CASE
        WHEN length(text) = 0 THEN 'blank'
        WHEN contains(text, 'pickup_datetime') THEN 'header'
        WHEN p IS NULL THEN 'bad_time'
        WHEN distance IS NULL OR fare IS NULL OR tip IS NULL THEN 'bad_number'
        WHEN distance >= 50 THEN 'too_far'
        ELSE 'clean' END AS reason
    FROM typed
)"""

HOURLY_PROFILE_SQL = f"""
WITH {_TYPED_CTE}
SELECT date_trunc('hour', p) AS hour, avg(distance) AS mean_distance, avg(fare) AS mean_fare,
       avg(tip) AS mean_tip, count(*) AS trips
FROM classified WHERE reason = 'clean'
GROUP BY 1
"""

LINE_REJECTS_SQL = f"""
WITH {_TYPED_CTE},
counted AS (
    SELECT reason, count(*) AS lines FROM classified GROUP BY reason
    UNION ALL
    SELECT 'duplicate', (SELECT count(*) FROM taxi_lines) - (SELECT count(*) FROM all_lines)
)
SELECT reason, CAST(lines AS BIGINT) AS lines FROM counted WHERE lines > 0
"""

TRIPS_INGEST_SQL = f"""
WITH {_TYPED_CTE}
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?\\d+') THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id,
    p AS pickup_at,
    {_PICKUP.replace('f[2]', 'f[3]')} AS dropoff_at,
    CASE WHEN regexp_full_match(f[4], '[+-]?\\d+') THEN TRY_CAST(f[4] AS INTEGER) END AS passengers,
    distance,
    CASE WHEN regexp_full_match({_by_layout(6, 6, 8)}, '[+-]?\\d+') THEN TRY_CAST({_by_layout(6, 6, 8)} AS INTEGER) END AS pickup_zone,
    fare, tip,
    {_num(_by_layout(-2, -3, -5))} AS toll,
    {_num('f[-1]')} AS total
FROM classified WHERE reason = 'clean'
"""

PREFIX_DISTRIBUTION_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) replace(line, chr(0), '') AS text
    FROM taxi_lines
)
SELECT CASE WHEN len(string_split(text, ',')) > 1 THEN substr(string_split(text, ',')[2], 1, 5) END AS prefix,
       count(*) AS records
FROM lines WHERE length(text) > 0
GROUP BY 1
"""

SERIES_TEXT_SQL = f"""
WITH {_TYPED_CTE},
profile AS (
    SELECT date_trunc('hour', p) AS hour,
           {exact_mean_sql('distance')} AS d,
           {exact_mean_sql('fare')} AS fa,
           {exact_mean_sql('tip')} AS t,
           count(*) AS trips
    FROM classified WHERE reason = 'clean' GROUP BY 1
)
SELECT hour, strftime(hour, '%Y-%m-%d %H') || chr(9) ||
       printf('%.2f', d) || ', ' || printf('%.2f', fa) || ', ' ||
       printf('%.2f', t) || ', ' || CAST(trips AS VARCHAR) AS line
FROM profile
"""

ZONE_HOURLY_TRIPS_SQL = f"""
WITH {_TYPED_CTE}
SELECT CASE WHEN regexp_full_match({_by_layout(6, 6, 8)}, '[+-]?\\d+') THEN TRY_CAST({_by_layout(6, 6, 8)} AS INTEGER) END AS pickup_zone,
       date_trunc('hour', p) AS hour, count(*) AS trips
FROM classified WHERE reason = 'clean'
GROUP BY 1, 2
"""

SERIES_TEXT_ROUNDTRIP_SQL = f"""
WITH printed AS ({SERIES_TEXT_SQL}),
parts AS (SELECT hour, string_split(split_part(line, chr(9), 2), ', ') AS vals FROM printed),
long AS (SELECT hour, unnest(range(len(vals))) AS measure, unnest(vals) AS raw FROM parts)
SELECT hour, CAST(measure AS INTEGER) AS measure, CAST(raw AS DOUBLE) AS value FROM long
"""

PICKUP_HOURLY_COUNTS_SQL = f"""
WITH {_TYPED_CTE}
SELECT date_trunc('hour', p) AS hour, count(*) AS trips
FROM classified WHERE reason NOT IN ('blank', 'header') AND p IS NOT NULL
GROUP BY 1
"""

QUARANTINE_SQL = f"""
WITH raw AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM taxi_lines),
{_TYPED_CTE}
SELECT c.file_name, c.line_no, r.line, c.reason
FROM classified c JOIN raw r USING (file_name, line_no)
WHERE c.reason <> 'clean'
"""

# On days with fewer trips than the sketch's accuracy the approximate
# quantiles are exact: the fare at rank ceil(q * trips).
DAILY_FARE_QUANTILES_SQL = f"""
WITH {_TYPED_CTE},
clean AS (SELECT CAST(p AS DATE) AS day, fare FROM classified WHERE reason = 'clean'),
ranked AS (
    SELECT day, fare, row_number() OVER (PARTITION BY day ORDER BY fare) AS rk, count(*) OVER (PARTITION BY day) AS n
    FROM clean
)
SELECT day, max(n) AS trips,
       max(CASE WHEN rk = ceil(0.5 * n) THEN fare END) AS fare_p50,
       max(CASE WHEN rk = ceil(0.9 * n) THEN fare END) AS fare_p90
FROM ranked GROUP BY day
"""
