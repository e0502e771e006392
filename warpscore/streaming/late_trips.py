"""Close each pickup hour's trip count while taxi lines arrive, and keep the trips that come too late.

A pickup hour closes ``delay`` after its end, on the clock of ``received_at``.
A record received by then is on time, any other is late; the record alone
decides, so batches and restarts change nothing.  Two queries run over the
same landing folder, each with its own checkpoint and its own table:

- ``closed``: the hour's number of on-time records, written once, after it has
  closed.  A record's session lasts from its receipt until its hour closes, so
  the records of an hour share one session, and Spark hands out its count when
  the clock has passed its end;
- ``late``: the late records themselves.

Copies of a line carry the same ``received_at``, so a record key can be
forgotten once the clock has passed it, and an hour once it has closed: the
state does not grow with the age of the job.  Lines may come out of order by
up to ``disorder``; beyond it they are not counted.  Blank lines are no records but move the clock on, which
closes the hours of a feed that has gone quiet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warpscore.functions.buckets import hour_bucket
from warpscore.sources import taxi as src
from warpscore.streaming.hourly import TAXI_LINE_SCHEMA, state_settings

DELAY = "2 hours"
DISORDER = "10 minutes"
CLOSED_SCHEMA = "hour timestamp_ntz, on_time bigint"
LATE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz, hour timestamp_ntz"


def instant(local: Column | str) -> Column:
    """A wall-clock time as a point in time, which watermarks need; the session's time zone plays no part."""
    parts = [F.extract(F.lit(part), local) for part in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.make_timestamp(*parts, F.lit("UTC"))


def timed_records(lines: DataFrame, delay: str = DELAY) -> DataFrame:
    """Lines with the time ``clock`` of receipt, the pickup ``hour`` and when it ``closes``; these two null if no record or time is read."""
    split = src.split_line(lines)
    pickup = F.when(~src.is_blank() & ~src.is_header(), src.pickup_time())
    timed = split.withColumn("hour", hour_bucket(pickup))
    closes = F.col("hour") + F.expr("interval 1 hour") + F.expr(f"interval {delay}")
    return timed.withColumn("closes", instant(closes)).withColumn("clock", instant("received_at")).drop("text", "fields")


def _chosen(test: Column) -> Column:
    # Without the coalesce, a test for nulls would move below the watermark and
    # hide blank lines from the clock.
    return F.coalesce(test, F.lit(False))


def _once(records: DataFrame) -> DataFrame:
    return records.dropDuplicates([*src.RECORD_KEY, "clock"])


def on_time_counts(lines: DataFrame, delay: str = DELAY, disorder: str = DISORDER) -> DataFrame:
    """On-time records per pickup hour of a stream of lines, one row for each hour that has closed."""
    stamped = timed_records(lines, delay).drop("line", "received_at").withWatermark("clock", disorder)
    counted = _once(stamped.filter(_chosen(F.col("clock") <= F.col("closes"))))
    # A session without length would not count, and a record may come at the closing moment itself.
    open_for = (F.unix_micros("closes") - F.unix_micros("clock") + 1).cast("decimal(18,0)") / F.lit(1_000_000)
    session = F.session_window("clock", F.make_interval(secs=open_for.cast("decimal(18,6)")))
    return counted.groupBy("hour", session).agg(F.count(F.lit(1)).alias("on_time")).select("hour", "on_time")


def late_records(lines: DataFrame, delay: str = DELAY, disorder: str = DISORDER) -> DataFrame:
    """The records of a stream of lines that came after their pickup hour had closed."""
    stamped = timed_records(lines, delay).withWatermark("clock", disorder)
    late = _once(stamped.filter(_chosen(F.col("clock") > F.col("closes"))))
    return late.select("file_name", "line_no", "line", "received_at", "hour")


def start_late_trip_accounts(
    spark: SparkSession, landing: str, state_dir: str, delay: str = DELAY, disorder: str = DISORDER, files_per_batch: int | None = 1,
) -> list[StreamingQuery]:
    """Process what has landed under ``landing``; call again with the same ``state_dir`` to go on from there.

    Files are taken in the order they landed, ``files_per_batch`` at a time.
    Where files that landed together overlap in time by more than
    ``disorder``, pass None, which takes all new files as one batch.
    """
    source = spark.readStream.schema(TAXI_LINE_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    lines = source.parquet(landing)
    tables = {"closed": on_time_counts(lines, delay, disorder), "late": late_records(lines, delay, disorder)}
    with state_settings(spark):
        return [
            rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
            .option("checkpointLocation", f"{state_dir}/{name}-checkpoint").start(f"{state_dir}/{name}")
            for name, rows in tables.items()
        ]


def closed_hours(spark: SparkSession, state_dir: str) -> DataFrame:
    """The final number of on-time records of each hour that has closed."""
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{state_dir}/closed")


def late_trips_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per pickup hour that has closed or has late records: how many came on time and how many late."""
    closed = closed_hours(spark, state_dir).select("hour", "on_time", F.lit(0).alias("late"))
    late = spark.read.schema(LATE_SCHEMA).parquet(f"{state_dir}/late").select("hour", F.lit(0).alias("on_time"), F.lit(1).alias("late"))
    both = closed.unionByName(late).groupBy("hour")
    return both.agg(F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late"))


# --- Equivalent SQL (DuckDB), for the default delay and a table read to its end ---
LATE_TRIPS_SQL = r"""
WITH records AS (
    SELECT DISTINCT file_name, line_no, received_at, string_split(replace(line, chr(0), ''), ',')[2] AS stamp
    FROM taxi_lines WHERE NOT contains(replace(line, chr(0), ''), 'pickup_datetime')
),
timed AS (
    SELECT received_at, date_trunc('hour', CASE
        WHEN regexp_full_match(stamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(stamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(stamp, '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match(stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%g')
    END) AS hour
    FROM records
)
SELECT hour, count(*) FILTER (received_at <= hour + INTERVAL 3 HOUR) AS on_time,
       count(*) FILTER (received_at > hour + INTERVAL 3 HOUR) AS late
FROM timed WHERE hour IS NOT NULL GROUP BY hour
"""
