"""Incremental hourly counters that survive restarts.

Lines land in a folder as files, in arrival order.  A Structured Streaming
query reads them, drops records already seen (Spark's state store keeps
every record key, because a copy must be ignored whenever it arrives),
counts per hour and upserts the changed hours into an output table.

Exactly once, across stops and restarts:

- progress (source offsets and operator state) lives in the query's
  checkpoint folder, on shared storage;
- each micro-batch carries the new totals of the hours it changed, and they
  are merged by hour into the output table (committed snapshots, see
  ``operators.merge``), so a batch replayed after a failure merges the same
  totals again and changes nothing;
- the output table holds one row per hour, bounded by the covered time span.

Late lines (days after their hour) still update that hour, since no
watermark expires the counts.

Every micro-batch commits each partition of the state, however little it
holds.  So a batch takes files up to a size and not a number of them, and the
number of state partitions follows the cores.  The state is kept on the
executors' disks (RocksDB), as record keys may outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warpscore.functions.buckets import hour_bucket
from warpscore.functions.parse import REQUEST_TIME_LAYOUTS, parse_wallclock
from warpscore.functions.text import contains_flag
from warpscore.operators.merge import merge_by_key, read_target
from warpscore.sources import taxi as taxi_src

TAXI_LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
#: How many bytes of the landed files one micro-batch takes, at least one file.
BATCH_SIZE = 1 << 30
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the store's rows would look every key up again before it is written.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Every task counts its part of a session first, so that a busy one is no burden to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """For streams started within: state in RocksDB, in some partitions a core; the session's settings are put back after.

    A stream that resumes keeps the partitions and the store it began with.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(24, 2 * spark.sparkContext.defaultParallelism))
    settings = _STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def landed_files(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files under ``landing``, ``files_per_batch`` at a time or, by default, up to ``BATCH_SIZE``."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def upsert_batches(output_dir: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that merges each batch's changed rows into the output by key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice (keys to replace, rows to add); keep
        # the small batch of changed hours rather than re-running the stateful step.
        batch.persist()
        try:
            merge_by_key(batch.sparkSession, output_dir, batch, key)
        finally:
            batch.unpersist()

    return write


def current_rows(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The output table as last committed (empty before the first batch)."""
    target = read_target(spark, output_dir)
    return target if target is not None else spark.createDataFrame([], schema)


def _start(counts: DataFrame, checkpoint_dir: str, output_dir: str, available_now: bool, processing_time: str | None):
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(upsert_batches(output_dir, ["hour"]))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_settings(counts.sparkSession):
        return writer.start()


def taxi_pickup_counts(lines: DataFrame) -> DataFrame:
    """Hourly pickup counts over distinct records of a (streaming) line table."""
    recs = taxi_src.records(lines)
    recs = recs.select("file_name", "line_no", taxi_src.pickup_time().alias("pickup_at")).filter(F.col("pickup_at").isNotNull())
    distinct = recs.dropDuplicates(list(taxi_src.RECORD_KEY))
    return distinct.groupBy(hour_bucket("pickup_at").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def start_taxi_hourly_counts(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting taxi pickups per hour from line files landing under ``landing``.

    ``state_dir`` holds the checkpoint and the output table; pass the same
    folder to resume after a stop.
    """
    lines = landed_files(spark, landing, TAXI_LINE_SCHEMA, files_per_batch)
    counts = taxi_pickup_counts(lines.select("file_name", "line_no", "line"))
    return _start(counts, f"{state_dir}/checkpoint", f"{state_dir}/hourly", available_now, processing_time)


def taxi_hourly_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current hourly pickup counts kept by the stream."""
    rows = current_rows(spark, f"{state_dir}/hourly", "hour timestamp_ntz, trips bigint")
    return rows.select("hour", F.col("trips").cast("bigint"))


def request_status_counts(requests: DataFrame, token: str = "Close") -> DataFrame:
    """Hourly closed and other counts over distinct request keys of a (streaming) table."""
    created = parse_wallclock("created_date", REQUEST_TIME_LAYOUTS)
    typed = requests.select("unique_key", created.alias("created_at"), "status").filter(F.col("created_at").isNotNull())
    distinct = typed.dropDuplicates(["unique_key"])
    closed: Column = contains_flag("status", token)
    return distinct.groupBy(hour_bucket("created_at").alias("hour")).agg(
        F.count_if(closed).alias("closed"), F.count_if(~closed).alias("other")
    )


def start_request_status_counts(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    schema: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping hourly closed/other request counts from files landing under ``landing``."""
    counts = request_status_counts(landed_files(spark, landing, schema, files_per_batch))
    return _start(counts, f"{state_dir}/checkpoint", f"{state_dir}/hourly", available_now, processing_time)


def request_status_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current hourly closed and other counts kept by the stream."""
    rows = current_rows(spark, f"{state_dir}/hourly", "hour timestamp_ntz, closed bigint, other bigint")
    return rows.select("hour", F.col("closed").cast("bigint"), F.col("other").cast("bigint"))
