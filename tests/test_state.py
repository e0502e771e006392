"""Stateful jobs: streaming counters across restarts and the keyed merge."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from warpscore.functions.buckets import hour_bucket
from warpscore.operators.merge import committed_versions, merge_by_key, read_target
from warpscore.plans import crime, requests
from warpscore.sources import taxi as src
from warpscore.sources.tables import read_table
from warpscore.streaming import hourly


def _batch_taxi_counts(lines):
    recs = src.records(lines).select("file_name", "line_no", src.pickup_time().alias("p")).filter(F.col("p").isNotNull())
    return recs.dropDuplicates(["file_name", "line_no"]).groupBy(hour_bucket("p").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_taxi_stream_survives_restarts(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "taxi_lines")
    # Land the table in three arrival-ordered parts, re-delivering the middle part.
    stamp = F.date_format("received_at", "yyyyMMddHHmmss").cast("long")
    lines = lines.withColumn("_t", stamp)
    bounds = lines.approxQuantile("_t", [0.33, 0.66], 0.0)
    parts = [
        lines.filter(F.col("_t") <= bounds[0]).drop("_t"),
        lines.filter((F.col("_t") > bounds[0]) & (F.col("_t") <= bounds[1])).drop("_t"),
        lines.filter(F.col("_t") > bounds[1]).drop("_t"),
    ]
    lines = lines.drop("_t")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    parts[0].write.parquet(f"{landing}/0000")
    hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state).awaitTermination()
    parts[1].write.parquet(f"{landing}/0001")
    parts[1].write.parquet(f"{landing}/0002")
    hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state).awaitTermination()
    parts[2].write.parquet(f"{landing}/0003")
    hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state).awaitTermination()
    # A restart with nothing new changes nothing.
    hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state).awaitTermination()
    assert _rows(hourly.taxi_hourly_counts_table(spark, state)) == _rows(_batch_taxi_counts(lines))


def test_request_stream_equals_batch(spark, small_dir, scratch_dir):
    table = read_table(spark, small_dir, "service_requests")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
    for i in range(3):
        table.filter(F.pmod(F.col("unique_key"), F.lit(3)) == i).write.parquet(f"{landing}/{i:04d}")
    # The first part arrives twice: a re-delivered file must not count twice.
    table.filter(F.pmod(F.col("unique_key"), F.lit(3)) == 0).write.parquet(f"{landing}/0009")
    hourly.start_request_status_counts(spark, f"{landing}/*", state, schema, files_per_batch=1).awaitTermination()
    assert _rows(hourly.request_status_table(spark, state)) == _rows(requests.requests_hourly_status(spark, small_dir))


def test_many_small_files_make_one_batch(spark, scratch_dir):
    rows = spark.range(40).select(F.col("id").alias("unique_key"), F.lit("2015-03-01T10:20:30.000").alias("created_date"), F.lit("Closed").alias("status"))
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    rows.repartition(12).write.parquet(f"{landing}/0000")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        query = hourly.start_request_status_counts(spark, f"{landing}/*", state, "unique_key bigint, created_date string, status string")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert committed_versions(spark, f"{state}/hourly") == [1]
    most = max(24, 2 * spark.sparkContext.defaultParallelism)
    assert all(o.numShufflePartitions <= most for p in query.recentProgress for o in p.stateOperators)
    assert [(r.closed, r.other) for r in hourly.request_status_table(spark, state).collect()] == [(40, 0)]


def test_many_small_taxi_files_make_one_batch(spark, scratch_dir):
    received = F.expr("timestamp_ntz'2014-01-01 11:00:00'").alias("received_at")
    line = F.lit("1,2014-01-01 10:20:30,2014-01-01 10:40:00").alias("line")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    lines = spark.range(40).select(F.lit("a.csv").alias("file_name"), F.col("id").alias("line_no"), line, received)
    lines.repartition(12).write.parquet(f"{landing}/0000")
    hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state).awaitTermination()
    assert committed_versions(spark, f"{state}/hourly") == [1]
    assert [r.trips for r in hourly.taxi_hourly_counts_table(spark, state).collect()] == [40]


def test_each_record_key_is_looked_up_once(spark, scratch_dir):
    lines = spark.range(500).select(
        F.lit("a.csv").alias("file_name"), F.col("id").alias("line_no"), F.lit("1,2014-01-01 10:20:30,x").alias("line"), F.expr("timestamp_ntz'2014-01-01 11:00:00'").alias("received_at")
    )
    lines.write.parquet(f"{scratch_dir}/landing/0000")
    query = hourly.start_taxi_hourly_counts(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/state")
    query.awaitTermination()
    lookups = [o.customMetrics["rocksdbGetCount"] for p in query.recentProgress for o in p.stateOperators if o.operatorName == "dedupe"]
    assert sum(lookups) == 500


def test_merge_is_idempotent_and_order_free(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    table = crime.complaints(spark, data_dir)
    batches = [table.filter(F.pmod(F.xxhash64("cmplnt_num"), F.lit(3)) == i) for i in range(3)]
    a, b = f"{scratch_dir}/a", f"{scratch_dir}/b"
    for batch in batches:
        merge_by_key(spark, a, batch, ["cmplnt_num"])
    for batch in reversed(batches):
        merge_by_key(spark, b, batch, ["cmplnt_num"])
    merge_by_key(spark, b, batches[1], ["cmplnt_num"])
    left, right = read_target(spark, a), read_target(spark, b)
    assert left.columns == table.columns
    assert left.count() == table.select("cmplnt_num").distinct().count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    assert committed_versions(spark, b) == [1, 2, 3, 4]


def test_taxi_stream_stopped_mid_run_resumes(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "taxi_lines")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    for i in range(4):
        lines.filter(F.pmod(F.col("line_no"), F.lit(4)) == i).write.parquet(f"{landing}/{i:04d}")
    # Stop a continuously triggered query once its first micro-batch is done.
    query = hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state, files_per_batch=1, available_now=False, processing_time="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.5)
    query.stop()
    assert query.recentProgress, "the query made no progress before it was stopped"
    hourly.start_taxi_hourly_counts(spark, f"{landing}/*", state, files_per_batch=1).awaitTermination()
    assert _rows(hourly.taxi_hourly_counts_table(spark, state)) == _rows(_batch_taxi_counts(lines))
