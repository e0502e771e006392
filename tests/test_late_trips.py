"""On-time and late trips of a stream, across restarts and against plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.sql_check import assert_same_rows

from warpscore.sources.tables import read_table
from warpscore.streaming import late_trips
from warpscore.streaming.hourly import TAXI_LINE_SCHEMA

#: A blank line of this time closes every hour before it.
END = dt.datetime(2300, 1, 1)


def run(spark, landing, state, **options):
    for query in late_trips.start_late_trip_accounts(spark, f"{landing}/*", state, **options):
        query.awaitTermination()


def land(spark, rows, path):
    """Lines invented for the test, as (line_no, pickup time, receipt time)."""
    lines = [("made-up", n, f"1,{at},x" if at else "", dt.datetime.fromisoformat(got)) for n, at, got in rows]
    spark.createDataFrame(lines, TAXI_LINE_SCHEMA).coalesce(1).write.parquet(path)


def test_hours_close_once_and_late_trips_are_kept(spark, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    closed = lambda: sorted((r.hour.hour, r.on_time) for r in late_trips.closed_hours(spark, state).collect())
    land(spark, [(1, "2016-05-01 08:10:00", "2016-05-01 08:20:00"), (2, "2016-05-01 08:59:59", "2016-05-01 10:59:00"),
                 (2, "2016-05-01 08:59:59", "2016-05-01 10:59:00"), (3, "no time", "2016-05-01 10:59:30")], f"{landing}/0")
    run(spark, landing, state)
    assert closed() == []
    # At the closing moment itself a record is on time; a copy that comes in a later file counts once.
    land(spark, [(2, "2016-05-01 08:59:59", "2016-05-01 10:59:00"), (4, "2016-05-01 08:00:00", "2016-05-01 11:00:00"),
                 (5, "2016-05-01 08:00:00", "2016-05-01 11:00:01"), (6, "2016-05-01 09:00:00", "2016-05-01 11:00:02")], f"{landing}/1")
    run(spark, landing, state)
    land(spark, [(7, None, "2016-05-01 11:40:00")], f"{landing}/2")
    run(spark, landing, state)
    assert closed() == [(8, 3)]
    land(spark, [(8, "2016-05-01 08:00:00", "2016-05-03 11:00:00"), (9, "2016-05-02 01:00:00", "2016-05-03 11:00:00")], f"{landing}/3")
    land(spark, [(10, None, END.isoformat())], f"{landing}/4")
    run(spark, landing, state)
    assert closed() == [(8, 3), (9, 1)]
    found = {(r.hour.day, r.hour.hour): (r.on_time, r.late) for r in late_trips.late_trips_table(spark, state).collect()}
    assert found == {(1, 8): (3, 2), (1, 9): (1, 0), (2, 1): (0, 1)}
    assert {r.line_no for r in spark.read.parquet(f"{state}/late").collect()} == {5, 8, 9}


@pytest.mark.parametrize("folder, parts", [("sf0.001", 5), ("odd", 2)])
def test_stream_equals_sql(spark, data_root, scratch_dir, folder, parts):
    data_dir = str(data_root / folder)
    lines = read_table(spark, data_dir, "taxi_lines")
    rows = lines.toPandas().sort_values("received_at", kind="stable")
    for i in range(parts):
        part = rows.iloc[len(rows) * i // parts : len(rows) * (i + 1) // parts]
        spark.createDataFrame(part, TAXI_LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing/{i}")
        if i % 2:
            run(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    spark.range(1).select(F.lit("end").alias("file_name"), F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line"), F.lit(END).cast("timestamp_ntz").alias("received_at")).write.parquet(f"{scratch_dir}/landing/end")
    run(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    assert assert_same_rows(late_trips.late_trips_table(spark, f"{scratch_dir}/state"), data_dir, late_trips.LATE_TRIPS_SQL) > 0


def test_a_busy_hour_is_written_as_one_row(spark, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    land(spark, [(n, "2016-05-01 08:10:00", f"2016-05-01 08:20:{n % 60:02}") for n in range(200)], f"{landing}/0")
    run(spark, landing, state)
    land(spark, [(200, None, END.isoformat())], f"{landing}/1")
    run(spark, landing, state)
    assert [r.on_time for r in spark.read.parquet(f"{state}/closed").collect()] == [200]
