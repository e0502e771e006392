"""Published outputs: written, read back, and safe to write again."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from warpscore.plans import bike, crime, poverty, taxi, weather, screening


def _csv_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(Path(folder).glob("part-*")):
        lines.extend(part.read_text().splitlines())
    return lines


def test_crime_publication(spark, small_dir, scratch_dir):
    crime.publish_crime_series(spark, small_dir, scratch_dir)
    crime.append_report_lines(crime.crime_null_report_lines(spark, small_dir), f"{scratch_dir}/null_report")
    report = _csv_lines(f"{scratch_dir}/null_report")
    cols = crime.complaints(spark, small_dir).columns
    # Two appended reports, each in column order, neither overwriting the other.
    assert len(report) == 2 * len(cols)
    assert all(line.startswith(c + " has ") for line, c in zip(report[: len(cols)], cols))

    daily = _csv_lines(f"{scratch_dir}/daily")
    days = [dt.date.fromisoformat(line.split(",")[0]) for line in daily]
    assert days == sorted(days)
    assert sum(int(line.split(",")[1]) for line in daily) == sum(
        int(line.split(",")[2]) for line in _csv_lines(f"{scratch_dir}/monthly")
    )
    codes = sorted(p.name for p in Path(f"{scratch_dir}/by_offense").glob("ky_cd=*"))
    assert codes and all(int(c.split("=")[1]) in crime.OFFENSE_CODES for c in codes)
    one = _csv_lines(f"{scratch_dir}/borough/2016/total")
    assert one[0] == "BORO_NM,total"
    assert len(list(Path(f"{scratch_dir}/borough/2016/total").glob("part-*"))) == 1
    with pytest.raises(Exception):
        crime.write_headerless_csv(crime.crime_daily_count(spark, small_dir), f"{scratch_dir}/daily", ["day"])


def test_weather_publication(spark, small_dir, scratch_dir):
    weather.publish_daily_temperature(spark, small_dir, scratch_dir)
    assert len(_csv_lines(f"{scratch_dir}/null_report")) == len(weather.observations(spark, small_dir).columns)
    rows = _csv_lines(f"{scratch_dir}/daily_temperature")
    assert len(rows) == weather.weather_daily_mean_temperature(spark, small_dir).count()


def test_poverty_publication(spark, small_dir, scratch_dir):
    poverty.publish_counts(spark, small_dir, scratch_dir)
    for year in poverty.PANEL_YEARS:
        assert _csv_lines(f"{scratch_dir}/counts/{year}")[0] == "borough,persons,poor,low_education"
        assert all("," in line for line in _csv_lines(f"{scratch_dir}/poor/{year}"))
    poverty.write_year_rows(spark, small_dir, f"{scratch_dir}/rows")
    years = sorted(p.name for p in Path(f"{scratch_dir}/rows").glob("year=*"))
    assert years == [f"year={y}" for y in poverty.PANEL_YEARS]


def test_taxi_ingest_rerun_adds_no_rows(spark, small_dir, scratch_dir):
    taxi.write_trips(spark, small_dir, scratch_dir)
    first = spark.read.parquet(f"{scratch_dir}/trips").count()
    taxi.write_trips(spark, small_dir, scratch_dir)
    trips = spark.read.parquet(f"{scratch_dir}/trips")
    assert trips.count() == first == taxi.taxi_trips_ingest(spark, small_dir).count()
    assert trips.select("file_name", "line_no").distinct().count() == first
    rejects = {r["reason"]: r["lines"] for r in taxi.taxi_line_rejects(spark, small_dir).collect()}
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert quarantined == sum(v for k, v in rejects.items() if k not in ("clean", "duplicate"))


def test_taxi_and_bike_series_text(spark, small_dir, scratch_dir):
    taxi.publish_hourly_profile(spark, small_dir, scratch_dir)
    lines = _csv_lines(f"{scratch_dir}/hourly_profile")
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and len(keys) == taxi.taxi_hourly_profile(spark, small_dir).count()
    rejected = bike.publish_hourly(spark, small_dir, scratch_dir)
    assert rejected == bike.bike_rejected_lines(spark, small_dir).count()
    bike_keys = [line.split("\t")[0] for line in _csv_lines(f"{scratch_dir}/hourly")]
    assert bike_keys == sorted(bike_keys)
    bike.write_trips(spark, small_dir, f"{scratch_dir}/bike")
    assert spark.read.parquet(f"{scratch_dir}/bike/trips").count() == bike.bike_trips_ingest(spark, small_dir).count()


def _copy_tables(spark, source, target, tables):
    """A data folder of the given tables, cut by a condition each."""
    for table, condition in tables.items():
        spark.read.parquet(f"{source}/{table}.parquet").where(condition).write.parquet(f"{target}/{table}.parquet")


def test_taxi_files_loaded_month_by_month_keep_late_rows(spark, small_dir, scratch_dir):
    files = spark.read.parquet(f"{small_dir}/taxi_lines.parquet").select("file_name").distinct().orderBy("file_name").limit(6)
    names = [r.file_name for r in files.collect()]
    quoted = [f"file_name in ({', '.join(repr(n) for n in part)})" for part in (names[:3], names[3:], names)]
    for i, condition in enumerate(quoted):
        _copy_tables(spark, small_dir, f"{scratch_dir}/in{i}", {"taxi_lines": condition})
    for i in (0, 1, 0):
        taxi.write_trips(spark, f"{scratch_dir}/in{i}", f"{scratch_dir}/turns")
    taxi.write_trips(spark, f"{scratch_dir}/in2", f"{scratch_dir}/once")
    for table in ("trips", "quarantine"):
        turns, once = (spark.read.parquet(f"{scratch_dir}/{way}/{table}") for way in ("turns", "once"))
        assert turns.count() == once.count() > 0 and turns.exceptAll(once).isEmpty()


def test_screens_keep_pairs_of_a_dataset_without_rows(spark, small_dir, scratch_dir):
    tables = {t: "true" for t in ("taxi_lines", "bike_lines", "service_requests")} | {"collisions": "false"}
    _copy_tables(spark, small_dir, f"{scratch_dir}/in", tables)
    pairs = screening.dtw_screen_datasets(spark, f"{scratch_dir}/in").collect()
    missing = [p for p in pairs if "collisions" in (p.left_dataset, p.right_dataset)]
    assert len(pairs) == 6 and len(missing) == 3
    assert all((p.pairs_scored, p.max_score, p.similar) == (0, None, False) for p in missing)


def test_series_keys_do_not_follow_the_session_time_zone(spark, small_dir):
    expected = {r.hour: r.line for r in taxi.hourly_series_text(spark, small_dir).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r.hour: r.line for r in taxi.hourly_series_text(spark, small_dir).collect()} == expected
        assert all(line.startswith(hour.strftime("%Y-%m-%d %H")) for hour, line in expected.items())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
