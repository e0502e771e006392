"""Raw-line and JSON parsing against Python's own csv and json modules."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from warpscore.functions.parse import (
    BIKE_TIME_LAYOUTS,
    REQUEST_TIME_LAYOUTS,
    TAXI_TIME_LAYOUTS,
    US_DATE,
    finite_number,
    parse_date,
    parse_wallclock,
)
from warpscore.plans import bike, documents, taxi
from warpscore.sources.tables import read_table


def _bike_time(text):
    if text is None:
        return None
    for fmt, pattern in (
        ("%m/%d/%Y %H:%M:%S", r"\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}"),
        ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
        ("%Y-%m-%d %H:%M:%S.%f", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def _finite(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bike_hourly_matches_python_csv(spark, data_root, folder):
    mid_dir = str(data_root / folder)
    lines = read_table(spark, mid_dir, "bike_lines").select("line").collect()
    buckets = {}
    for (line,) in lines:
        if not line or "rip" in line:
            continue
        fields = next(csv.reader([line]))
        start = _bike_time(fields[1] if len(fields) > 1 else None)
        duration = _finite(fields[0] if fields else None)
        if start is None or duration is None:
            continue
        hour = start.replace(minute=0, second=0, microsecond=0)
        total, n = buckets.get(hour, (0.0, 0))
        buckets[hour] = (total + duration, n + 1)
    got = {r["hour"]: (r["mean_duration"], r["trips"]) for r in bike.bike_hourly_duration_volume(spark, mid_dir).collect()}
    assert set(got) == set(buckets)
    for hour, (total, n) in buckets.items():
        assert got[hour][1] == n
        assert got[hour][0] == pytest.approx(total / n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bike_ingest_fields_match_python_csv(spark, data_root, folder):
    mid_dir = str(data_root / folder)
    rows = {(r["file_name"], r["line_no"]): r for r in bike.bike_trips_ingest(spark, mid_dir).collect()}
    lines = read_table(spark, mid_dir, "bike_lines").collect()
    checked = 0
    for r in lines:
        key = (r["file_name"], r["line_no"])
        if key not in rows:
            continue
        fields = next(csv.reader([r["line"]]))
        got = rows[key]
        assert got["start_station_name"] == (fields[4] or None)
        assert got["end_station_name"] == (fields[8] or None)
        assert got["start_at"] == _bike_time(fields[1])
        assert got["birth_year"] == (int(fields[13]) if re.fullmatch(r"\d+", fields[13] or "") else None)
        checked += 1
    assert checked == len(rows)


def _json_rows(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, list):
        return None
    out = []

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return json.dumps(v)
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    for pos, element in enumerate(data):
        if isinstance(element, list):
            out.extend((pos, f"_{i + 1}", text(v)) for i, v in enumerate(element))
        elif isinstance(element, dict):
            out.extend((pos, k, text(v)) for k, v in element.items())
    return out


def test_json_envelope_matches_python_json(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = str(data_root / folder)
        docs = read_table(spark, data_dir, "json_docs").collect()
        expected, bad = [], set()
        for d in docs:
            rows = _json_rows(d["body"])
            if rows is None:
                bad.add(d["doc_id"])
            else:
                expected.extend((d["doc_id"],) + r for r in rows)
        got = [(r["doc_id"], r["position"], r["field"], r["value"]) for r in documents.json_envelope_rows(spark, data_dir).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
        assert {r["doc_id"] for r in documents.json_quarantine(spark, data_dir).collect()} == bad


def test_json_envelope_odd_documents(spark):
    # Made-up documents for the test: a truncated body, one without data,
    # escaped quotes and newlines, accents, object rows and an all-null column.
    bodies = [
        (1, '{"meta": {}, "data": [[1, "a\\"b, c\\nd", null], [2, "née", null]]}'),
        (2, '{"data": [{"row_id": 5, "note": "x"}, {"row_id": 6, "note": null}]}'),
        (3, '{"data": [[1, 2'),
        (4, '{"meta": {"view": 1}}'),
    ]
    df = spark.createDataFrame(bodies, "doc_id long, body string")
    from warpscore.sources.json_envelope import envelope_quarantine, envelope_rows

    rows = sorted((r["doc_id"], r["position"], r["field"], r["value"]) for r in envelope_rows(df).collect())
    assert rows == sorted([
        (1, 0, "_1", "1"), (1, 0, "_2", 'a"b, c\nd'), (1, 0, "_3", None),
        (1, 1, "_1", "2"), (1, 1, "_2", "née"), (1, 1, "_3", None),
        (2, 0, "row_id", "5"), (2, 0, "note", "x"), (2, 1, "row_id", "6"), (2, 1, "note", None),
    ], key=str)
    assert sorted(r["doc_id"] for r in envelope_quarantine(df).collect()) == [3, 4]


def test_json_envelope_is_strict(spark):
    # Made-up documents for the test: bodies close to JSON, and strings that look like arrays or objects.
    bodies = [
        "{'data': [[1]]}", '{"data": [[NaN]]}', '{"data": [[1]]} trailing', '{"data": [[1]]} {"data": [[2]]}', '{"data": [[1]]}, {}',
        '{"data": [[1]]}]', "[]", "5", "", None, '{"data": {"a": 1}}', '{"data": null}',
        '{"data": []}', ' {"data": ["[1,2]", "{\\"a\\": 1}", 7, null, [" [3]", true], {"a": {"b": "c"}}]} \n',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    from warpscore.sources.json_envelope import envelope_quarantine, envelope_rows

    assert sorted(r["doc_id"] for r in envelope_quarantine(df).collect()) == list(range(12))
    assert sorted(map(tuple, envelope_rows(df).collect())) == [
        (13, 4, "_1", " [3]"), (13, 4, "_2", "true"), (13, 5, "a", '{"b":"c"}'),
    ]


def test_wallclock_layouts_on_odd_text(spark):
    # Made-up timestamps: valid ones in each layout and impossible or junk ones.
    cases = [
        ("2016-01-05 13:59:59", TAXI_TIME_LAYOUTS, dt.datetime(2016, 1, 5, 13, 59, 59)),
        ("01/05/2016 13:59:59", TAXI_TIME_LAYOUTS, dt.datetime(2016, 1, 5, 13, 59, 59)),
        ("2016-01-05T13:59:59.250", TAXI_TIME_LAYOUTS, dt.datetime(2016, 1, 5, 13, 59, 59, 250000)),
        ("2015-02-29 10:00:00", TAXI_TIME_LAYOUTS, None),
        ("2016-01-05 24:00:00", TAXI_TIME_LAYOUTS, None),
        ("2016-01-05 13:59:60", TAXI_TIME_LAYOUTS, None),
        ("N/A", TAXI_TIME_LAYOUTS, None),
        ("", TAXI_TIME_LAYOUTS, None),
        ("1/5/2016 07:05:00", BIKE_TIME_LAYOUTS, dt.datetime(2016, 1, 5, 7, 5)),
        ("2017-10-18 02:58:34.9308", BIKE_TIME_LAYOUTS, dt.datetime(2017, 10, 18, 2, 58, 34, 930800)),
        ("NULL", BIKE_TIME_LAYOUTS, None),
        ("12/01/2016 12:00:00 AM", REQUEST_TIME_LAYOUTS, dt.datetime(2016, 12, 1, 0, 0)),
        ("12/01/2016 12:30:00 PM", REQUEST_TIME_LAYOUTS, dt.datetime(2016, 12, 1, 12, 30)),
        ("12/01/2016 01:30:00 PM", REQUEST_TIME_LAYOUTS, dt.datetime(2016, 12, 1, 13, 30)),
        ("12/01/2016 13:30:00 PM", REQUEST_TIME_LAYOUTS, None),
        ("12/01/2016 00:30:00 AM", REQUEST_TIME_LAYOUTS, None),
        ("unknown", REQUEST_TIME_LAYOUTS, None),
    ]
    for text, layouts, expected in cases:
        df = spark.createDataFrame([(text,)], "s string")
        got = df.select(parse_wallclock("s", layouts).alias("t")).collect()[0]["t"]
        assert got == expected, text


def test_dates_and_numbers_on_odd_text(spark):
    # Made-up values: one- and two-digit dates, a leap day, typo years, and number junk.
    dates = [("1/5/2016", dt.date(2016, 1, 5)), ("02/29/2016", dt.date(2016, 2, 29)), ("02/29/2015", None),
             ("04/27/1015", dt.date(1015, 4, 27)), (None, None), ("13/01/2016", None)]
    df = spark.createDataFrame(dates, "s string, d date")
    assert [r["p"] for r in df.select(parse_date("s", [US_DATE]).alias("p")).collect()] == [d for _, d in dates]
    numbers = ["1.999", "999.99", "19.990", "NaN", "n/a", "-", "", ".", "abc", "0", "0.00", "-3.5", ".5", "Infinity", "1e400"]
    df = spark.createDataFrame([(n,) for n in numbers], "s string")
    got = [r["v"] for r in df.select(finite_number("s").alias("v")).collect()]
    assert got == [_finite(n) for n in numbers]


def test_taxi_layout_positions(spark):
    # Made-up lines, one per layout; only the positions matter.
    lines = [
        ("f.csv", 1, "1,2014-03-01 10:00:00,2014-03-01 10:10:00,1,2.5,100,101,1,9.5,0.5,0.5,1.5,0.75,12.00"),
        ("f.csv", 2, "1,2015-03-01 10:00:00,2015-03-01 10:10:00,1,2.5,100,101,1,9.5,0.5,0.5,1.5,0.75,0.3,12.30"),
        ("f.csv", 3, "1,2016-11-01 10:00:00,2016-11-01 10:10:00,1,2.5,1,N,161,101,1,9.5,0.5,0.5,1.5,0.75,0.3,12.30,0,0"),
        ("f.csv", 3, "1,2016-11-01 10:00:00,2016-11-01 10:10:00,1,2.5,1,N,161,101,1,9.5,0.5,0.5,1.5,0.75,0.3,12.30,0,0"),
        ("f.csv", 4, "2,2015-03-01 10:00:00,2015-03-01 10:10:00,1,50,100,101,1,9.5,0.5,0.5,1.5,0.75,0.3,12.30"),
        ("f.csv", 5, "2,2015-03-01 10:00:00,2015-03-01 10:10:00,1,49.99,100,101,1,9.5,0.5,0.5,n/a,0,0.3,12.30"),
        ("f.csv", 6, ""),
        ("f.csv", 7, "vendor_id,pickup_datetime,x"),
        ("f.csv", 8, "2,2015-03-01 10:00:00,2015-03-01 10:10:00,1,1\u0000.5,100,101,1,9.5,0.5,0.5,1.5,0,0.3,12.30"),
    ]
    from warpscore.sources import taxi as src

    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    typed = src.with_trip_fields(df).select("line_no", "reason", "distance", "fare", "tip").collect()
    by_line = {r["line_no"]: r for r in typed}
    assert by_line[1]["fare"] == 9.5 and by_line[1]["tip"] == 1.5
    assert by_line[2]["fare"] == 9.5 and by_line[2]["tip"] == 1.5
    assert by_line[3]["fare"] == 9.5 and by_line[3]["tip"] == 1.5
    assert by_line[4]["reason"] == "too_far"
    assert by_line[5]["reason"] == "bad_number"
    assert by_line[6]["reason"] == "blank"
    assert by_line[7]["reason"] == "header"
    assert by_line[8]["reason"] is None and by_line[8]["distance"] == 1.5


def test_hourly_text_roundtrip(spark, small_dir, scratch_dir):
    printed = {r["hour"]: r["line"] for r in taxi.hourly_series_text(spark, small_dir).collect()}
    back = taxi.series_text_roundtrip(spark, small_dir, path=f"{scratch_dir}/series")
    values = {}
    for r in back.collect():
        values.setdefault(r["hour"], {})[r["measure"]] = r["value"]
    assert set(values) == set(printed)
    for hour, line in printed.items():
        numbers = [float(v) for v in line.split("\t")[1].split(", ")]
        assert [values[hour][i] for i in range(4)] == numbers


def test_text_parse_drops_reject_keys(spark):
    from warpscore.sources.series_text import parse_series_lines

    # Made-up lines: a reject bucket, a good line and a line with a bad value.
    lines = spark.createDataFrame([("0\t1.00, 2",), ("2016-01-05 13\t2.41, 11.20, x, 312",), ("junk",)], "value string")
    rows = sorted((r["measure"], r["value"]) for r in parse_series_lines(lines).collect())
    assert rows == [(0, 2.41), (1, 11.2), (3, 312.0)]


def test_fare_quantiles_are_within_rank_tolerance(spark, mid_dir):
    fares = {}
    for r in taxi.clean_trips(spark, mid_dir).select(F.col("pickup_at").cast("date").alias("day"), "fare").collect():
        fares.setdefault(r["day"], []).append(r["fare"])
    for r in taxi.taxi_daily_fare_median_approx(spark, mid_dir).collect():
        day_fares = sorted(fares[r["day"]])
        n = len(day_fares)
        assert r["trips"] == n
        for q, got in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(day_fares) if v == got]
            assert ranks, "the reported value is one of the day's fares"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_reject_reasons_account_for_every_line(spark, mid_dir):
    from warpscore.sources.taxi import REJECT_REASONS

    rows = {r["reason"]: r["lines"] for r in taxi.taxi_line_rejects(spark, mid_dir).collect()}
    assert set(rows) <= set(REJECT_REASONS) | {"clean"}
    assert sum(rows.values()) == read_table(spark, mid_dir, "taxi_lines").count()
    assert rows["clean"] == sum(r["trips"] for r in taxi.taxi_hourly_profile(spark, mid_dir).collect())


def test_month_filter_takes_several_months(spark, mid_dir):
    one = taxi.taxi_hourly_trip_count(spark, mid_dir, "2016-02").count()
    other = taxi.taxi_hourly_trip_count(spark, mid_dir, "2016-03").count()
    both = taxi.taxi_hourly_trip_count(spark, mid_dir, ["2016-02", "2016-03"]).count()
    assert both == one + other


def test_station_hourly_starts_match_python_csv(spark, mid_dir):
    counts = {}
    for (line,) in read_table(spark, mid_dir, "bike_lines").select("line").collect():
        if not line or "rip" in line:
            continue
        fields = next(csv.reader([line]))
        start = _bike_time(fields[1] if len(fields) > 1 else None)
        if start is None or _finite(fields[0] if fields else None) is None:
            continue
        station = int(fields[3]) if re.fullmatch(r"[+-]?\d+", fields[3] or "") else None
        key = (station, start.replace(minute=0, second=0, microsecond=0))
        counts[key] = counts.get(key, 0) + 1
    got = {(r["start_station_id"], r["hour"]): r["trips"] for r in bike.bike_station_hourly_starts(spark, mid_dir).collect()}
    assert got == counts


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from warpscore.plans import collisions, requests, weather

    jobs = [taxi.taxi_hourly_profile, requests.requests_hourly_status, bike.bike_hourly_duration_volume,
            collisions.collisions_hourly_casualties, weather.weather_hourly_temperature]
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(tuple(r) for r in job(spark, small_dir).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
