"""File readers: write small files, read them back exactly."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from warpscore.sources import files


def _write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_positional_fields_count_from_each_end(spark, scratch_dir):
    # Made-up lines of different widths, with a header, a NUL and a quoted comma.
    _write(Path(scratch_dir) / "a.csv", "id,when,x,fare,tip\n1,2016-01-01 10:00:00,a,9.5,1.5\n2,2016-01-01 11:00:00,b,c,8.0,2.0\n3\u0000,x\n")
    got = files.read_positional_csv(spark, f"{scratch_dir}/a.csv", {"id": 0, "when": 1, "fare": -2, "tip": -1, "far": 9}).collect()
    assert [tuple(r) for r in got] == [
        ("id", "when", "fare", "tip", None),
        ("1", "2016-01-01 10:00:00", "9.5", "1.5", None),
        ("2", "2016-01-01 11:00:00", "8.0", "2.0", None),
        ("3", "x", "3", "x", None),
    ]
    _write(Path(scratch_dir) / "q" / "b.csv", '"5","Ivy St, North","say ""hi"""\n')
    quoted = files.read_positional_csv(spark, f"{scratch_dir}/q", {"a": 0, "b": 1, "c": -1}, quoted=True).collect()
    assert [tuple(r) for r in quoted] == [("5", "Ivy St, North", 'say "hi"')]


def test_header_and_series_csv(spark, scratch_dir):
    _write(Path(scratch_dir) / "t" / "t.csv", "Date,Temp\n01/05/2016,32.5\n01/06/2016,999.9\n")
    table = files.read_csv_table(spark, f"{scratch_dir}/t")
    assert dict(table.dtypes)["Temp"] == "double" and table.count() == 2
    _write(Path(scratch_dir) / "s" / "s.csv", "2016-01-05,12\n2016-01-06,x\n")
    series = files.read_series_csv(spark, f"{scratch_dir}/s", ("day", "count"))
    assert [tuple(r) for r in series.orderBy("day").collect()] == [("2016-01-05", 12.0), ("2016-01-06", None)]
    assert files.rename_columns(series, ["a", "b"]).columns == ["a", "b"]


def test_period_files_take_the_year_from_the_name(spark, scratch_dir):
    # Made-up yearly files whose columns differ: one lacks a column, one adds one.
    _write(Path(scratch_dir) / "p" / "poverty_2011.csv", "Boro,Off_Pov_Stat\n1,1\n2,2\n")
    _write(Path(scratch_dir) / "p" / "poverty_2014.csv", "Boro,Off_Pov_Stat,WorkExpIndiv\n3,1,4\n")
    df = files.read_period_files(spark, f"{scratch_dir}/p")
    rows = sorted(tuple(r) for r in df.select("year", "Boro", "Off_Pov_Stat", "WorkExpIndiv").collect())
    assert rows == [(2011, 1, 1, None), (2011, 2, 2, None), (2014, 3, 1, 4)]


def test_sql_over_views(spark):
    orders = spark.range(10).withColumn("v", F.col("id") * 2)
    out = files.sql_over_views(spark, "SELECT count(*) AS n FROM t WHERE v >= :low", {"t": orders}, {"low": 10})
    assert out.collect()[0]["n"] == 5
