"""The text format as a data source: round trips, replacement and failed writes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same_rows
from warpscore.plans import city_catalogue
from warpscore.sources import series_files


def made_up(spark, dataset: str, hours: int, first: int = 0):
    hour = F.expr("timestampadd(HOUR, cast(id as int), timestamp_ntz'2016-02-28 00:00:00')").alias("hour")
    return spark.range(first, first + hours).select(F.lit(dataset).alias("dataset"), hour, F.array(F.format_string("%.2f", F.col("id") / 8), F.col("id").cast("string")).alias("numbers"))


def rows(df):
    return sorted((r.dataset, r.hour, tuple(r.numbers)) for r in df.collect())


def lines(folder: str, df) -> list[str]:
    names = sorted((p.first, p.name) for p in series_files.SeriesReader(folder, {df}).partitions())
    return [line for _, name in names for line in (Path(folder) / name).read_text().splitlines()]


def test_writing_what_was_read_gives_the_same_ordered_lines(spark, scratch_dir):
    table = made_up(spark, "a/b trips", 50_000).union(made_up(spark, "other", 3)).orderBy(F.rand(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    series_files.publish(table, f"{scratch_dir}/one")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = series_files.read_published(spark, f"{scratch_dir}/one")
    assert rows(back) == rows(table) and len(series_files.SeriesReader(f"{scratch_dir}/one", set()).partitions()) > 2
    series_files.publish(back, f"{scratch_dir}/two")
    first = lines(f"{scratch_dir}/one", "a/b trips")
    assert first == lines(f"{scratch_dir}/two", "a/b trips") == sorted(first) and first[9] == "2016-02-28 09\t1.13, 9"
    found = series_files.values(series_files.read_published(spark, f"{scratch_dir}/one", ["other"])).collect()
    assert {(r.hour.hour, r.position, r.value) for r in found} == {(0, 0, 0.0), (0, 1, 0.0), (1, 0, 0.13), (1, 1, 1.0), (2, 0, 0.25), (2, 1, 2.0)}


def test_publishing_again_replaces_only_that_dataset(spark, scratch_dir):
    assert series_files.read_published(spark, scratch_dir).count() == 0
    for table in (made_up(spark, "a", 10), made_up(spark, "b", 4), made_up(spark, "a", 2, first=7)):
        series_files.publish(table, scratch_dir)
    expected = made_up(spark, "b", 4).union(made_up(spark, "a", 2, first=7))
    assert rows(series_files.read_published(spark, scratch_dir)) == rows(expected)
    series_files.publish(made_up(spark, "b", 0), scratch_dir, ["b"])
    assert rows(series_files.read_published(spark, scratch_dir)) == rows(made_up(spark, "a", 2, first=7))


@pytest.mark.parametrize("bad", ["task", "repeated hour", "no hour"])
def test_a_failed_write_leaves_nothing_new(spark, scratch_dir, bad):
    series_files.publish(made_up(spark, "a", 5), scratch_dir)
    before = sorted(p for p in Path(scratch_dir).rglob("*") if p.is_file())
    table = made_up(spark, "a", 40_000)
    if bad == "task":
        stop = F.when(F.col("hour") == dt.datetime(2018, 1, 1), F.raise_error(F.lit("stopped for the test"))).otherwise(F.lit("x"))
        table = table.withColumn("numbers", F.array(stop))
    else:
        table = table.union(table.limit(1) if bad == "repeated hour" else table.limit(1).withColumn("hour", F.lit(None).cast("timestamp_ntz")))
    with pytest.raises(Exception):
        series_files.publish(table, scratch_dir)
    assert rows(series_files.read_published(spark, scratch_dir)) == rows(made_up(spark, "a", 5))
    assert sorted(p for p in Path(scratch_dir).rglob("*") if p.is_file()) == before


def test_appending_is_refused(spark, scratch_dir):
    series_files.register(spark)
    with pytest.raises(Exception, match="overwrite"):
        made_up(spark, "a", 1).write.format("series_files").mode("append").save(scratch_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_city_series_equal_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert assert_same_rows(city_catalogue.city_series_files(spark, data_dir), data_dir, city_catalogue.CITY_SERIES_FILES_SQL) > 0
