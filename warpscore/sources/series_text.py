"""The published text series format: ``key<TAB>v1, v2, ...`` per line.

Hourly files key lines by ``yyyy-MM-dd HH``; a reject bucket keyed ``0`` may
lead the file.  Reading gives one row per line and value position, so each
measure becomes its own series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.parse import HOUR_KEY, finite_number, parse_wallclock
from warpscore.functions.rounding import round_half_up


def parse_series_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Rows ``(hour, measure, value)`` from text lines; reject keys and non-numbers dropped."""
    parts = lines.select(F.split(F.col(text), "\t", 2).alias("kv"))
    keyed = parts.select(
        parse_wallclock(F.try_element_at("kv", F.lit(1)), [HOUR_KEY]).alias("hour"),
        F.split(F.try_element_at("kv", F.lit(2)), ",").alias("values"),
    ).filter(F.col("hour").isNotNull() & F.col("values").isNotNull())
    long = keyed.select("hour", F.posexplode("values").alias("measure", "raw"))
    return long.select(
        "hour", F.col("measure").cast("int"), finite_number(F.trim(F.col("raw"))).alias("value")
    ).filter(F.col("value").isNotNull())


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text series files."""
    return parse_series_lines(spark.read.text(path))


def write_series_text(lines: DataFrame, path: str, order: str = "hour", text: str = "line") -> None:
    """Write lines as text, globally ordered by ``order`` across the part files."""
    lines.repartitionByRange(order).sortWithinPartitions(order).select(text).write.mode("overwrite").text(path)


def format_series_line(key: Column, means: list[Column], *counts: Column) -> Column:
    """``key<TAB>m1, m2, ..., c1, ...`` with means at two decimals, halves up, and counts as whole numbers."""
    parts = [F.format_string("%.2f", round_half_up(m, 2)) for m in means]
    parts += [c.cast("bigint").cast("string") for c in counts]
    return F.concat(key, F.lit("\t"), F.concat_ws(", ", *parts))
