"""Null profiles: null and non-null counts for every column in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_position`` (1-based), ``column_name``,
    ``null_count`` and ``non_null_count``.

    A single aggregate counts every column at once (partial counts are
    combined across tasks), and the one-row result is unpivoted.  Only SQL
    null counts as missing: empty strings and sentinels are present.
    """
    names = df.columns
    counts = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(names)]
    row = df.agg(*counts)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("present"))
        for i, c in enumerate(names)
    ])
    exploded = row.select("_rows", F.explode(entries).alias("e"))
    return exploded.select(
        F.col("e.column_position").cast("int").alias("column_position"),
        F.col("e.column_name").alias("column_name"),
        (F.col("_rows") - F.col("e.present")).cast("bigint").alias("null_count"),
        F.col("e.present").cast("bigint").alias("non_null_count"),
    )


def null_report_lines(profile: DataFrame) -> DataFrame:
    """One readable sentence per column, keyed by its position."""
    line = F.format_string(
        "%s has %d null values and %d non-null values", F.col("column_name"), F.col("null_count"), F.col("non_null_count")
    )
    return profile.select("column_position", line.alias("line"))
