"""Series as tables: standardise, scale and pack.

A *long series* table has one row per series key and bucket with a numeric
``value``.  Work per series is bounded by its number of buckets (hours in the
covered span, days, years), never by the raw row count: series are built from
aggregates, so a hot key in the raw data is already reduced to one row per
bucket before any of these steps run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def clean_points(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop null and non-finite points; they carry no position in a series."""
    v = F.col(value)
    return df.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def series_stats(df: DataFrame, keys: str | Sequence[str], value: str = "value") -> DataFrame:
    """One row per series: n, mean and population standard deviation."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("sd"),
    )


def zscore(df: DataFrame, keys: str | Sequence[str], value: str = "value", out: str = "z") -> DataFrame:
    """Add ``(value - mean) / sd`` per series, with the population deviation.

    Null when the deviation is zero (constant or one-point series).  The
    statistics are one row per series and join back on the series key.
    """
    keys = _keys(keys)
    stats = series_stats(df, keys, value).select(*keys, "mean", "sd")
    joined = df.join(stats, on=keys, how="left")
    z = F.when(F.col("sd") > 0, (F.col(value) - F.col("mean")) / F.col("sd"))
    return joined.withColumn(out, z).drop("mean", "sd")


def scale_unit(df: DataFrame, keys: str | Sequence[str], value: str = "value", out: str = "scaled") -> DataFrame:
    """Scale per series: ``(x - lo) / (hi - lo)`` when lo < 0, otherwise ``x / hi``.

    Null where the divisor is zero.
    """
    keys = _keys(keys)
    bounds = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = df.join(bounds, on=keys, how="left")
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col(value)
    scaled = F.when(lo < 0, F.try_divide(x - lo, hi - lo)).otherwise(F.try_divide(x, hi))
    return joined.withColumn(out, scaled).drop("_lo", "_hi")


def pack(df: DataFrame, keys: str | Sequence[str], order: str, value: str = "value",
         order_out: str | None = None) -> DataFrame:
    """One row per series: ``n``, the ``order`` values ascending (as ``order_out``),
    and ``values`` in that order."""
    keys = _keys(keys)
    packed = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).cast("double").alias("v")))).alias("_pts")
    )
    return packed.select(
        *keys,
        F.size("_pts").cast("int").alias("n"),
        F.transform("_pts", lambda p: p["o"]).alias(order_out or order + "s"),
        F.transform("_pts", lambda p: p["v"]).alias("values"),
    )


def standardised(df: DataFrame, keys: str | Sequence[str], order: str, value: str = "value") -> DataFrame:
    """Pack each series and z-score it in the same pass, ready for warping.

    Output per series: ``n``, ``z`` (array, null for constant or one-point
    series), ``sum_abs`` and ``min_abs`` of ``z`` (for the zero baselines).
    One shuffle: points are grouped once; mean and population deviation are
    aggregated in the same pass (a constant series has deviation exactly 0)
    and applied to the packed array with a higher-order function.
    """
    keys = _keys(keys)
    pts = clean_points(df.select(*keys, F.col(order), F.col(value).cast("double").alias("_v")), "_v")
    packed = pts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col("_v").alias("v")))).alias("_pts"),
        F.avg("_v").alias("_mean"),
        F.stddev_pop("_v").alias("_sd"),
    )
    z = F.when(F.col("_sd") > 0, F.transform("_pts", lambda p: (p["v"] - F.col("_mean")) / F.col("_sd")))
    step = packed.select(*keys, F.size("_pts").cast("int").alias("n"), z.alias("z"))
    return step.select(
        *keys,
        "n",
        "z",
        F.aggregate("z", F.lit(0.0), lambda acc, v: acc + F.abs(v)).alias("sum_abs"),
        F.array_min(F.transform("z", lambda v: F.abs(v))).alias("min_abs"),
    )
