"""Warping distance and normalised similarity over a table of series pairs.

Inputs are *standardised* series (see ``series.standardised``): one row per
series name with ``n``, ``z`` (array), ``sum_abs`` and ``min_abs``.  Series
are dealt to blocks; each series travels once to every block it has a partner
in, and all pairs of two blocks are compared in one place by the NumPy
kernel.  Everything else (baselines, score, clamping) is native column
arithmetic.

Score, for z-scored x (length n) and y (length m), D their warping distance
and B(., L) the distance to L zeros:

    score = 1 - D / (B(x, L) + B(y, L)),  clamped to [0, 1]

with ``L = max(n, m)`` (``baseline="max"``) or ``L = n + m`` (``"sum"``).
It is a similarity in [0, 1], not a signed correlation.
"""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warpscore.operators import warping
from warpscore.operators.pairs import compare_in_blocks, unordered_pairs
from warpscore.operators.series import standardised


def _distances(method: str, radius: int):
    """Warping distance of each pair (left, right) of two blocks, given the blocks' arrays by name."""
    kernels = {"exact": warping.dtw_exact, "approx": partial(warping.dtw_approx, radius=radius)}
    if method not in kernels:
        raise ValueError(f"unknown warping method {method!r}")
    kernel = kernels[method]

    def of(pairs: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        z = dict(zip(arrays["name"], arrays["z"]))
        found = pairs[pairs["left"].isin(z) & pairs["right"].isin(z)]
        distance = [kernel(z[a], z[b]) for a, b in zip(found["left"], found["right"])]
        return found[["left", "right"]].assign(distance=pd.Series(distance, index=found.index, dtype="float64"))

    return of


def materialise(series: DataFrame) -> DataFrame:
    """Checkpoint standardised series (one small row per series) to shared storage.

    The pair table, its size and both sides of every pair then read the
    stored arrays instead of re-running the aggregation behind them, and a
    lost executor during warping recomputes from the checkpoint rather than
    from the raw scan.
    """
    return series.checkpoint(eager=True)


def zero_distance(sum_abs: Column, min_abs: Column, n: Column, length: Column) -> Column:
    """Closed-form distance from a z-scored series to ``length`` zeros."""
    return sum_abs + (length - n) * min_abs


def warp_pairs(
    pairs: DataFrame, series: DataFrame, method: str = "exact", radius: int = 1, left: str = "left", right: str = "right"
) -> DataFrame:
    """``(left, right, distance)`` for the pairs whose two series both have a standardised array."""
    kind = pairs.schema[left].dataType.simpleString()
    named = pairs.select(F.col(left).alias("left"), F.col(right).alias("right"))
    usable = series.filter(F.size("z") > 0).select("name", "z")
    return compare_in_blocks(named, usable, _distances(method, radius), f"left {kind}, right {kind}, distance double")


def attach_statistics(pairs: DataFrame, series: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Add each side's length and baseline statistics; a series without points has length 0."""
    for side, end in ((left, "_l"), (right, "_r")):
        own = series.select(F.col("name").alias(side), *[F.col(c).alias(c + end) for c in ("n", "sum_abs", "min_abs")])
        pairs = pairs.join(own, on=side, how="left").withColumn("n" + end, F.coalesce("n" + end, F.lit(0)))
    return pairs


def score_column(baseline: str = "max") -> Column:
    """Similarity from ``distance`` and the per-side baseline statistics."""
    n_l, n_r = F.col("n_l"), F.col("n_r")
    if baseline == "max":
        length = F.greatest(n_l, n_r)
    elif baseline == "sum":
        length = n_l + n_r
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    bx = zero_distance(F.col("sum_abs_l"), F.col("min_abs_l"), n_l, length)
    by = zero_distance(F.col("sum_abs_r"), F.col("min_abs_r"), n_r, length)
    raw = 1 - F.try_divide(F.col("distance"), bx + by)
    clamped = F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)
    return F.when(F.col("distance").isNotNull() & ~F.isnan(raw), clamped)


def score_pairs(
    pairs: DataFrame,
    series: DataFrame,
    baseline: str = "max",
    method: str = "exact",
    radius: int = 1,
    left: str = "left",
    right: str = "right",
) -> DataFrame:
    """One row per pair: names, ``n_left``, ``n_right``, ``distance``, ``score``."""
    distances = warp_pairs(pairs, series, method, radius, left, right).select(
        F.col("left").alias(left), F.col("right").alias(right), F.when(~F.isnan("distance"), F.col("distance")).alias("distance")
    )
    warped = attach_statistics(pairs, series, left, right).join(distances, on=[left, right], how="left")
    extra = [c for c in pairs.columns if c not in (left, right)]
    return warped.select(
        *extra,
        F.col(left),
        F.col(right),
        F.col("n_l").cast("int").alias("n_left"),
        F.col("n_r").cast("int").alias("n_right"),
        "distance",
        score_column(baseline).alias("score"),
    )


def score_catalogue(
    long: DataFrame,
    name: str = "name",
    order: str = "bucket",
    value: str = "value",
    baseline: str = "max",
    method: str = "exact",
    radius: int = 1,
) -> DataFrame:
    """Score every unordered pair of series in a long table ``(name, order, value)``.

    Each series is standardised alone in ``order`` order (null and
    non-finite points dropped), checkpointed, paired with every other
    series (``left < right``) and scored.  Returns ``left``, ``right``,
    ``n_left``, ``n_right``, ``distance`` and ``score``.
    """
    renamed = long.select(F.col(name).alias("name"), F.col(order).alias("_order"), F.col(value).alias("_value"))
    series = materialise(standardised(renamed, "name", "_order", "_value"))
    return score_pairs(unordered_pairs(series, "name"), series, baseline=baseline, method=method, radius=radius)


# --- Equivalent SQL (DuckDB) builders ---


def standardised_sql(points: str = "points") -> str:
    """CTEs ``stats`` and ``series(name, n, z)`` over ``points(name, o, v)``.

    ``z`` is the series in ``o`` order, z-scored with the population
    deviation, and null for a constant or one-point series.
    """
    return f"""
stats AS (SELECT name, avg(v) AS mu, stddev_pop(v) AS sd, count(*) AS n FROM {points} GROUP BY name),
series AS (
    SELECT p.name, s.n, CASE WHEN s.sd > 0 THEN list((p.v - s.mu) / s.sd ORDER BY p.o) END AS z
    FROM {points} p JOIN stats s USING (name)
    GROUP BY p.name, s.n, s.sd
)"""


def warping_sql(pairs: str = "pairs", keyed: bool = False) -> str:
    """CTEs ``dp`` and ``warped(k, distance)``: exact warping distance for every
    row of ``pairs(k, x, y)`` whose two arrays are present.

    A recursive query over anti-diagonals: each step turns diagonal d - 1
    (``last``) and d - 2 (``before``) into diagonal d; lists are indexed by
    row + 1 and hold infinity outside the diagonal.  ``keyed`` keeps only the
    latest diagonal per pair (``USING KEY``), for long series; put the
    shorter series in ``x`` there, since lists are as long as ``x``.
    """
    head = "dp USING KEY (k) AS (" if keyed else "dp AS ("
    union = "UNION" if keyed else "UNION ALL"
    return f"""
{head}
    SELECT k, x, y, len(x) AS n, len(y) AS m, 0 AS d,
           list_transform(range(len(x) + 2), lambda i: CASE WHEN i = 0 THEN 0.0 ELSE 'infinity'::DOUBLE END) AS before,
           list_transform(range(len(x) + 2), lambda i: 'infinity'::DOUBLE) AS last
    FROM {pairs} WHERE x IS NOT NULL AND y IS NOT NULL
    {union}
    SELECT k, x, y, n, m, d + 1, last,
           list_transform(range(n + 2), lambda i: CASE
               WHEN i - 1 BETWEEN greatest(0, d - m + 1) AND least(n - 1, d)
               THEN abs(x[i] - y[d - i + 2]) + least(last[i], last[i + 1], before[i])
               ELSE 'infinity'::DOUBLE END)
    FROM dp WHERE d < n + m - 1
),
warped AS (SELECT k, last[n + 1] AS distance FROM dp WHERE d = n + m - 1)"""


def score_sql(baseline: str = "max") -> str:
    """Score expression over columns ``distance``, ``x`` and ``y`` (either order)."""
    length = "greatest(len(x), len(y))" if baseline == "max" else "(len(x) + len(y))"

    def zero(arr: str) -> str:
        return (f"(list_sum(list_transform({arr}, lambda v: abs(v))) + ({length} - len({arr})) * "
                f"list_min(list_transform({arr}, lambda v: abs(v))))")

    raw = f"(1 - distance / ({zero('x')} + {zero('y')}))"
    return f"CASE WHEN distance IS NULL THEN NULL ELSE greatest(0.0, least(1.0, {raw})) END"
