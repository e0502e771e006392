"""Comparing series on the hours that both have.

Each series is packed once as an array with one place per hour, empty where it
has no value.  Series are dealt to blocks, and the pairs of two blocks are
compared in one task with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warpscore.operators.pairs import compare_in_blocks

LEAST_HOURS = 30


def packed_hours(long: DataFrame, name: str = "name", hour: str = "hour", value: str = "value") -> DataFrame:
    """One row per series: its first hour (counted from 1970), and parallel arrays of hour offsets and values."""
    place = F.expr(f"timestampdiff(HOUR, timestamp_ntz'1970-01-01 00:00:00', {hour})")
    known = long.where(F.col(value).isNotNull() & ~F.isnan(value)).select(F.col(name).alias("name"), place.alias("at"), F.col(value).cast("double").alias("value"))
    return known.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("points")).select(
        "name", F.transform("points", lambda p: p["at"]).alias("at"), F.transform("points", lambda p: p["value"]).alias("values")
    )


def _shared(left: dict, right: dict, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Values of both series at the hours they share, the right one read ``shift`` hours later."""
    _, i, j = np.intersect1d(left["at"], right["at"] - shift, assume_unique=True, return_indices=True)
    return left["values"][i], right["values"][j]


def _varies(values: np.ndarray) -> bool:
    low, high = (values.min(), values.max()) if len(values) else (0.0, 0.0)
    return high - low > 1e-12 * max(abs(low), abs(high))


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    x, y = x - x.mean(), y - y.mean()
    return float(np.clip((x @ y) / np.sqrt((x @ x) * (y @ y)), -1.0, 1.0))


def rank_correlation(left: dict, right: dict) -> tuple[int, float | None]:
    """Shared hours, and the correlation of both sides' mean ranks among these hours."""
    ranks = [pd.Series(np.round(v, 9)).rank().to_numpy() for v in _shared(left, right)]
    usable = len(ranks[0]) > 1 and all(r.min() < r.max() for r in ranks)
    return len(ranks[0]), _pearson(*ranks) if usable else None


def _spectra(series: dict, size: int, base: int) -> tuple[np.ndarray, ...]:
    """Fourier transforms of the hours present, the standardised values and their squares."""
    if series.get("size") != (size, base):
        values = series["values"] - series["values"].mean()
        values = values / (np.abs(values).max() or 1.0)
        lines = np.zeros((3, size))
        lines[:, series["at"] - base] = np.ones_like(values), values, values**2
        series["spectra"], series["size"] = np.fft.rfft(lines), (size, base)
    return series["spectra"]


def best_shift(left: dict, right: dict, most: int) -> tuple[int | None, float | None, int | None, float | None]:
    """The shift, up to ``most`` hours either way, at which the right series follows the left one best.

    Returned are the shift, the correlation there, the hours it rests on, and
    the correlation without shift.  Sums for all shifts come from one product
    of spectra; shifts near the best, and those whose spread is too small for
    that, are then computed directly.
    """

    def direct(shift: int) -> tuple[float | None, int]:
        x, y = _shared(left, right, shift)
        return (_pearson(x, y) if len(x) >= LEAST_HOURS and _varies(x) and _varies(y) else None), len(x)

    base = int(min(left["at"][0], right["at"][0]))
    span = int(max(left["at"][-1], right["at"][-1])) - base + 1 + most
    size = 1 << span.bit_length()
    (ox, x, xx), (oy, y, yy) = _spectra(left, size, base), _spectra(right, size, base)
    shifts = np.arange(-most, most + 1)
    products = np.stack([ox.conj() * oy, x.conj() * oy, ox.conj() * y, xx.conj() * oy, ox.conj() * yy, x.conj() * y])
    n, sx, sy, sxx, syy, sxy = np.fft.irfft(products, size)[:, shifts]
    n = np.round(n)
    enough = n >= LEAST_HOURS
    with np.errstate(all="ignore"):
        spread = np.stack([sxx / n - (sx / n) ** 2, syy / n - (sy / n) ** 2])
        found = (sxy / n - sx * sy / n**2) / np.sqrt(spread[0] * spread[1])
    sure = enough & (spread > 1e-7).all(axis=0)
    top = found[sure].max(initial=-2.0)
    checked = [(int(k), *direct(int(k))) for k in shifts[(sure & (found > top - 1e-6)) | (enough & ~sure)]]
    counted = [c for c in checked if c[1] is not None]
    unshifted = direct(0)[0]
    if not counted:
        return None, None, None, unshifted
    highest = max(c[1] for c in counted)
    shift, correlation, hours = min((c for c in counted if c[1] >= highest - 5e-10), key=lambda c: (abs(c[0]), -c[0]))
    return shift, correlation, hours, unshifted


def compare_aligned(pairs: DataFrame, series: DataFrame, compare: Callable, empty: tuple, schema: str) -> DataFrame:
    """``compare(left, right)`` for every pair of names; ``empty`` where a side has no values.

    ``series`` come from :func:`packed_hours`; ``schema`` names the results.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def of(pairs: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        held = {n: {"at": np.asarray(a, np.int64), "values": np.asarray(v, np.float64)} for n, a, v in zip(arrays["name"], arrays["at"], arrays["values"])}
        rows = [(a, b, *(compare(held[a], held[b]) if a in held and b in held else empty)) for a, b in zip(pairs["left"], pairs["right"])]
        return pd.DataFrame(rows, columns=["left", "right", *names], dtype=object)

    return compare_in_blocks(pairs, series, of, f"left string, right string, {schema}")
