"""Rank correlations and best shifts against direct sums over shared hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from warpscore.operators import aligned


def series(values: dict) -> dict:
    at = np.array(sorted(values), np.int64)
    return {"at": at, "values": np.array([values[i] for i in at], float)}


def plain_shift(left: dict, right: dict, most: int):
    found = {}
    for k in range(-most, most + 1):
        shared = [t for t in left if t + k in right]
        x, y = np.array([left[t] for t in shared]), np.array([right[t + k] for t in shared])
        if len(shared) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
            found[k] = np.corrcoef(x, y)[0, 1], len(shared)
    if not found:
        return None, None, None, None
    top = max(r for r, _ in found.values())
    k = min((k for k, (r, _) in found.items() if r > top - 5e-10), key=lambda k: (abs(k), -k))
    return k, *found[k], found.get(0, (None,))[0]


def test_best_shift_equals_direct_sums():
    rng = np.random.default_rng(1)
    base = np.cumsum(rng.standard_normal(3000))
    cases = [({t: base[t] for t in range(3000)}, {t + 17: 5 * base[t] + 1000 for t in range(3000) if t % 7})]
    cases.append(({t: float(t % 24 == 3) for t in range(900)}, {t: float(t % 24 == 5) for t in range(100, 800)}))
    cases.append(({t: float(t == 40) for t in range(200)}, {t: float(t % 2) for t in range(150, 400)}))
    cases.append(({t: 1.0 for t in range(100)}, {t: float(t) for t in range(100)}))
    cases.append(({t: float(t) for t in range(20)}, {t: float(t) for t in range(20)}))
    cases += [({t: float(rng.poisson(0.05)) for t in range(0, 700, 2)}, {t: float(rng.integers(3)) for t in range(300, 900, 3)}) for _ in range(5)]
    for left, right in cases:
        found, expected = aligned.best_shift(series(left), series(right), 60), plain_shift(left, right, 60)
        assert found[0] == expected[0] and found[2] == expected[2]
        assert [found[1], found[3]] == pytest.approx([expected[1], expected[3]], abs=1e-9)
    assert aligned.best_shift(series(cases[0][0]), series(cases[0][1]), 60)[0] == 17


def test_ranks_share_ties_and_skip_missing_hours(spark):
    rng = np.random.default_rng(2)
    rows = [(name, int(t), float(rng.integers(6)) if name != "flat" else 1.0) for name in ("a", "b", "flat") for t in rng.choice(500, 300, replace=False)]
    long = spark.createDataFrame(rows, "name string, t int, value double").selectExpr("name", "timestampadd(HOUR, t, timestamp_ntz'2016-01-01 00:00:00') AS hour", "value")
    pairs = spark.createDataFrame([("a", "b"), ("a", "flat"), ("a", "none")], "left string, right string")
    found = aligned.compare_aligned(pairs, aligned.packed_hours(long), aligned.rank_correlation, (0, None), "hours long, rank_correlation double")
    wide = pd.DataFrame(rows, columns=["name", "t", "value"]).pivot(index="t", columns="name", values="value")
    both = wide[["a", "b"]].dropna()
    got = {r.right: (r.hours, r.rank_correlation) for r in found.collect()}
    assert got["b"][0] == len(both) and got["b"][1] == pytest.approx(both.rank().corr().iloc[0, 1])
    assert got["flat"] == (len(wide[["a", "flat"]].dropna()), None) and got["none"] == (0, None)
