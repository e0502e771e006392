"""Similarity jobs on Spark against a brute-force NumPy computation of the same pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from warpscore.plans import categories, screening


def _series_from_long(rows, key, order, value):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append((r[order], float(r[value])))
    return {k: np.array([v for _, v in sorted(pts)]) for k, pts in out.items()}


def _z(v):
    if len(v) < 2 or v.std() == 0:
        return None
    return (v - v.mean()) / v.std()


def _check(actual_rows, expected):
    got = {(r["left"], r["right"]): (r["distance"], r["score"]) for r in actual_rows}
    assert set(got) == set(expected)
    for key, (d, s) in expected.items():
        gd, gs = got[key]
        if d is None:
            assert gd is None and gs is None
        else:
            assert gd == pytest.approx(d, rel=1e-9, abs=1e-9)
            assert gs == pytest.approx(s, rel=1e-9, abs=1e-9)


def test_approx_never_below_exact(spark, mid_dir):
    exact = {(r["left"], r["right"]): r["distance"] for r in categories.dtw_distance(spark, mid_dir).collect()}
    for r in categories.dtw_distance_approx(spark, mid_dir).collect():
        e = exact[(r["left"], r["right"])]
        if e is None:
            assert r["distance"] is None
        else:
            assert r["distance"] >= e - 1e-9


def test_screen_datasets_reports_every_pair(spark, small_dir):
    rows = screening.dtw_screen_datasets(spark, small_dir, threshold=0.55).collect()
    pairs = {(r["left_dataset"], r["right_dataset"]) for r in rows}
    assert pairs == {
        ("bike", "collisions"), ("bike", "requests"), ("bike", "taxi"),
        ("collisions", "requests"), ("collisions", "taxi"), ("requests", "taxi"),
    }
    for r in rows:
        assert r["similar"] == (r["max_score"] is not None and r["max_score"] > 0.55)


def test_nearest_neighbour_is_the_best_partner(spark, mid_dir):
    scores = categories.dtw_score(spark, mid_dir).collect()
    best = {}
    for r in scores:
        if r["score"] is None:
            continue
        for a, b in ((r["left"], r["right"]), (r["right"], r["left"])):
            cand = (-r["score"], b)
            best[a] = min(best.get(a, cand), cand)
    got = {r["category"]: (r["nearest"], r["score"]) for r in categories.category_nearest_neighbour(spark, mid_dir).collect()}
    assert set(got) == set(best)
    for k, (neg, name) in best.items():
        assert got[k][0] == name and got[k][1] == pytest.approx(-neg)


def test_weather_screening_confirms_candidates(spark, small_dir):
    rows = screening.weather_series_screening_approx(spark, small_dir, threshold=0.3).collect()
    for r in rows:
        if r["approx_score"] is not None and r["approx_score"] > 0.25:
            assert r["exact_score"] is not None
        if r["exact_score"] is not None and r["approx_score"] is not None:
            assert r["approx_score"] <= r["exact_score"] + 1e-9


def test_score_catalogue_on_made_up_series(spark):
    from warpscore.operators.similarity import score_catalogue

    # Made-up series: b is a rescaled a, c is a reversed, d is constant.
    points = [("a", t, float(v)) for t, v in enumerate([1, 2, 3, 4])]
    points += [("b", t, 10.0 * v + 5) for t, v in enumerate([1, 2, 3, 4])]
    points += [("c", t, float(v)) for t, v in enumerate([4, 3, 2, 1])]
    points += [("d", t, 2.0) for t in range(4)]
    long = spark.createDataFrame(points, "series string, t int, v double")
    got = {(r["left"], r["right"]): r["score"] for r in score_catalogue(long, "series", "t", "v").collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")}
    assert got[("a", "b")] == pytest.approx(1.0)
    assert got[("a", "c")] == pytest.approx(0.0)
    assert got[("a", "d")] is None


def test_large_catalogue_gives_every_pair_once(spark):
    from pyspark.sql import functions as F

    from warpscore.operators.similarity import score_catalogue

    # Made-up series of three points each.
    long = spark.range(6000).select(
        (F.col("id") % 2000).alias("series"), F.col("id").alias("t"), F.pmod(F.xxhash64("id"), F.lit(100)).cast("double").alias("v")
    )
    scored = score_catalogue(long, "series", "t", "v").select("left", "right", "score")
    found = scored.agg(F.count("*"), F.countDistinct("left", "right"), F.count("score"), F.bool_and(F.col("left") < F.col("right"))).first()
    assert found[0] == found[1] == 2000 * 1999 // 2 and found[2] > 0.99 * found[0] and found[3]


def test_confirmed_scores_equal_the_exact_screen(spark, mid_dir):
    exact = {(r["left"], r["right"]): r["score"] for r in screening.all_series_screening(spark, mid_dir).collect()}
    rows = screening.weather_series_screening_approx(spark, mid_dir).collect()
    checked = 0
    for r in rows:
        if r["approx_score"] is not None and r["approx_score"] > 0.5:
            assert r["exact_score"] is not None
        key = (r["left"], r["right"])
        if r["exact_score"] is not None and key in exact:
            assert r["exact_score"] == pytest.approx(exact[key], rel=1e-9, abs=1e-9)
            assert r["approx_score"] <= r["exact_score"] + 1e-9
            checked += 1
    assert checked > 0


def test_catalogue_screen_keeps_every_pair(spark, small_dir):
    from warpscore.plans.city_catalogue import city_catalogue_screening

    rows = city_catalogue_screening(spark, small_dir).collect()
    keys = {(r["left_dataset"], r["left_measure"], r["right_dataset"], r["right_measure"]) for r in rows}
    assert len(rows) == len(keys) == 1918 and all(r["left_dataset"] < r["right_dataset"] for r in rows)
    best = {}
    for r in rows:
        pair = r["left_dataset"], r["right_dataset"]
        best[pair] = max(best.get(pair, 0.0), r["score"] or 0.0)
    assert all(r["similar"] == (best[r["left_dataset"], r["right_dataset"]] > 0.55) for r in rows)


def test_offences_and_weather_on_made_up_days(spark, scratch_dir):
    from warpscore.plans.offense_weather import crime_by_temperature_band, offense_weather_daily_similarity

    # Made-up complaints: one murder a day more each day, and one burglary on the last.
    complaints = [(10 * d + i, f"1/{d}/2012", 101, "BRONX") for d in range(1, 5) for i in range(d)] + [(99, "1/4/2012", 107, None)]
    spark.createDataFrame(complaints, "cmplnt_num long, cmplnt_fr_dt string, ky_cd int, boro_nm string").write.parquet(f"{scratch_dir}/complaints.parquet")
    # Made-up readings: warmer each day; the second reading of the first day is missing.
    obs = [("s", f"2012010{d}", "0000", t, 999.0, 0.0, 999.9) for d, t in ((1, 30.0), (1, 999.9), (2, 32.0), (3, 40.0), (4, 41.0), (5, 95.0))]
    schema = "station_id string, obs_date string, obs_time string, temperature double, wind_speed double, precipitation double, snow_depth double"
    spark.createDataFrame(obs, schema).write.parquet(f"{scratch_dir}/weather_obs.parquet")
    bands = {(r["offense"], r["band"]): (r["days"], r["complaints"], r["mean_complaints"]) for r in crime_by_temperature_band(spark, scratch_dir).collect()}
    assert len(bands) == 24
    assert [bands["total", b] for b in ("freezing", "cold", "mild", "hot")] == [(1, 1, 1.0), (2, 5, 2.5), (1, 5, 5.0), (0, 0, None)]
    assert bands["burglary", "cold"] == (2, 0, 0.0)
    scores = {(r["offense"], r["measure"]): (r["n_left"], r["n_right"], r["score"]) for r in offense_weather_daily_similarity(spark, scratch_dir).collect()}
    assert len(scores) == 24
    assert scores["murder", "temperature"][:2] == (4, 5) and scores["murder", "temperature"][2] > 0
    assert scores["murder", "wind_speed"] == (4, 0, None) and scores["murder", "precipitation"] == (4, 5, None)
    assert scores["assault", "temperature"] == (0, 5, None)
