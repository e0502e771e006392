"""Relational operators on small made-up tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from warpscore.functions.text import classify_keywords, contains_ci, decode_codes
from warpscore.operators import series as ser
from warpscore.operators.pairs import cross_pairs, unordered_pairs
from warpscore.operators.profile import null_profile
from warpscore.plans.crime import top_by_count
from warpscore.plans.poverty import entity_period_panel, rate_join
from warpscore.plans.requests import CATEGORY_RULES


def test_rate_join_matches_by_key(spark):
    part = spark.createDataFrame([("A", 2011, 5), ("B", 2011, 1), ("C", 2011, 3)], "b string, y int, poor long")
    total = spark.createDataFrame([("A", 2011, 10), ("B", 2011, 0), ("D", 2011, 4)], "b string, y int, persons long")
    got = {(r["b"], r["y"]): r["rate"] for r in rate_join(part, total, ["b", "y"], "poor", "persons", "rate").collect()}
    assert got == {("A", 2011): 50.0, ("B", 2011): None, ("C", 2011): None, ("D", 2011): None}


def test_codes_keywords_and_case(spark):
    df = spark.createDataFrame([(1,), (5,), (9,), (None,)], "code int")
    names = [r["n"] for r in df.select(decode_codes("code", {1: "BRONX", 5: "STATEN ISLAND"}).alias("n")).collect()]
    assert names == ["BRONX", "STATEN ISLAND", None, None]
    # Made-up complaint texts: overlapping rules, padding, case and a null.
    texts = spark.createDataFrame([("School noise",), ("Theater Complaint",), ("  HEAT/HOT WATER ",), ("Lead",), ("Other",), (None,)], "t string")
    labels = [r["c"] for r in texts.select(classify_keywords("t", CATEGORY_RULES).alias("c")).collect()]
    assert labels == ["noise", "heat_water", "heat_water", "lead", None, None]
    kept = texts.filter(contains_ci("t", "NOISE")).count()
    assert kept == 1 and texts.filter(contains_ci("t", "")).count() == 6


def test_scale_unit_branches(spark):
    df = spark.createDataFrame([("neg", 1, -2.0), ("neg", 2, 0.0), ("neg", 3, 2.0), ("pos", 1, 1.0), ("pos", 2, 4.0), ("zero", 1, 0.0)], "k string, t int, v double")
    got = {(r["k"], r["t"]): r["scaled"] for r in ser.scale_unit(df, "k", "v").collect()}
    assert got[("neg", 1)] == 0.0 and got[("neg", 2)] == 0.5 and got[("neg", 3)] == 1.0
    assert got[("pos", 1)] == 0.25 and got[("pos", 2)] == 1.0
    assert got[("zero", 1)] is None


def test_zscore_laws_and_pack_order(spark):
    rows = [("a", d, float(v)) for d, v in [(3, 5), (1, 1), (2, 3)]] + [("b", 1, 7.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    shifted = df.withColumn("v", F.col("v") * 3 + 10)
    z1 = {(r["k"], r["t"]): r["z"] for r in ser.zscore(df, "k", "v").collect()}
    z2 = {(r["k"], r["t"]): r["z"] for r in ser.zscore(shifted, "k", "v").collect()}
    assert z1[("b", 1)] is None
    for key in z1:
        assert z1[key] == pytest.approx(z2[key]) if z1[key] is not None else z2[key] is None
    assert sum(z1[("a", t)] for t in (1, 2, 3)) == pytest.approx(0.0)
    packed = {r["k"]: (r["ts"], r["values"]) for r in ser.pack(df.repartition(3), "k", "t", "v").collect()}
    assert packed["a"] == ([1, 2, 3], [1.0, 3.0, 5.0])
    std = {r["name"]: r for r in ser.standardised(df.withColumnRenamed("k", "name"), "name", "t", "v").collect()}
    assert std["b"]["z"] is None and std["a"]["n"] == 3
    assert std["a"]["z"] == pytest.approx([z1[("a", t)] for t in (1, 2, 3)])


def test_pairs_without_cartesian_plans(spark):
    names = spark.createDataFrame([("c",), ("a",), ("b",), ("a",), (None,)], "name string")
    assert sorted(tuple(r) for r in unordered_pairs(names).collect()) == [("a", "b"), ("a", "c"), ("b", "c")]
    left = spark.createDataFrame([("x",), ("y",)], "left string")
    right = spark.createDataFrame([("p",), ("q",), ("r",)], "right string")
    assert len(cross_pairs(left, right).collect()) == 6
    plan = unordered_pairs(names)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_k_ties_and_panel(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, 1)], "day int, complaints long")
    assert [tuple(r) for r in top_by_count(df, "complaints", ["day"], 3).collect()] == [(1, 2, 7), (2, 3, 7), (3, 1, 5)]
    rates = spark.createDataFrame([("A", 2011, 1.0), ("A", 2012, 2.0), (None, 2011, 3.0)], "b string, y int, r double")
    panel = {r["b"]: (r["rate_2011"], r["rate_2012"]) for r in entity_period_panel(rates, "b", "y", "r", [2011, 2012], "rate_").collect()}
    assert panel == {"A": (1.0, 2.0), None: (3.0, None)}


def test_null_profile_counts_present_values(spark):
    # Made-up rows: an empty string and a sentinel count as present.
    df = spark.createDataFrame([("", 999.9), (None, 1.0), ("x", None)], "s string, v double")
    got = [tuple(r) for r in null_profile(df).collect()]
    assert got == [(1, "s", 1, 2), (2, "v", 1, 2)]


def test_constant_series_of_fractions_has_no_z(spark):
    # Made-up series: 0.1 repeated is constant although its float sum is not 0.3.
    df = spark.createDataFrame([("c", t, 0.1) for t in range(3)] + [("v", t, float(t)) for t in range(3)], "name string, t int, v double")
    got = {r["name"]: r for r in ser.standardised(df, "name", "t", "v").collect()}
    assert got["c"]["z"] is None and got["c"]["n"] == 3
    assert got["v"]["z"] == pytest.approx([-1.224744871391589, 0.0, 1.224744871391589])
