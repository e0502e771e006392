"""Numbers that must print as they were written."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from warpscore.functions.rounding import mean_to_cents
from warpscore.sources.json_envelope import envelope_rows
from warpscore.sources.series_text import format_series_line


def test_means_are_rounded_once(spark):
    groups = [["2.3449999999"] * 2, ["6.91", "6.92"], ["-6.91", "-6.92"], ["1.005"], ["0.1", "0.2", "0.3"], ["2.675", "2.675", "2.675"], ["1e3", ".5", "7"], ["0"], ["123456789.125"]]
    rows = spark.createDataFrame([(i, v) for i, g in enumerate(groups) for v in g], "i int, v string")
    found = {r.i: r.m for r in rows.groupBy("i").agg(mean_to_cents(F.col("v").cast("double")).alias("m")).collect()}
    expected = [float((sum(map(Decimal, g)) / len(g)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for g in groups]
    assert [found[i] for i in range(len(groups))] == expected
    huge = spark.createDataFrame([(1e25,), (3e25,)], "v double").agg(mean_to_cents("v").alias("m")).first().m
    assert huge == 2e25


def test_counts_print_as_whole_numbers(spark):
    line = spark.range(1).select(format_series_line(F.lit("k"), [F.lit(1.5)], F.lit(3), F.lit(0)).alias("line")).first().line
    assert line == "k\t1.50, 3, 0"


def test_json_numbers_keep_their_text(spark):
    # Documents made up for the test; the last three are not valid.
    bodies = [
        r'{"data": [[1.10, 1e5, -0, 12345678901234567.891, "7.50", "a, 12, \"3\", \\", true, null, [1.0, "2.0"], {"x": 3.00}], {"b\"1": 0.10, "c": "5"}], "n": 1.0}',
        '{"data": [[01]]}', '{"data": [[1.]]}', '{"data": [["a\x01"]]}',
    ]
    rows = envelope_rows(spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")).collect()
    values = {(r.doc_id, r.position, r.field): r.value for r in rows}
    first = ["1.10", "1e5", "-0", "12345678901234567.891", "7.50", 'a, 12, "3", \\', "true", None, '[1.0,"2.0"]', '{"x":3.00}']
    assert values == {(0, 0, f"_{i}"): v for i, v in enumerate(first, 1)} | {(0, 1, 'b"1'): "0.10", (0, 1, "c"): "5"}
