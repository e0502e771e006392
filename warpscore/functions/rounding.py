"""Exact means and half-away-from-zero rounding.

Published series print means with two decimals.  A double-precision average
of two-decimal readings can land a hair below a tie (2.675 is stored as
2.67499...), so the mean is taken in decimal arithmetic: readings are cast to
a fixed-scale decimal, summed exactly, divided once, and rounded with
``round``, which on decimals rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warpscore.functions.text import as_column

# Scale used to hold readings exactly; feeds write at most a few decimals.
READING_SCALE = 6


def exact_mean(value: Column | str, scale: int = 2, reading_scale: int = READING_SCALE) -> Column:
    """Aggregate: mean of the non-null values, exactly, rounded to ``scale`` places."""
    col = as_column(value).cast(f"decimal(24,{reading_scale})")
    total = F.sum(col)
    count = F.count(col)
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale).cast("double")


def mean_to_cents(value: Column | str) -> Column:
    """Aggregate: the exact mean of numbers read from text, rounded once to two places, halves away from zero.

    A double of up to fifteen digits casts to the decimal that was written.
    The sum is divided as whole numbers, so no earlier rounding can make a
    tie.  Sums beyond 19 digits fall back to doubles.
    """
    col = as_column(value)
    written = col.try_cast("decimal(28,14)")
    total = F.when(F.count(written) == F.count(col), F.try_sum(written)).try_cast("decimal(33,14)")
    count = F.count(col).cast("decimal(17,0)")
    doubled = F.abs(total) * F.lit(200).cast("decimal(3,0)") + count
    small = F.when(F.abs(total) < F.lit(1e14), doubled)
    cents = F.call_function("div", small, count * F.lit(2).cast("decimal(1,0)"))
    return F.coalesce(F.signum(total.cast("double")) * cents / F.lit(100.0), round_half_up(F.avg(col)))


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a computed double to ``scale`` places, halves away from zero.

    The value is scaled first, so a mean stored as 1.25499999... rounds to
    1.25 as its binary value says, while an exact tie such as 0.125 goes up.
    """
    factor = float(10 ** scale)
    return F.round(as_column(value) * F.lit(factor), 0) / F.lit(factor)


def exact_mean_sql(value: str) -> str:
    """DuckDB: exact mean of ``value`` rounded to cents, halves away from zero.

    Readings are summed as integer millionths and the quotient is rounded
    with integer arithmetic, so no floating-point step can move a tie.
    """
    total = f"sum(CAST(round({value} * 1000000) AS HUGEINT))"
    n = f"count({value})"
    return (f"CASE WHEN {n} > 0 THEN sign({total}) * ((2 * abs({total}) + 10000 * {n}) // (20000 * {n})) / 100.0 END")
