"""What held at given moments, looked up on a long time line.

A time line is cut into days.  Within a day, moments and changes are ordered
together; what a day ends with is carried into all later days.  So a state of
any age is found, no moment meets more than its own day, and a hot key is
spread over its days.

Moments are looked up once each, however many rows share one; callers join the
result back on the moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _line(moments: DataFrame, changes: DataFrame, by: list[str], at: str, columns: Sequence[str]) -> DataFrame:
    """Moments and changes in one table, with their day and whether a row asks."""
    asked = moments.select(*by, at).where(F.col(at).isNotNull()).distinct().withColumn("_asks", F.lit(True))
    told = changes.select(*by, at, *columns).where(F.col(at).isNotNull()).withColumn("_asks", F.lit(False))
    return told.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.col(at).cast("date"))


def _upto(by: list[str], at: str) -> Window:
    """The rows of a day up to a moment; changes at the very moment count."""
    return Window.partitionBy(*by, "_day").orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(by: list[str]) -> Window:
    return Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)


def _with_days(line: DataFrame, days: DataFrame, by: list[str]) -> DataFrame:
    """Join one row per key and day; null keys are keys too."""
    own = days.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_day").alias("_own_day"), *[c for c in days.columns if c not in (*by, "_day")])
    same: Column = F.col("_day") == F.col("_own_day")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return line.join(own, same, "left").drop("_own_day", *[f"_{c}" for c in by])


def latest_before(moments: DataFrame, readings: DataFrame, values: Sequence[str], at: str, by: Sequence[str] = ()) -> DataFrame:
    """For each distinct moment, every value's latest reading at or before it, however old.

    ``readings`` hold one row per key and time; a null value is no reading.
    Returned are the keys, the moment, and for each value ``v`` the reading
    ``v`` and its time ``v_at``, both null if there was none.
    """
    by = list(by)
    packed = readings.select(*by, at, *[F.when(F.col(v).isNotNull(), F.struct(F.col(at).alias("at"), F.col(v).alias("value"))).alias(v) for v in values])
    line = _line(moments, packed, by, at, values)
    ends = line.groupBy(*by, "_day").agg(*[F.max(v).alias(v) for v in values])
    carried = ends.select(*by, "_day", *[F.last(v, ignorenulls=True).over(_before(by)).alias(f"_{v}") for v in values])
    own = line.select(*by, at, "_day", "_asks", *[F.last(v, ignorenulls=True).over(_upto(by, at)).alias(v) for v in values]).where("_asks")
    found = _with_days(own, carried, by)
    latest = {v: F.coalesce(F.col(v), F.col(f"_{v}")) for v in values}
    return found.select(*by, at, *[column for v in values for column in (latest[v]["value"].alias(v), latest[v]["at"].alias(f"{v}_at"))])


def totals_at(moments: DataFrame, changes: DataFrame, amounts: Sequence[str], at: str, by: Sequence[str] = ()) -> DataFrame:
    """For each distinct moment, the sum of each amount over all changes at or before it; 0 if there were none.

    What is open at a moment is counted by a change of +1 where it opens and
    -1 where it closes, so no moment meets the open things one by one.
    """
    by = list(by)
    summed = changes.groupBy(*by, at).agg(*[F.sum(a).alias(a) for a in amounts])
    line = _line(moments, summed, by, at, amounts)
    ends = line.groupBy(*by, "_day").agg(*[F.sum(a).alias(a) for a in amounts])
    carried = ends.select(*by, "_day", *[F.sum(a).over(_before(by)).alias(f"_{a}") for a in amounts])
    own = line.select(*by, at, "_day", "_asks", *[F.sum(a).over(_upto(by, at)).alias(a) for a in amounts]).where("_asks")
    found = _with_days(own, carried, by)
    return found.select(*by, at, *[(F.coalesce(a, F.lit(0)) + F.coalesce(f"_{a}", F.lit(0))).alias(a) for a in amounts])


def covered_days(spans: DataFrame, start: str, end: str, by: Sequence[str]) -> DataFrame:
    """The time that each key's spans cover together, as spans without overlap, cut at midnight.

    A span holds its start and not its end.  Overlaps are merged within a day,
    so no task orders more than one key's day.
    """
    keys = list(by)
    days = F.explode(F.sequence(F.col(start).cast("date"), (F.col(end) - F.expr("interval 1 microsecond")).cast("date")))
    cut = spans.where(F.col(start) < F.col(end)).select(*keys, start, end, days.alias("_day"))
    midnight = F.col("_day").cast("timestamp_ntz")
    cut = cut.withColumns({start: F.greatest(start, midnight), end: F.least(F.col(end), F.date_add("_day", 1).cast("timestamp_ntz"))})
    order = Window.partitionBy(*keys, "_day").orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = cut.withColumn("_opens", (reached.isNull() | (reached < F.col(start))).cast("int"))
    numbered = opens.withColumn("_part", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_day", "_part").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_day", "_part")
