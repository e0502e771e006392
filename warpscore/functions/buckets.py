"""Time buckets on wall-clock timestamps.

Buckets are built from the timestamp's own fields, so they are the same in
every session time zone and an hour can never move across a daylight-saving
change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warpscore.functions.text import as_column


def hour_bucket(ts: Column | str) -> Column:
    """The wall-clock hour holding ``ts``, as ``TIMESTAMP_NTZ``."""
    t = as_column(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_bucket(ts: Column | str) -> Column:
    """The calendar day holding ``ts``."""
    return as_column(ts).cast("date")
