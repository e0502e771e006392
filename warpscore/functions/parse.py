"""Typed values from raw text, as native column expressions.

Raw feeds write times in several layouts and numbers as free text.  These
helpers turn text into typed columns without leaving the JVM.  A layout is a
strict regular expression plus a rewrite into ISO text; ``try_cast`` to
``TIMESTAMP_NTZ`` then validates the calendar, so impossible dates (February
30, hour 24, second 60) become null instead of raising, and the result is a
zone-free wall-clock time whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from warpscore.functions.text import as_column


@dataclass(frozen=True)
class WallClock:
    """One textual time layout.

    ``pattern`` must match the whole text; ``iso`` rewrites a match into ISO
    text (``$n`` are regex groups) that Spark's cast reads and validates.
    For 12-hour clocks, ``meridiem_hour`` gives the 1-based character
    position of the two-digit hour; the ISO text then carries hour 00 and
    the hour is added back after the AM/PM rule.
    """

    name: str
    pattern: str
    iso: str = ""
    meridiem_hour: int = 0


# Layouts seen in the city feeds, named by their Java-style pattern.
ISO_SPACE = WallClock("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
ISO_SPACE_FRACTION = WallClock("yyyy-MM-dd HH:mm:ss[.S+]", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
ISO_T_MILLIS = WallClock("yyyy-MM-ddTHH:mm:ss.SSS", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$")
US_24H = WallClock("MM/dd/yyyy HH:mm:ss", r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$", "$3-$1-$2 $4")
US_SHORT_24H = WallClock("M/d/yyyy HH:mm:ss", r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}:\d{2}:\d{2})$", "$3-$1-$2 $4")
US_12H = WallClock(
    "MM/dd/yyyy hh:mm:ss a", r"^(\d{2})/(\d{2})/(\d{4}) (\d{2})(:\d{2}:\d{2}) (AM|PM)$", "$3-$1-$2 00$5", meridiem_hour=12
)
US_DATE = WallClock("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2")
US_DATE_SHORT_TIME = WallClock("MM/dd/yyyy H:mm", r"^(\d{2})/(\d{2})/(\d{4}) (\d{1,2}):(\d{2})$", "$3-$1-$2 $4:$5:00")
COMPACT_DATE = WallClock("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
COMPACT_DATE_HOUR = WallClock("yyyyMMddHH", r"^(\d{4})(\d{2})(\d{2})(\d{2})$", "$1-$2-$3 $4:00:00")
COMPACT_MINUTE = WallClock("yyyyMMddHHmm", r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})$", "$1-$2-$3 $4:$5:00")
HOUR_KEY = WallClock("yyyy-MM-dd HH", r"^(\d{4}-\d{2}-\d{2}) (\d{2})$", "$1 $2:00:00")
DAY_KEY = WallClock("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$")

# The pickup-time layouts of the taxi files.
TAXI_TIME_LAYOUTS = (ISO_SPACE, US_24H, ISO_T_MILLIS)
# The start-time layouts of the bike-share files (2016 and 2017 styles).
BIKE_TIME_LAYOUTS = (US_SHORT_24H, ISO_SPACE_FRACTION)
# The creation-time layouts of the 311 extracts.
REQUEST_TIME_LAYOUTS = (US_12H, ISO_T_MILLIS)


def _parse_one(text: Column, layout: WallClock) -> Column:
    iso = F.regexp_replace(text, layout.pattern, layout.iso) if layout.iso else text
    stamp = iso.try_cast("timestamp_ntz")
    if layout.meridiem_hour:
        # A 12-hour clock runs 12, 1, ..., 11; anything else is not a time.
        hour = F.substring(text, layout.meridiem_hour, 2).try_cast("int")
        shift = (hour % 12) + F.when(text.endswith("PM"), 12).otherwise(0)
        stamp = F.when((hour >= 1) & (hour <= 12), F.timestamp_add("HOUR", shift, stamp))
    return F.when(text.rlike(layout.pattern), stamp)


def parse_wallclock(text: Column | str, layouts: Sequence[WallClock]) -> Column:
    """Read ``text`` with the first layout that matches; null when none does."""
    col = as_column(text)
    parsed = [_parse_one(col, layout) for layout in layouts]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_date(text: Column | str, layouts: Sequence[WallClock] = (US_DATE,)) -> Column:
    """Read a calendar date; null for blank, malformed or impossible dates."""
    return parse_wallclock(text, layouts).cast("date")


# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  'NaN', 'inf', '', '.',
# 'n/a' and '-' are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def finite_number(text: Column | str) -> Column:
    """Parse text as a double, or null unless it is a finite decimal number."""
    col = as_column(text)
    value = col.try_cast("double")
    return F.when(col.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def integer_or_null(text: Column | str) -> Column:
    """Parse text as a 32-bit integer; null for anything else."""
    col = as_column(text)
    return F.when(col.rlike(r"^[+-]?\d+$"), col.try_cast("int"))


def long_or_null(text: Column | str) -> Column:
    """Parse text as a 64-bit integer; null for anything else."""
    col = as_column(text)
    return F.when(col.rlike(r"^[+-]?\d+$"), col.try_cast("bigint"))
