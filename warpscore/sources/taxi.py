"""Raw taxi trip lines: records, layouts and reject reasons.

Taxi files arrive as raw CSV lines (unquoted fields).  The layout drifted
over time, and the pickup date decides which one a line uses:

- 2014: 14 fields; fare at -6, tip at -3, toll at -2.
- January 2015 to September 2016: 15 fields; fare -7, tip -4, toll -3.
- October to December 2016: 19 fields; fare -9, tip -6, toll -5, and the
  pickup zone moves from field 5 to field 7.

Every layout has vendor at 0, pickup time at 1, dropoff time at 2,
passengers at 3 and distance in miles at 4.  Lines can carry NUL
characters, repeated header lines and blanks; some rows are delivered twice
(same file, line number and text) and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warpscore.functions.parse import TAXI_TIME_LAYOUTS, finite_number, parse_wallclock
from warpscore.functions.text import field, field_by_period, strip_nul

# Header lines of the trip files contain this column name.
HEADER_MARK = "pickup_datetime"
# Trips of this many miles or more are treated as recording errors.
DISTANCE_LIMIT = 50.0
# Record identity: rows equal in these columns are copies of one record.
RECORD_KEY = ("file_name", "line_no")

# Reasons a line is not a clean trip, in the order they are tested.
REJECT_REASONS = ("duplicate", "blank", "header", "bad_time", "bad_number", "too_far")


def split_line(lines: DataFrame) -> DataFrame:
    """Add ``text`` (NUL removed) and ``fields`` (split on commas)."""
    text = strip_nul("line")
    return lines.withColumn("text", text).withColumn("fields", F.split(F.col("text"), ",", -1))


def is_blank(text: Column | None = None) -> Column:
    return F.length(text if text is not None else F.col("text")) == 0


def is_header(text: Column | None = None) -> Column:
    return (text if text is not None else F.col("text")).contains(HEADER_MARK)


def pickup_time(fields: str = "fields") -> Column:
    return parse_wallclock(field(fields, 1), TAXI_TIME_LAYOUTS)


def _layout_choices(pickup: Column, early: int, late: int) -> list[tuple[Column, int]]:
    in_2014 = F.year(pickup) == 2014
    late_2016 = (F.year(pickup) == 2016) & (F.month(pickup) >= 10)
    return [(in_2014, early), (late_2016, late)]


def layout_field(pickup: Column, positions: tuple[int, int, int], fields: str = "fields") -> Column:
    """Field whose position depends on the layout: (2014, 2015-Sep 2016, Oct-Dec 2016)."""
    early, middle, late = positions
    return field_by_period(fields, _layout_choices(pickup, early, late), middle)


FARE_POSITIONS = (-6, -7, -9)
TIP_POSITIONS = (-3, -4, -6)
TOLL_POSITIONS = (-2, -3, -5)
ZONE_POSITIONS = (5, 5, 7)


def with_trip_fields(lines: DataFrame) -> DataFrame:
    """Parse pickup time, distance, fare and tip by layout, and a reject reason.

    ``reason`` is null for a clean record, else the first failing test among
    blank, header, bad_time, bad_number and too_far.  Duplicates are decided
    separately, on the record key.
    """
    df = split_line(lines)
    pickup = pickup_time()
    df = df.withColumn("pickup_at", pickup)
    p = F.col("pickup_at")
    df = (
        df.withColumn("distance", finite_number(field("fields", 4)))
        .withColumn("fare", finite_number(layout_field(p, FARE_POSITIONS)))
        .withColumn("tip", finite_number(layout_field(p, TIP_POSITIONS)))
    )
    reason = (
        F.when(is_blank(), F.lit("blank"))
        .when(is_header(), F.lit("header"))
        .when(p.isNull(), F.lit("bad_time"))
        .when(F.col("distance").isNull() | F.col("fare").isNull() | F.col("tip").isNull(), F.lit("bad_number"))
        .when(F.col("distance") >= DISTANCE_LIMIT, F.lit("too_far"))
    )
    return df.withColumn("reason", reason)


def records(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with ``text`` and ``fields`` (copies not yet removed)."""
    df = split_line(lines)
    return df.filter(~is_blank() & ~is_header())


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per record key; copies are identical, so any survivor will do."""
    return df.dropDuplicates(list(RECORD_KEY))


def settled(df: DataFrame) -> DataFrame:
    """The same rows with every column computed once, before any later filter.

    A filter on a parsed column would otherwise move into the scan and repeat
    all the parsing there; rows of a generator keep it behind.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def clean_records(df: DataFrame) -> DataFrame:
    """One row per clean record; rejected rows and the reason go before copies are sought."""
    return once_per_record(settled(df).filter(F.col("reason").isNull()).drop("reason"))
