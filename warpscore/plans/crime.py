"""Police complaints: calendar series, offence and borough counts, top periods, null profile.

A complaint counts once per complaint number (re-delivered rows are
identical copies) and only when its start date reads as ``M/d/yyyy`` and
falls on or after 2006-01-01.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.functions.parse import parse_date
from warpscore.operators.merge import merge_by_key, read_target
from warpscore.operators.profile import null_profile, null_report_lines
from warpscore.session import new_state_dir
from warpscore.sources.sinks import append_report_lines, write_headerless_csv, write_partitioned, write_single_csv
from warpscore.sources.tables import read_table

# First day of the reliable record.
VALID_SINCE = "2006-01-01"
# Offence codes of the published monthly series.
OFFENSE_CODES = (101, 107, 110, 344, 348)
# Offences broken out in the borough counts (vehicle theft, 110, is not).
BOROUGH_OFFENSES = (("murder", 101), ("burglary", 107), ("assault", 344), ("traffic", 348))
BOROUGH_YEARS = (2011, 2016)


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def valid_complaints(spark: SparkSession, data_dir: str, where=None, columns=("day",)) -> DataFrame:
    """``columns`` of every complaint number with a readable start ``day`` since 2006.

    ``where`` (over ``day``, ``ky_cd``, ``boro_nm``) is applied before copies
    are removed: copies are identical, so the result is the same, the
    shuffle is smaller and a condition on stored columns reaches the scan.
    """
    stored = dict.fromkeys(["ky_cd", "boro_nm", *[c for c in columns if c != "day"]])
    typed = complaints(spark, data_dir).select("cmplnt_num", parse_date("cmplnt_fr_dt").alias("day"), *stored)
    typed = typed.filter(F.col("day").isNotNull() & (F.col("day") >= F.lit(VALID_SINCE).cast("date")))
    if where is not None:
        typed = typed.filter(where)
    return typed.select("cmplnt_num", *columns).distinct()


def crime_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per day of occurrence."""
    return valid_complaints(spark, data_dir).groupBy("day").agg(F.count(F.lit(1)).alias("complaints"))


def crime_monthly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per calendar month (year, month)."""
    v = valid_complaints(spark, data_dir)
    return v.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(F.count(F.lit(1)).alias("complaints"))


def crime_yearly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per year."""
    v = valid_complaints(spark, data_dir)
    return v.groupBy(F.year("day").alias("year")).agg(F.count(F.lit(1)).alias("complaints"))


def _within_year(year: int):
    return (F.col("day") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        F.col("day") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    )


def crime_month_of_year_count(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Complaints per month number within one year."""
    v = valid_complaints(spark, data_dir, _within_year(year))
    return v.groupBy(F.month("day").alias("month")).agg(F.count(F.lit(1)).alias("complaints"))


def crime_monthly_count_by_offense(
    spark: SparkSession, data_dir: str, codes: Sequence[int] = OFFENSE_CODES
) -> DataFrame:
    """Monthly series per selected offence code, in one pass."""
    v = valid_complaints(spark, data_dir, F.col("ky_cd").isin(list(codes)), ("day", "ky_cd"))
    return v.groupBy("ky_cd", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints")
    )


def borough_year_crime_counts(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = BOROUGH_YEARS, offenses=BOROUGH_OFFENSES
) -> DataFrame:
    """Complaints per borough and year, overall and per broken-out offence."""
    first, last = years
    in_years = (F.col("day") >= F.make_date(F.lit(first), F.lit(1), F.lit(1))) & (
        F.col("day") < F.make_date(F.lit(last + 1), F.lit(1), F.lit(1))
    )
    v = valid_complaints(spark, data_dir, in_years, ("day", "ky_cd", "boro_nm"))
    counts = [F.count(F.lit(1)).alias("total")] + [F.count_if(F.col("ky_cd") == code).alias(name) for name, code in offenses]
    return v.groupBy(F.col("boro_nm").alias("borough"), F.year("day").alias("year")).agg(*counts)


def borough_crime_panel(spark: SparkSession, data_dir: str, years: tuple[int, int] = BOROUGH_YEARS) -> DataFrame:
    """Total complaints per borough (rows) and year (columns ``total_<year>``), null where absent."""
    first, last = years
    counts = borough_year_crime_counts(spark, data_dir, years)
    periods = list(range(first, last + 1))
    wide = counts.groupBy("borough").pivot("year", periods).agg(F.first("total"))
    return wide.select("borough", *[F.col(str(y)).cast("bigint").alias(f"total_{y}") for y in periods])


def top_by_count(df: DataFrame, count: str, order: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``count``, ties to the earlier ``order``; ``rank`` from 1."""
    ordering = [F.col(count).desc()] + [F.col(c).asc() for c in order]
    top = df.orderBy(*ordering).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
    return ranked.select("rank", *order, count)


def crime_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by year, borough and offence with every subtotal, and the precincts they come from.

    ``by_*`` say what a row is broken down by, which tells a missing borough
    from a total over boroughs.  Complaints are counted per precinct first,
    so the grouping sets multiply that small table and not the complaints.
    """
    groups = {"year": F.year("day"), "borough": F.col("boro_nm"), "ky_cd": F.col("ky_cd")}
    found = valid_complaints(spark, data_dir, columns=("day", "boro_nm", "ky_cd", "addr_pct_cd"))
    counts = found.select(*[c.alias(n) for n, c in groups.items()], "addr_pct_cd").groupBy(*groups, "addr_pct_cd").agg(F.count(F.lit(1)).alias("n"))
    by = {f"by_{name}": F.grouping(column) == 0 for name, column in (("year", "year"), ("borough", "borough"), ("offense", "ky_cd"))}
    totals = counts.cube(*groups).agg(F.sum("n").alias("complaints"), F.countDistinct("addr_pct_cd").alias("precincts"), *[c.alias(n) for n, c in by.items()])
    return totals.where("complaints > 0").select(*by, *groups, "complaints", "precincts")


def crime_top_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` days with the most complaints."""
    return top_by_count(crime_daily_count(spark, data_dir), "complaints", ["day"], k)


def crime_top_months(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` calendar months with the most complaints."""
    return top_by_count(crime_monthly_count(spark, data_dir), "complaints", ["year", "month"], k)


def crime_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts for every complaint column, over all stored rows."""
    return null_profile(complaints(spark, data_dir))


def crime_null_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint null profile as one sentence per column."""
    return null_report_lines(crime_null_profile(spark, data_dir))


COMPLAINT_KEY = ["cmplnt_num"]


def complaints_target_view(target: DataFrame) -> DataFrame:
    """The merged complaints with their dates read as calendar dates."""
    return target.select(
        F.col("cmplnt_num").cast("bigint"),
        parse_date("cmplnt_fr_dt").alias("occurred_on"),
        parse_date("rpt_dt").alias("reported_on"),
        F.col("ky_cd").cast("int"),
        "boro_nm",
        "cmplnt_fr_dt",
        "rpt_dt",
    )


def complaints_upsert(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the complaint extract into a target keyed by complaint number.

    The target keeps all source columns; re-applying an extract leaves it
    unchanged.  Without ``target_dir`` the target is new and empty, in the
    session's shared checkpoint folder.
    """
    target_dir = target_dir or new_state_dir(spark, "complaints_target")
    merge_by_key(spark, target_dir, complaints(spark, data_dir), COMPLAINT_KEY)
    return complaints_target_view(read_target(spark, target_dir))


# --- Equivalent SQL (DuckDB) ---

VALID_COMPLAINTS_SQL = r"""
SELECT DISTINCT ON (cmplnt_num) cmplnt_num, ky_cd, boro_nm,
       CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) AS day
FROM complaints
WHERE regexp_full_match(cmplnt_fr_dt, '\d{1,2}/\d{1,2}/\d{4}')
  AND try_strptime(cmplnt_fr_dt, '%m/%d/%Y') >= DATE '2006-01-01'
"""

DAILY_COUNT_SQL = f"WITH v AS ({VALID_COMPLAINTS_SQL}) SELECT day, count(*) AS complaints FROM v GROUP BY day"

SUBTOTALS_SQL = f"""
WITH v AS ({VALID_COMPLAINTS_SQL.replace("ky_cd, boro_nm", "ky_cd, boro_nm, addr_pct_cd")})
SELECT grouping(y) = 0 AS by_year, grouping(boro_nm) = 0 AS by_borough, grouping(ky_cd) = 0 AS by_offense,
       y AS year, boro_nm AS borough, ky_cd, count(*) AS complaints, count(DISTINCT addr_pct_cd) AS precincts
FROM (SELECT CAST(year(day) AS INTEGER) AS y, boro_nm, ky_cd, addr_pct_cd FROM v)
GROUP BY CUBE (y, boro_nm, ky_cd) HAVING count(*) > 0
"""

MONTHLY_COUNT_SQL = f"""
WITH v AS ({VALID_COMPLAINTS_SQL})
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS complaints
FROM v GROUP BY 1, 2
"""

MONTH_OF_YEAR_COUNT_SQL = f"""
WITH v AS ({VALID_COMPLAINTS_SQL})
SELECT CAST(month(day) AS INTEGER) AS month, count(*) AS complaints
FROM v WHERE year(day) = 2016 GROUP BY 1
"""

MONTHLY_COUNT_BY_OFFENSE_SQL = f"""
WITH v AS ({VALID_COMPLAINTS_SQL})
SELECT ky_cd, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS complaints
FROM v WHERE ky_cd IN (101, 107, 110, 344, 348) GROUP BY 1, 2, 3
"""

BOROUGH_YEAR_COUNTS_SQL = f"""
WITH v AS ({VALID_COMPLAINTS_SQL})
SELECT boro_nm AS borough, CAST(year(day) AS INTEGER) AS year, count(*) AS total,
       count(*) FILTER (WHERE ky_cd = 101) AS murder, count(*) FILTER (WHERE ky_cd = 107) AS burglary,
       count(*) FILTER (WHERE ky_cd = 344) AS assault, count(*) FILTER (WHERE ky_cd = 348) AS traffic
FROM v WHERE year(day) BETWEEN 2011 AND 2016 GROUP BY 1, 2
"""

TOP_DAYS_SQL = f"""
WITH d AS ({DAILY_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, day) AS INTEGER) AS rank, day, complaints
FROM d ORDER BY complaints DESC, day LIMIT 10
"""

TOP_MONTHS_SQL = f"""
WITH m AS ({MONTHLY_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, year, month) AS INTEGER) AS rank, year, month, complaints
FROM m ORDER BY complaints DESC, year, month LIMIT 3
"""


def null_profile_sql(table: str, columns: Sequence[str]) -> str:
    """DuckDB: one row per column with its null and non-null counts."""
    parts = [
        f"SELECT {i + 1} AS column_position, '{c}' AS column_name, count(*) - count({c}) AS null_count, "
        f"count({c}) AS non_null_count FROM {table}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


COMPLAINT_COLUMNS = (
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt", "ky_cd", "ofns_desc",
    "pd_cd", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "addr_pct_cd", "boro_nm",
    "loc_of_occur_desc", "prem_typ_desc", "parks_nm", "hadevelopt", "x_coord_cd", "y_coord_cd", "latitude",
    "longitude", "lat_lon",
)
NULL_PROFILE_SQL = null_profile_sql("complaints", COMPLAINT_COLUMNS)
NULL_REPORT_LINES_SQL = f"""
SELECT column_position, column_name || ' has ' || CAST(null_count AS VARCHAR) || ' null values and '
       || CAST(non_null_count AS VARCHAR) || ' non-null values' AS line
FROM ({NULL_PROFILE_SQL})
"""

UPSERT_VIEW_SQL = r"""
WITH once AS (SELECT DISTINCT ON (cmplnt_num) * FROM complaints)
SELECT cmplnt_num,
       CASE WHEN regexp_full_match(cmplnt_fr_dt, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END AS occurred_on,
       CASE WHEN regexp_full_match(rpt_dt, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE) END AS reported_on,
       ky_cd, boro_nm, cmplnt_fr_dt, rpt_dt
FROM once
"""


def publish_crime_series(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Profile the complaints, then write the calendar series and offence and borough counts.

    - ``null_report``: one line per column, appended to earlier reports;
    - ``daily``: headerless ``date,value`` CSV; ``monthly``: headerless
      ``year,month,value``; ``month_of_year``: headerless ``month,value``;
    - ``by_offense/ky_cd=<code>``: one folder per offence code;
    - ``borough/<year>/<selection>``: one single-file CSV with a header per
      year and selection (total and each broken-out offence).
    """
    append_report_lines(crime_null_report_lines(spark, data_dir), f"{out_dir}/null_report")
    write_headerless_csv(crime_daily_count(spark, data_dir), f"{out_dir}/daily", ["day"])
    write_headerless_csv(crime_monthly_count(spark, data_dir), f"{out_dir}/monthly", ["year", "month"])
    write_headerless_csv(crime_month_of_year_count(spark, data_dir), f"{out_dir}/month_of_year", ["month"])
    write_partitioned(crime_monthly_count_by_offense(spark, data_dir), f"{out_dir}/by_offense", ["ky_cd"])
    counts = borough_year_crime_counts(spark, data_dir).checkpoint()
    first, last = BOROUGH_YEARS
    for year in range(first, last + 1):
        in_year = counts.filter(F.col("year") == year)
        for selection in ("total",) + tuple(name for name, _ in BOROUGH_OFFENSES):
            write_single_csv(in_year.select(F.col("borough").alias("BORO_NM"), F.col(selection)), f"{out_dir}/borough/{year}/{selection}", ["BORO_NM"])

BOROUGH_PANEL_SQL = f"""
WITH c AS ({BOROUGH_YEAR_COUNTS_SQL})
SELECT borough, {", ".join(f"max(total) FILTER (WHERE year = {y}) AS total_{y}" for y in range(2011, 2017))}
FROM c GROUP BY borough
"""
