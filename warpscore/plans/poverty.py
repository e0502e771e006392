"""Poverty survey: yearly person files, borough counts, rates and panels.

Each survey year arrives as its own file, and the year is only in the file
name (``poverty_YYYY.csv``).  Files of different years carry different
columns; a column a year lacks reads as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.sources.sinks import write_single_csv
from warpscore.sources.tables import read_table

PANEL_YEARS = (2011, 2012, 2013, 2014, 2015, 2016)
# Survey codes: off_pov_stat 1 is in poverty; educ_attain 1 and 2 are below college.
POOR_CODE = 1
LOW_EDUCATION_CODES = (1, 2)
WANTED_COLUMNS = ("person_key", "boro", "off_pov_stat", "educ_attain", "work_exp_indiv", "person_weight")


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in table order."""
    present = [c for c in df.columns if c in wanted]
    return df.select(*present)


def year_from_file(column: str = "source_file"):
    return F.regexp_extract(F.col(column), r"(\d{4})", 1).try_cast("int")


def boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Fixed lookup of five codes: always small enough to broadcast.
    return F.broadcast(read_table(spark, data_dir, "boroughs").select("boro_code", "boro_name"))


def poverty_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with the survey year and the borough name for its code."""
    units = read_table(spark, data_dir, "poverty_units")
    rows = select_existing(units, ("source_file",) + WANTED_COLUMNS).withColumn("year", year_from_file())
    for c in WANTED_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None))
    named = rows.join(boroughs(spark, data_dir), rows["boro"] == F.col("boro_code"), "left")
    return named.select(
        F.col("person_key").cast("bigint"),
        F.col("year").cast("int"),
        F.col("boro").cast("int"),
        F.col("boro_name").alias("borough"),
        F.col("off_pov_stat").cast("int"),
        F.col("educ_attain").cast("int"),
        F.col("work_exp_indiv").cast("int"),
        F.col("person_weight").cast("double"),
    )


def write_year_rows(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the unified person table partitioned by survey year; many tasks may write one year."""
    rows = poverty_year_rows(spark, data_dir)
    rows.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(out_dir)


def poverty_counts_by_borough(spark: SparkSession, data_dir: str, years: Sequence[int] = PANEL_YEARS) -> DataFrame:
    """Persons, people in poverty and people without college per borough and year (unweighted)."""
    rows = poverty_year_rows(spark, data_dir).filter(F.col("year").isin(list(years)))
    return rows.groupBy("borough", "year").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("off_pov_stat") == POOR_CODE).alias("poor"),
        F.count_if(F.col("educ_attain").isin(list(LOW_EDUCATION_CODES))).alias("low_education"),
    )


def publish_counts(spark: SparkSession, data_dir: str, out_dir: str, years: Sequence[int] = PANEL_YEARS) -> None:
    """Per year: one single-file CSV with a header holding all counts, and
    headerless ``borough,count`` files for the poor and the low-education counts."""
    counts = poverty_counts_by_borough(spark, data_dir, years).checkpoint()
    for year in years:
        in_year = counts.filter(F.col("year") == year)
        write_single_csv(in_year.drop("year"), f"{out_dir}/counts/{year}", ["borough"])
        for measure in ("poor", "low_education"):
            write_single_csv(in_year.select("borough", measure), f"{out_dir}/{measure}/{year}", ["borough"], header=False)


def rate_join(part: DataFrame, total: DataFrame, keys: Sequence[str], part_col: str, total_col: str, out: str) -> DataFrame:
    """``100 * part / total`` matched by key; a key missing on either side gives null."""
    joined = part.select(*keys, part_col).join(total.select(*keys, total_col), on=list(keys), how="full")
    rate = F.when(F.col(total_col) > 0, F.try_divide(F.col(part_col) * F.lit(100.0), F.col(total_col)))
    return joined.select(*keys, rate.alias(out))


def poverty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent in poverty and percent without college per borough and year.

    Parts and totals come from the same grouped pass, so they are matched
    row by row without a join.
    """
    counts = poverty_counts_by_borough(spark, data_dir)
    total = F.col("persons")

    def pct(part):
        return F.when(total > 0, F.try_divide(F.col(part) * F.lit(100.0), total))

    return counts.select("borough", "year", pct("poor").alias("poverty_rate"), pct("low_education").alias("low_education_rate"))


def entity_period_panel(df: DataFrame, entity: str, period: str, value: str, periods: Sequence[int], prefix: str) -> DataFrame:
    """One row per entity and one column per period (``<prefix><period>``)."""
    wide = df.groupBy(entity).pivot(period, list(periods)).agg(F.first(value))
    return wide.select(entity, *[F.col(str(p)).cast("double").alias(f"{prefix}{p}") for p in periods])


def borough_year_panel(spark: SparkSession, data_dir: str, years: Sequence[int] = PANEL_YEARS) -> DataFrame:
    """Poverty rate per borough (rows) and year (columns)."""
    return entity_period_panel(poverty_rates(spark, data_dir), "borough", "year", "poverty_rate", years, "rate_")


def complete_borough_panel(spark: SparkSession, data_dir: str, years: Sequence[int] = PANEL_YEARS) -> DataFrame:
    """Panel rows of named boroughs with a rate in every year."""
    panel = borough_year_panel(spark, data_dir, years)
    return panel.dropna(subset=["borough"] + [f"rate_{y}" for y in years])


# --- Equivalent SQL (DuckDB) ---

YEAR_ROWS_SQL = """
SELECT u.person_key, CAST(regexp_extract(u.source_file, '(\\d{4})', 1) AS INTEGER) AS year, u.boro,
       b.boro_name AS borough, u.off_pov_stat, u.educ_attain, u.work_exp_indiv, u.person_weight
FROM poverty_units u LEFT JOIN boroughs b ON u.boro = b.boro_code
"""

COUNTS_BY_BOROUGH_SQL = f"""
WITH r AS ({YEAR_ROWS_SQL})
SELECT borough, year, count(*) AS persons,
       count(*) FILTER (WHERE off_pov_stat = 1) AS poor,
       count(*) FILTER (WHERE educ_attain IN (1, 2)) AS low_education
FROM r WHERE year BETWEEN 2011 AND 2016 GROUP BY 1, 2
"""

RATES_SQL = f"""
SELECT borough, year,
       CASE WHEN persons > 0 THEN 100.0 * poor / persons END AS poverty_rate,
       CASE WHEN persons > 0 THEN 100.0 * low_education / persons END AS low_education_rate
FROM ({COUNTS_BY_BOROUGH_SQL})
"""

PANEL_SQL = f"""
WITH r AS ({RATES_SQL})
SELECT borough,
       {", ".join(f"max(poverty_rate) FILTER (WHERE year = {y}) AS rate_{y}" for y in PANEL_YEARS)}
FROM r GROUP BY borough
"""

COMPLETE_PANEL_SQL = f"""
SELECT * FROM ({PANEL_SQL})
WHERE borough IS NOT NULL AND {" AND ".join(f"rate_{y} IS NOT NULL" for y in PANEL_YEARS)}
"""
