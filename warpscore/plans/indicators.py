"""Yearly city indicators as one long series per indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.sources.tables import read_table

YEAR = "year"


def indicator_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per year and indicator column, with the value as stored."""
    wide = read_table(spark, data_dir, "demographics")
    measures = [c for c in wide.columns if c != YEAR]
    long = wide.select(F.col(YEAR).cast("int").alias(YEAR), *[F.col(c).cast("double") for c in measures])
    return long.unpivot([YEAR], measures, "indicator", "value")


# --- Equivalent SQL (DuckDB) ---

INDICATOR_LONG_SQL = """
UNPIVOT demographics ON COLUMNS(* EXCLUDE (year)) INTO NAME indicator VALUE value
"""
