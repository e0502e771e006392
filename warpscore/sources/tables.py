"""Reading the input tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data
folder that the caller passes in.  Reads are lazy: Catalyst prunes the
columns a job selects and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
