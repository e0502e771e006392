"""Readers for raw text inputs: positional CSV, header CSV, series CSV, yearly files.

These cover feeds that arrive as files rather than tables.  Every reader is
a lazy Spark scan; positions and names are parameters, so one reader serves
every layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.text import field, strip_nul


def _unquote(col):
    # A field written "..." loses its quotes and doubled quotes become one.
    inner = F.regexp_extract(col, r'^"(.*)"$', 1)
    return F.when(col.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(col)


def split_quoted(text, delimiter: str = ","):
    """Split a CSV line on delimiters outside double quotes, then unquote each field."""
    pattern = f'{delimiter}(?=(?:[^"]*"[^"]*")*[^"]*$)'
    return F.transform(F.split(text, pattern, -1), _unquote)


def positional_fields(lines: DataFrame, positions: Mapping[str, int], text: str = "value", quoted: bool = False) -> DataFrame:
    """Named columns from raw CSV lines by field position.

    Positions are zero-based; negative ones count from each line's own end,
    so rows of different widths keep their trailing fields.  Short rows give
    null.  NUL characters are removed first; headers stay in as data.
    """
    cleaned = strip_nul(text)
    parts = split_quoted(cleaned) if quoted else F.split(cleaned, ",", -1)
    with_fields = lines.withColumn("_fields", parts)
    return with_fields.select(*[field("_fields", pos).alias(name) for name, pos in positions.items()])


def read_positional_csv(spark: SparkSession, path: str, positions: Mapping[str, int], quoted: bool = False) -> DataFrame:
    """Read CSV files as lines and pick fields by position (see ``positional_fields``)."""
    return positional_fields(spark.read.text(path), positions, quoted=quoted)


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header, with the given schema or types inferred from the data."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_series_csv(spark: SparkSession, path: str, names: Sequence[str] = ("key", "value")) -> DataFrame:
    """Read headerless ``key,value`` CSV under caller-given names (values as doubles)."""
    schema = ", ".join(f"{n} string" for n in names)
    raw = spark.read.schema(schema).csv(path)
    return raw.select(F.col(names[0]), *[F.col(n).try_cast("double").alias(n) for n in names[1:]])


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def read_period_files(
    spark: SparkSession, path: str, pattern: str = r"(\d{4})", period: str = "year", header: bool = True
) -> DataFrame:
    """Read one CSV file per period, taking the period from each file's name.

    Files may carry different columns: each file is read with its own
    header, and the union keeps every column, null where a file lacks it.
    The file list comes from the file index, without reading the files; one
    scan per file suits period files (one per year), not many small files.
    """
    files = spark.read.text(path).inputFiles()
    frames = []
    for file_path in sorted(files):
        df = spark.read.option("header", header).option("inferSchema", True).csv(file_path)
        name = F.col("_metadata.file_name")
        frames.append(df.withColumn(period, F.regexp_extract(name, pattern, 1).try_cast("int")))
    if not frames:
        raise ValueError(f"no files under {path}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def sql_over_views(spark: SparkSession, query: str, views: Mapping[str, DataFrame], args: Mapping[str, object] | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run parameterised SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
