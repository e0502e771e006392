"""Writers for the published output formats.

All writers take a DataFrame and a destination and leave planning to Spark.
Writers that produce a single file (a per-year CSV, report lines) are meant
for aggregated results whose size is bounded by their keys (boroughs,
columns, years), never for raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_headerless_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Rows as headerless CSV ordered by ``order`` across part files; fails if ``path`` exists."""
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").csv(path)


def write_single_csv(df: DataFrame, path: str, order: Sequence[str], header: bool = True) -> None:
    """One CSV file (with a header by default), rows ordered by ``order``.

    The rows are sorted after they are gathered, so the single file keeps
    the order.  For bounded aggregates only.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").option("header", header).csv(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "csv", header: bool = False) -> None:
    """One output folder per value of ``by`` (``<col>=<value>``), written in one job."""
    writer = df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by)
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)


def append_report_lines(lines: DataFrame, path: str, order: str = "column_position", text: str = "line") -> None:
    """Append ``text`` lines to a text report, in ``order``, without touching earlier reports."""
    lines.repartition(1).sortWithinPartitions(order).select(F.col(text)).write.mode("append").text(path)
