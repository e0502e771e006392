"""Tables and files that tasks hand to later jobs through the cluster's shared folder.

A written table cuts the lineage: if an executor is lost, later jobs read the
files again instead of repeating the work.  The folders are new for each call
and stay until the retention rule of the shared folder removes them.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from warpscore.session import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """The name of a folder in shared storage that nothing has used yet."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in shared storage and return the written table."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)
