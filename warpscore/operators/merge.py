"""Keyed merge (upsert) of batches into a target table on shared storage.

The target is a series of immutable snapshots ``v00000001``, ``v00000002``,
...; a snapshot counts only once Spark has committed it (its ``_SUCCESS``
marker exists).  Merging a batch reads the latest committed snapshot, keeps
its rows whose key the batch does not carry, adds the batch's rows and
writes the next snapshot.  Hence:

- a key seen again replaces the stored row, and a new key is inserted;
- applying the same batch twice leaves the content unchanged;
- a job stopped mid-write leaves an uncommitted snapshot that is ignored and
  overwritten by the next attempt.

Each merge rewrites the target in one distributed pass (an anti-join on the
key plus a union), so its cost grows with the target rather than the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, target_dir: str) -> list[int]:
    """Committed snapshot numbers of the target, ascending."""
    root, fs, jvm = _fs(spark, target_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def snapshot_path(target_dir: str, version: int) -> str:
    return f"{target_dir.rstrip('/')}/{_PREFIX}{version:08d}"


def read_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The latest committed snapshot, or None for an empty target."""
    versions = committed_versions(spark, target_dir)
    if not versions:
        return None
    return spark.read.parquet(snapshot_path(target_dir, versions[-1]))


def merge_by_key(spark: SparkSession, target_dir: str, batch: DataFrame, key: list[str]) -> int:
    """Upsert ``batch`` into the target by ``key``; returns the new snapshot number."""
    versions = committed_versions(spark, target_dir)
    incoming = batch.dropDuplicates(key)
    if versions:
        current = spark.read.parquet(snapshot_path(target_dir, versions[-1]))
        kept = current.join(incoming.select(*key), on=key, how="left_anti")
        merged = kept.unionByName(incoming.select(*current.columns))
        nxt = versions[-1] + 1
    else:
        merged = incoming
        nxt = 1
    merged.write.mode("overwrite").parquet(snapshot_path(target_dir, nxt))
    return nxt
