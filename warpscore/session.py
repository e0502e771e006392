"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and job state.

    Spark names it in ``spark.checkpoint.dir``; ``SparkContext.setCheckpointDir``
    is honoured as well.  Stateful jobs (streams, keyed merges) keep their
    progress there so that a lost executor or a restarted driver resumes from
    durable storage rather than from a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_state_dir(spark: SparkSession, label: str) -> str:
    """The name of a folder in shared storage that nothing has used yet."""
    return f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"
