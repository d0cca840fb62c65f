"""Where jobs keep the tables they store.

Stored tables and streaming checkpoints go under a shared folder that every
executor can reach.  The cluster names that folder in ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint`` writes to), so jobs read it from the
session instead of inventing a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder; raises if the cluster names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage that every "
            "executor can reach before running jobs that store tables"
        )
    return configured.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_root(spark)}/martforge/{job}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from the written files.
    """
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
