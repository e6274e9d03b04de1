"""Session-level settings the jobs read: where to put intermediate tables and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and published outputs below it, so that every executor
    can read them back after a node is lost.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/depotflow/{purpose}/{uuid.uuid4().hex}"
