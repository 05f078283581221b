"""Shared scratch locations for materialized intermediate tables.

Intermediate tables go under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage that survives
the loss of any executor. Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; an error when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage for intermediate tables"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/stratiform-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage, so later scans see exactly the same rows even if the
    source is not deterministic, and a lost executor re-reads shared storage
    instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
