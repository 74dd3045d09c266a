"""Where the engine keeps intermediate tables.

Jobs that need to cut lineage (to fix positions, or to survive the loss of an
executor without recomputing a long plan) write a table under the shared
folder that the cluster names in ``spark.checkpoint.dir``. Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder that every "
            "executor can reach (for example on HDFS or an object store)")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one intermediate."""
    return f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This fixes the values of any position-dependent column and truncates the
    lineage, so that later stages (and retried tasks) read stable rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
