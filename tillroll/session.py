"""Session settings that suit these jobs on a cluster.

Nothing here is required: the jobs read whatever session they are given. These
are the settings the plans are designed around, for a builder or
``spark-defaults.conf``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones
    # (a hot customer or stock code on the shuffle path of a lookup), and turn
    # joins into broadcasts when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Read splits of the same size, so a scan task's rows fit a sort's memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Invoice times carry no zone; keep zone-free timestamps zone-free.
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Arrow batches for the workbook reader.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8192",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED` (and optionally a checkpoint folder) to a builder.

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS, an
    object store); it holds the intermediate tables that fix row positions.
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
