"""Saved staging and star tables: Parquet datasets under folders the caller names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ordering import with_positions


def scan_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table; add ``row_id`` from file order when it has none.

    A stored ``row_id`` is returned as is. Otherwise ``row_id`` is the row's
    0-based position ordered by file path, then position inside the file,
    numbered with a distributed sort rather than in one task.
    """
    df = spark.read.parquet(path)
    if "row_id" in df.columns:
        return df
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row_index"))
    numbered = with_positions(located, ["_file", "_row_index"], "row_id", name="scan")
    return numbered.select("row_id", *df.columns)


def write_star_tables(frames: dict[str, DataFrame], star_dir: str) -> DataFrame:
    """Write star tables as one Parquet dataset each under ``star_dir``.

    Returns (table_name, row_count, column_count) measured on the files read back.
    """
    spark = next(iter(frames.values())).sparkSession
    star_dir = star_dir.rstrip("/")
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{star_dir}/{name}.parquet")
    return written_tables(spark, star_dir, list(frames))


def written_tables(spark: SparkSession, star_dir: str, names: list[str]) -> DataFrame:
    """(table_name, row_count, column_count) of star datasets as stored."""
    parts = []
    for name in names:
        stored = spark.read.schema(schemas.STAR_TABLES[name]).parquet(f"{star_dir}/{name}.parquet")
        parts.append(stored.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(stored.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
