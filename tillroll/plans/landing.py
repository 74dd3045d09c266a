"""Upkeep of the raw log: re-read rows set aside, and folders by landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import truncate_to_day
from ..operators.numbering import PART_ROWS, part_of, part_rows
from ..workspace import materialize
from .staging import LOG_FIELDS, number_rows, write_staging

# Rows of a file; a landing day with more is written by several tasks.
FILE_ROWS = 2_000_000


def repair_rereads(lines: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Write staging with every sheet row once, and the surplus copies to a quarantine dataset.

    ``lines`` are staged values in any order. Equal lines on different sheet rows all stay.
    """
    # Copies lie in few parts of the sheets: only those are grouped, all other lines stay where they are.
    parts = part_rows(lines)
    copied = parts.where(F.col("_rows") > F.col("_sheet_rows")).select("source_file", "_part")
    placed = lines.select(*LOG_FIELDS).withColumn("_part", part_of(PART_ROWS))
    read = materialize(placed.join(copied, ["source_file", "_part"], "left_semi")
                       .groupBy(*LOG_FIELDS).agg(F.count(F.lit(1)).alias("times")), "sheet-rows")
    surplus = read.where("times > 1").withColumn("copy", F.explode(F.sequence(F.lit(2), F.col("times"))))
    surplus.select(*LOG_FIELDS).write.mode("overwrite").parquet(quarantine_path)
    once = placed.join(copied, ["source_file", "_part"], "left_anti").select(*LOG_FIELDS).unionByName(read.drop("times"))
    return write_staging(number_rows(once), staging_path)


def write_by_landing_day(log: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Write raw log rows in one folder per landing day, replacing an earlier dataset, and read them back.

    A filter on ``landing_day`` then opens that day's files only. Rows of unlisted workbooks have no day.
    """
    days = files.select("source_file", truncate_to_day(F.col("arrived_at")).alias("landing_day"))
    # One row per workbook says which day it is of and how many files that day takes.
    day_rows = F.sum("count").over(Window.partitionBy("landing_day"))
    placed = log.groupBy("source_file").count().join(days, "source_file", "left").select(
        "source_file", "landing_day", F.ceil(day_rows / FILE_ROWS).alias("_files"))
    rows = log.select(*LOG_FIELDS).join(placed, "source_file")
    spread = F.pmod(F.xxhash64("source_file", "sheet_row"), F.col("_files"))
    (rows.repartition("landing_day", spread).drop("_files").write.mode("overwrite").partitionBy("landing_day").parquet(path))
    spark = log.sparkSession
    return spark.read.schema(schemas.LOG_BY_DAY).parquet(path).select("landing_day", *LOG_FIELDS)


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
def _reference(select: str) -> str:
    from .star import star_sql
    return star_sql(select)


REREAD_REPAIR_SQL = _reference("""
SELECT CAST(row_number() OVER (ORDER BY source_file, sheet_row) - 1 AS BIGINT) AS row_id, * EXCLUDE (row_id)
FROM (SELECT * FROM staging QUALIFY row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY row_id) = 1) t""")
