"""Ready-to-run streaming jobs over a folder of landed tables.

The folder's ``workbook_files`` listing is consumed as a stream; workbook
contents are looked up in its ``invoice_lines`` and ``sheet_cells``. Each job
keeps its state (staging, star, progress, stream checkpoint) in a new folder
under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.staging import STAGING_SQL
from ..plans.star import star_sql
from ..sources import tables
from ..sources.warehouse import Warehouse
from ..workspace import scratch_path
from . import live
from .incremental import IncrementalStar


# Workbooks that landed before this are refreshed as a whole, later ones merged as they land.
FOLLOW_FROM = datetime(2023, 1, 1)


def _run(spark: SparkSession, data_dir: str, with_warehouse: bool = False, follow_from: datetime | None = None) -> IncrementalStar:
    state = scratch_path(spark, "incremental")
    warehouse = None
    if with_warehouse:
        warehouse = Warehouse.fresh_catalog_database(
            spark, f"tillroll_live_{uuid.uuid4().hex[:12]}", f"{state}/warehouse")
    inc = IncrementalStar(spark, f"{state}/state", tables.invoice_lines(spark, data_dir),
                          tables.sheet_cells(spark, data_dir), warehouse)
    # As a pattern, the path may name one file or a folder of part files.
    landed = live.landed_workbooks(spark, f"{data_dir}/{{workbook_files.parquet}}")
    if follow_from:
        later = F.col("arrived_at") >= F.lit(follow_from).cast("timestamp_ntz")
        inc.begin(data_dir, tables.workbook_files(spark, data_dir).where(~later), tables.load_plan(spark, data_dir))
        landed = landed.where(later)
    live.run_landing(landed, inc, f"{state}/checkpoint")
    return inc


def incremental_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging built workbook by workbook as the listing streams in."""
    return _run(spark, data_dir).table("staging")


def incremental_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star merged batch by batch; one row per table with its row count."""
    return _run(spark, data_dir).counts()


def warehouse_append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact table appended batch by batch, each batch loaded once."""
    return _run(spark, data_dir, with_warehouse=True).warehouse_table("fact_orders")


def refresh_then_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact table of a star that a full refresh began and later workbooks extended."""
    return _run(spark, data_dir, with_warehouse=True, follow_from=FOLLOW_FROM).warehouse_table("fact_orders")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue kept current while workbooks land."""
    return live.current_monthly_revenue(_run(spark, data_dir))


def streaming_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best product descriptions kept current while workbooks land."""
    return live.current_top_products(_run(spark, data_dir))


# Reference statement in DuckDB SQL over the landed tables, used by the tests: refreshed
# workbooks are numbered first, by path, and later ones after them, by arrival.
REFRESH_THEN_FOLLOW_SQL = star_sql("SELECT * FROM fact_orders", f"""
SELECT CAST(row_number() OVER (
         ORDER BY CASE WHEN arrived_at >= TIMESTAMP '{FOLLOW_FROM}' THEN arrived_at END NULLS FIRST, source_file, sheet_row) - 1
       AS BIGINT) AS row_id, log.* EXCLUDE (row_id)
FROM ({STAGING_SQL}) log JOIN workbook_files USING (source_file)""")
