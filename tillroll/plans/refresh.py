"""The whole job as one rebuild: landed workbooks to warehouse tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables
from ..sources.warehouse import Warehouse, warehouse_load
from . import reports
from . import staging as staging_plan
from . import star as star_plan


def full_refresh(spark: SparkSession, data_dir: str, work_dir: str, warehouse: Warehouse,
                 plan: DataFrame | None = None, top_n: int = 10, files: DataFrame | None = None,
                 partition: tuple[str, int] | None = None) -> DataFrame:
    """Stage, build the star, load the warehouse and write both reports.

    Stages run in order and each writes its output before the next starts, so
    a failure stops the later stages and leaves earlier outputs as written.
    Running it again on the same input rewrites identical tables. ``files`` limits it to
    some workbooks. With ``partition``, a name and a value, the warehouse tables are
    partitioned by that column, so that later loads can add partitions. Returns the
    warehouse load report (table_name, status, row_count).
    """
    work_dir = work_dir.rstrip("/")
    staged = staging_plan.stage_orders(spark, data_dir, f"{work_dir}/staging", files=files)
    star_dir = f"{work_dir}/star"
    star_plan.build_star(staged, star_dir)
    plan = plan if plan is not None else tables.load_plan(spark, data_dir)
    loaded = warehouse_load(warehouse, star_dir, plan, partition)
    write_reports(star_plan.read_star(spark, star_dir), work_dir, top_n)
    return loaded


def write_reports(star: star_plan.Star, work_dir: str, top_n: int = 10) -> None:
    """Save both reports over the star beside it."""
    reports.monthly_revenue(star.fact_orders) \
        .write.mode("overwrite").parquet(f"{work_dir}/reports/monthly_revenue.parquet")
    reports.top_products(star.fact_orders, star.dim_products, top_n) \
        .write.mode("overwrite").parquet(f"{work_dir}/reports/top_products.parquet")
