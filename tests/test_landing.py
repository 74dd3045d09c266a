"""Re-read rows, folders by landing day, ranged warehouse reads and product growth."""

import datetime as dt
import os
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from tillroll import jobs, schemas
from tillroll.plans import landing, staging
from tillroll.plans.run import LogRun
from tillroll.sources.warehouse import Warehouse, product_growth


def rows(df):
    """All rows as comparable values: text for NaN, which equals nothing."""
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=str)


def test_repaired_and_quarantined_rows_are_the_whole_log(spark, data_root, scratch):
    run = LogRun(spark, os.path.join(data_root, "odd"))
    repaired = landing.repair_rereads(run.lines, f"{scratch}/staging", f"{scratch}/quarantine")
    surplus = spark.read.parquet(f"{scratch}/quarantine")
    assert rows(repaired.drop("row_id").unionByName(surplus)) == rows(run.lines.select(*staging.LOG_FIELDS))
    assert surplus.count() > 0
    again = landing.repair_rereads(repaired.drop("row_id"), f"{scratch}/again", f"{scratch}/none")
    assert rows(again) == rows(repaired) and spark.read.schema(schemas.INVOICE_LINES).parquet(f"{scratch}/none").count() == 0


def test_a_landing_day_is_read_from_its_own_folder(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    log = LogRun(spark, data_dir).log
    files = spark.read.parquet(f"{data_dir}/workbook_files.parquet")
    for _ in range(2):
        by_day = landing.write_by_landing_day(log, files, f"{scratch}/days")
    assert rows(by_day.select(*staging.LOG_FIELDS)) == rows(log.select(*staging.LOG_FIELDS))
    day = by_day.agg(F.max("landing_day")).first()[0]
    one = by_day.where(F.col("landing_day") == F.lit(day))
    folders = {os.path.basename(os.path.dirname(r.f)) for r in one.select(F.input_file_name().alias("f")).distinct().collect()}
    assert len(folders) == 1 and one.count() > 0
    assert "PartitionFilters: [isnotnull(landing_day" in one._jdf.queryExecution().executedPlan().toString()


def test_a_database_table_is_read_in_key_ranges():
    spark = MagicMock()
    spark.read.jdbc.return_value.first.return_value = (3, 90)
    Warehouse(spark, jdbc_url="jdbc:made-up").read("fact_orders", split_by="customer_key", ranges=4)
    key = '"customer_key"'
    assert spark.read.jdbc.call_args.kwargs["predicates"] == [
        f"{key} < 25 OR {key} IS NULL", f"{key} >= 25 AND {key} < 47", f"{key} >= 47 AND {key} < 69", f"{key} >= 69"]


def test_product_growth(spark, scratch):
    warehouse = Warehouse.fresh_catalog_database(spark, "growth_test", f"{scratch}/warehouse")
    # Made-up facts of two products around the borders of both years.
    facts = [(dt.datetime(2021, 11, 30), 1, 9.0), (dt.datetime(2021, 12, 1), 1, 10.0), (dt.datetime(2022, 11, 30), 1, 10.0),
             (dt.datetime(2022, 12, 1), 1, 50.0), (dt.datetime(2023, 11, 30), 2, 5.0), (dt.datetime(2023, 12, 1), 2, 7.0), (None, 2, 1.0)]
    warehouse.write(spark.createDataFrame(facts, "invoice_date timestamp_ntz, product_key long, line_total double"), "fact_orders")
    warehouse.write(spark.createDataFrame([("a", "MUG", 1), ("b", "LAMP", 2)], schemas.DIM_PRODUCTS), "dim_products")
    assert rows(product_growth(warehouse, "2023-12-01")) == [("LAMP", None, 5.0, None), ("MUG", 20.0, 50.0, 2.5)]
    with pytest.raises(ValueError):
        product_growth(warehouse, "2023-12-01' OR 1=1")


def test_growth_runs_on_the_loaded_warehouse(spark, data_root):
    assert jobs.product_growth(spark, os.path.join(data_root, "sf0.001")).count() > 0
