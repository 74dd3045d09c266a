"""Saving staging and the star, and loading them into a catalog warehouse."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import staging, star
from tillroll.plans.run import LogRun
from tillroll.sources import parquet as parquet_io
from tillroll.sources import warehouse as wh


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("work"))
    run = LogRun(spark, os.path.join(data_root, "sf0.001"), work_dir=work)
    counts = {r.table_name: r.row_count for r in run.star_counts.collect()}
    return run, counts


def fresh(spark, tmp_path):
    return wh.Warehouse.fresh_catalog_database(
        spark, f"t_{uuid.uuid4().hex[:10]}", str(tmp_path / "warehouse"))


def plan(spark, rows):
    return spark.createDataFrame(rows, schemas.LOAD_PLAN)


FULL_PLAN = [(1, "dim_customers.parquet", "dim_customers", "replace"),
             (2, "dim_products.parquet", "dim_products", "replace"),
             (3, "dim_date.parquet", "dim_date", "replace"),
             (4, "fact_orders.parquet", "fact_orders", "replace")]


def test_staging_round_trip_keeps_types_and_nulls(spark, built):
    run, _ = built
    saved = run.saved_staging
    again = staging.write_staging(saved, run.staging_path + "-copy")
    again = staging.write_staging(saved, run.staging_path + "-copy")  # overwrite leaves one copy
    assert again.schema == schemas.STAGING
    assert again.count() == saved.count()
    assert again.exceptAll(saved).count() == 0 and saved.exceptAll(again).count() == 0


def test_scan_numbers_rows_of_tables_without_row_id(spark, built, tmp_path):
    run, _ = built
    path = str(tmp_path / "no_ids")
    run.saved_staging.orderBy("row_id").drop("row_id").coalesce(1).write.parquet(path)
    scanned = parquet_io.scan_with_positions(spark, path)
    assert scanned.columns[0] == "row_id"
    joined = scanned.join(run.saved_staging, ["row_id", "source_file", "sheet_row"])
    assert joined.count() == run.saved_staging.count()


def test_star_counts_match_the_files(spark, built):
    run, counts = built
    saved = star.read_star(spark, run.star_dir)
    assert counts == {name: df.count() for name, df in saved.tables().items()}
    assert counts["fact_orders"] == run.saved_staging.count()
    written = parquet_io.written_tables(spark, run.star_dir, list(star.STAR_TABLE_NAMES))
    assert {r.table_name: (r.row_count, r.column_count) for r in written.collect()} == {
        n: (counts[n], len(schemas.STAR_TABLES[n])) for n in star.STAR_TABLE_NAMES}


def test_load_in_plan_order_and_inventory(spark, built, tmp_path):
    run, counts = built
    w = fresh(spark, tmp_path)
    report = wh.warehouse_load(w, run.star_dir, plan(spark, FULL_PLAN)).collect()
    assert [(r.table_name, r.status, r.row_count) for r in report] == [
        (n, "loaded", counts[n]) for n in ("dim_customers", "dim_products", "dim_date", "fact_orders")]
    assert [r.table_name for r in wh.table_inventory(w).collect()] == sorted(counts)
    sizes, previews = wh.inspect_warehouse(w)
    assert {r.table_name: (r.row_count, r.column_count) for r in sizes.collect()} == {
        n: (counts[n], len(schemas.STAR_TABLES[n])) for n in counts}
    assert all(p.count() == 5 for p in previews.values())
    loaded = w.read("fact_orders")
    assert loaded.schema.fieldNames() == schemas.FACT_ORDERS.fieldNames()
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in schemas.FACT_ORDERS]


def test_missing_star_file_is_skipped_and_old_table_kept(spark, built, tmp_path):
    run, counts = built
    w = fresh(spark, tmp_path)
    w.write(spark.createDataFrame([(1,)], "x int"), "dim_date")
    rows = FULL_PLAN[:2] + [(3, "no_such_file.parquet", "dim_date", "replace")] + FULL_PLAN[3:]
    report = {r.table_name: (r.status, r.row_count)
              for r in wh.warehouse_load(w, run.star_dir, plan(spark, rows)).collect()}
    assert report["dim_date"] == ("skipped", None)
    assert w.read("dim_date").collect() == [(1,)]


def test_load_modes(spark, built, tmp_path):
    run, counts = built
    w = fresh(spark, tmp_path)
    fact = f"{run.star_dir}/fact_orders.parquet"
    n = counts["fact_orders"]
    assert wh.load_table(w, fact, "fact_orders", "replace") == n
    assert wh.load_table(w, fact, "fact_orders", "append") == n
    assert w.read("fact_orders").count() == 2 * n
    assert wh.load_table(w, fact, "fact_orders", "replace") == n
    assert w.read("fact_orders").count() == n
    with pytest.raises(Exception):
        wh.load_table(w, fact, "fact_orders", "fail")
    assert w.read("fact_orders").count() == n
    with pytest.raises(ValueError):
        wh.load_table(w, fact, "fact_orders", "merge")


def test_preview_and_bound_query(spark, built, tmp_path):
    run, _ = built
    w = fresh(spark, tmp_path)
    wh.warehouse_load(w, run.star_dir, plan(spark, FULL_PLAN))
    first = wh.table_preview(w, "fact_orders", 3, repeatable=True).collect()
    expected = (w.read("fact_orders").orderBy(*[F.asc_nulls_first(c) for c in schemas.FACT_ORDERS.fieldNames()])
                .limit(3).collect())
    assert first == expected
    assert wh.table_preview(w, "fact_orders", 0).count() == 0
    got = w.sql("SELECT count(*) AS n FROM fact_orders WHERE Quantity < :q", {"q": 0}).first().n
    assert got == w.read("fact_orders").where("Quantity < 0").count()


def test_warehouse_repr_hides_credentials(spark):
    # Made-up credentials: the repr must never show them.
    w = wh.Warehouse(spark, jdbc_url="jdbc:postgresql://db/retail",
                     jdbc_properties={"user": "etl", "password": "not-a-real-secret"})
    assert "not-a-real-secret" not in repr(w) and "etl" not in repr(w)
