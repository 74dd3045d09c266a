"""Incremental staging and star maintenance as the landing listing streams in."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import support
from tillroll import schemas
from tillroll.plans import reports, star
from tillroll.plans.run import LogRun
from tillroll.sources import tables
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs as stream_jobs
from tillroll.streaming import incremental, live
from tillroll.streaming.incremental import IncrementalStar


class FailingOnce(IncrementalStar):
    """Stops after merging one batch and before committing it, like a lost driver."""

    def __init__(self, *args, fail_batch, **kwargs):
        super().__init__(*args, **kwargs)
        self.fail_batch = fail_batch

    def _publish(self, star_rows, batch_id):
        super()._publish(star_rows, batch_id)
        if batch_id == self.fail_batch:
            raise RuntimeError("stopped before commit")


def split_listing(data_dir, landing, parts):
    listing = pq.read_table(os.path.join(data_dir, "workbook_files.parquet")).sort_by("arrived_at")
    bounds = [round(i * listing.num_rows / parts) for i in range(parts + 1)]
    paths = []
    for k in range(parts):
        path = os.path.join(landing, f"listing_{k}.parquet")
        pq.write_table(listing.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        # Listing files land in arrival order; the stream takes them by modification time.
        os.utime(path, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def streamed(spark, data_root, tmp_path_factory):
    data_dir = os.path.join(data_root, "sf0.001")
    root = tmp_path_factory.mktemp("stream")
    landing = root / "landing"
    landing.mkdir()
    stash = root / "stash"
    stash.mkdir()
    paths = split_listing(data_dir, str(stash), 3)
    warehouse = Warehouse.fresh_catalog_database(
        spark, f"live_{uuid.uuid4().hex[:10]}", str(root / "warehouse"))
    args = (spark, str(root / "state"), tables.invoice_lines(spark, data_dir),
            tables.sheet_cells(spark, data_dir))
    checkpoint = str(root / "checkpoint")

    def run(inc):
        landed = live.landed_workbooks(spark, str(landing), "listing_*.parquet", max_files_per_trigger=1)
        live.run_landing(landed, inc, checkpoint)

    os.rename(paths[0], landing / "listing_0.parquet")
    run(IncrementalStar(*args, warehouse=warehouse))
    os.rename(paths[1], landing / "listing_1.parquet")
    os.rename(paths[2], landing / "listing_2.parquet")
    with pytest.raises(Exception):
        run(FailingOnce(*args, warehouse=warehouse, fail_batch=2))
    inc = IncrementalStar(*args, warehouse=warehouse)
    run(inc)  # the restart resumes with the batch that did not commit
    return data_dir, inc


def arrival_numbered(spark, data_dir):
    """Batch staging renumbered by arrival time, path and sheet row."""
    batch = LogRun(spark, data_dir).staging.drop("row_id")
    files = tables.workbook_files(spark, data_dir).select("source_file", "arrived_at")
    pdf = batch.join(files, "source_file").toPandas()
    pdf = pdf.sort_values(["arrived_at", "source_file", "sheet_row"], kind="stable").reset_index(drop=True)
    pdf.insert(0, "row_id", range(len(pdf)))
    return pdf.drop(columns=["arrived_at"])


def test_every_workbook_staged_once_in_arrival_order(spark, streamed):
    data_dir, inc = streamed
    got = inc.table("staging").toPandas().sort_values("row_id").reset_index(drop=True)
    expected = arrival_numbered(spark, data_dir)
    support.assert_same_rows(got, expected, ordered=True)
    progress = inc.progress().toPandas()
    assert progress["source_file"].is_unique
    assert len(progress) == tables.workbook_files(spark, data_dir).count()


def test_star_equals_a_rebuild_over_the_incremental_staging(spark, streamed):
    _, inc = streamed
    rebuilt = star.build_star_frames(inc.table("staging"))
    for name in ("dim_customers", "dim_products", "dim_date", "fact_orders"):
        support.assert_same_rows(inc.table(name).toPandas(), rebuilt.tables()[name].toPandas())
    counts = {r.table_name: r.row_count for r in inc.counts().collect()}
    assert counts["fact_orders"] == inc.table("staging").count()


def test_live_reports_match_batch_reports(spark, streamed):
    data_dir, inc = streamed
    s = LogRun(spark, data_dir).star
    support.assert_same_rows(live.current_monthly_revenue(inc).toPandas(),
                             reports.monthly_revenue(s.fact_orders).toPandas(), ordered=True)
    rebuilt = star.build_star_frames(inc.table("staging"))
    support.assert_same_rows(live.current_top_products(inc).toPandas(),
                             reports.top_products(rebuilt.fact_orders, rebuilt.dim_products).toPandas(),
                             ordered=True)


def test_warehouse_holds_each_fact_once(spark, streamed):
    _, inc = streamed
    support.assert_same_rows(inc.warehouse_table("fact_orders").toPandas(),
                             inc.table("fact_orders").toPandas())


def test_replayed_batch_is_skipped(spark, streamed):
    _, inc = streamed
    before = inc.table("staging").count()
    committed = inc.progress().agg(F.min("batch_id")).first()[0]
    from tillroll import schemas
    inc.process_batch(spark.createDataFrame([], schemas.WORKBOOK_FILES), committed)
    assert inc.table("staging").count() == before


def test_batch_rows_are_those_of_its_workbooks(spark, streamed):
    data_dir, inc = streamed
    files = tables.workbook_files(spark, data_dir).select("source_file").limit(3).toPandas().source_file.tolist()
    lines = tables.invoice_lines(spark, data_dir)
    batch = spark.createDataFrame([(f,) for f in files], "source_file string")
    assert inc._batch_rows(lines, batch).count() == lines.where(F.col("source_file").isin(files)).count()


@pytest.mark.parametrize("files", [1, 3])
def test_listing_of_any_number_of_files_is_streamed_whole(spark, data_root, tmp_path, files):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ("invoice_lines", "sheet_cells"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    if files == 1:
        os.symlink(os.path.join(data_dir, "workbook_files.parquet"), tmp_path / "workbook_files.parquet")
    else:
        tables.workbook_files(spark, data_dir).repartition(files).write.parquet(str(tmp_path / "workbook_files.parquet"))
    got = stream_jobs.incremental_stage_orders(spark, str(tmp_path)).toPandas().sort_values("row_id").reset_index(drop=True)
    support.assert_same_rows(got, arrival_numbered(spark, data_dir), ordered=True)


def test_a_stream_refuses_tables_that_a_refresh_loaded(spark, scratch):
    warehouse = Warehouse.fresh_catalog_database(spark, "refreshed_test", f"{scratch}/warehouse")
    warehouse.write(spark.createDataFrame([("a", "MUG", 1)], schemas.DIM_PRODUCTS), "dim_products")
    no_lines, no_cells = (spark.createDataFrame([], s) for s in (schemas.INVOICE_LINES, schemas.SHEET_CELLS))
    with pytest.raises(ValueError, match="database of its own"):
        IncrementalStar(spark, f"{scratch}/state", no_lines, no_cells, warehouse)


class StoppedWhileCommitting(IncrementalStar):
    """Stops with half a progress record written, as a lost driver leaves it."""

    def __init__(self, *args, stop_at, **kwargs):
        super().__init__(*args, **kwargs)
        self.stop_at = stop_at

    def _commit(self, files, staged, batch_id, ends):
        if batch_id != self.stop_at:
            return super()._commit(files, staged, batch_id, ends)
        half = f"{self._batch_path('progress', batch_id)}/_temporary/0/_temporary/attempt_0"
        files.select("source_file").write.parquet(half)
        raise RuntimeError("stopped while committing")


def test_a_refreshed_star_is_followed_through_stops(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    files = tables.workbook_files(spark, data_dir)
    earlier = F.col("arrived_at") < F.lit(stream_jobs.FOLLOW_FROM).cast("timestamp_ntz")
    later = [r.source_file for r in files.where(~earlier).orderBy("arrived_at").select("source_file").collect()]
    batches = [later[:1], later[1:2], later[2:]]
    warehouse = Warehouse.fresh_catalog_database(spark, f"follow_{uuid.uuid4().hex[:10]}", str(tmp_path / "warehouse"))
    args = (spark, str(tmp_path / "state"), tables.invoice_lines(spark, data_dir), tables.sheet_cells(spark, data_dir), warehouse)

    def deliver(inc):
        inc.begin(data_dir, files.where(earlier), tables.load_plan(spark, data_dir))
        for i, batch in enumerate(batches):
            inc.process_batch(files.where(F.col("source_file").isin(batch)), i)

    for stop_at in (incremental.REFRESH_BATCH, 1):
        with pytest.raises(RuntimeError, match="stopped while committing"):
            deliver(StoppedWhileCommitting(*args, stop_at=stop_at))
    inc = IncrementalStar(*args)
    deliver(inc)
    expected = support.duckdb_over(data_dir).execute(stream_jobs.REFRESH_THEN_FOLLOW_SQL).fetchdf()
    support.assert_same_rows(inc.warehouse_table("fact_orders").toPandas(), expected)
    support.assert_same_rows(inc.table("fact_orders").toPandas(), expected)
    revenue = live.current_monthly_revenue(inc).toPandas()
    support.assert_same_rows(revenue, reports.monthly_revenue(inc.table("fact_orders")).toPandas(), ordered=True)
    with pytest.raises(ValueError, match="batches have built"):
        other = IncrementalStar(*args[:1], str(tmp_path / "other"), *args[2:4])
        other.process_batch(files.where(F.col("source_file").isin(batches[0])), 0)
        other.begin(data_dir, files)
