"""Incremental staging and star maintenance as workbooks land.

The landing folder's listing (``workbook_files`` rows) is read as a stream.
Each micro-batch of newly landed workbooks is staged and merged into the star
by :class:`IncrementalStar`:

* staging: the batch's lines (already-read rows, or rows decoded from cells)
  are cleaned and numbered after everything staged before, ordered by the
  workbook's arrival time, path and sheet row;
* dimensions: members seen for the first time are inserted with keys that
  continue the sequence; existing members never change key or attributes. The
  last keys given stand in the progress record, so no dimension is searched for them;
* fact: the batch's lines are keyed against the updated dimensions and
  appended;
* warehouse (optional): the batch's new dimension rows and facts are appended.

Row ids follow processing order: the listing stream delivers files by
modification time, which is arrival order as long as listings land in order.

Every output of a batch is written to a folder (or table partition) named after
the batch id, replacing whatever a failed earlier attempt left there, and a
progress record written last commits the batch. A rerun after a stop therefore
neither loses nor repeats a workbook, and a replayed batch is skipped.

A star can also begin with a full refresh of the workbooks landed so far
(:meth:`IncrementalStar.begin`). Its files are read where the refresh wrote them, and
the batches that follow extend them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.numbers import money
from ..operators.ordering import dense_keys
from ..plans import refresh as refresh_plan
from ..plans import staging as staging_plan
from ..plans import star as star_plan
from ..sources.cells import decode_cells
from ..sources.warehouse import Warehouse
from ..workspace import materialize

BATCH = "batch_id"
LOAD_BATCH = "load_batch"

PROGRESS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()),
    # As of the end of the batch, alike on all its rows.
    T.StructField("next_row_id", T.LongType()),
    T.StructField("last_customer_key", T.LongType()),
    T.StructField("last_product_key", T.LongType()),
])

ROLLUP_MONTHS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("partial", T.DecimalType(38, 12)),
])
ROLLUP_PRODUCTS = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("partial", T.DecimalType(38, 12)),
])

# Batch id of the empty partition that creates each state folder, and of a full refresh.
SEED_BATCH = -1
REFRESH_BATCH = -2


def _for_batch(dim: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose natural key is among the batch's members (null day included).

    The lookups that follow then join the batch with a table no larger than the
    batch itself.
    """
    if key == "invoice_date":
        keys = members.select(F.col(key).alias("_key"))
        return dim.join(keys, dim["invoice_date"].eqNullSafe(F.col("_key")),
                        "left_semi")
    keys = members.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    return dim.join(keys, dim[key] == F.col("_key"), "left_semi")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


class IncrementalStar:
    """Staging and star folders maintained batch by batch under ``state_dir``.

    ``lines`` and ``cells`` are the stores in which landed workbooks can be
    found (already-read rows, and workbooks still as cells).
    """

    def __init__(self, spark: SparkSession, state_dir: str, lines: DataFrame, cells: DataFrame,
                 warehouse: Warehouse | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.lines = lines
        self.cells = cells
        self.warehouse = warehouse
        self._check_warehouse()
        self._seed()
        self.refreshed = self._is_committed(REFRESH_BATCH)

    def _check_warehouse(self) -> None:
        """Refuse tables that a full refresh loaded: their keys are not this star's."""
        if self.warehouse is None:
            return
        for name in star_plan.STAR_TABLE_NAMES:
            if self.warehouse.exists(name) and LOAD_BATCH not in self.warehouse.read(name).columns:
                raise ValueError(f"{self.warehouse.qualified(name)} was not loaded by a stream; "
                                 "give the stream a database of its own")

    # --- storage layout ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}/{BATCH}={batch_id}"

    def _schemas(self) -> dict[str, T.StructType]:
        return {"progress": PROGRESS, "staging": schemas.STAGING, **schemas.STAR_TABLES,
                "rollup_months": ROLLUP_MONTHS, "rollup_products": ROLLUP_PRODUCTS}

    def _seed(self) -> None:
        """Create every state folder with an empty partition, so reads always find it.

        The seed partition has a batch id that is never committed, so it never
        contributes rows; an existing folder is left as it is.
        """
        def seed(name: str, schema: T.StructType) -> None:
            (self.spark.createDataFrame([], schema).write.mode("ignore")
             .parquet(self._batch_path(name, SEED_BATCH)))

        star_plan.run_concurrently({name: (lambda n=name, s=schema: seed(n, s))
                                    for name, schema in self._schemas().items()})

    def _refreshed(self) -> dict[str, str]:
        """Where a refresh writes the tables that batches extend."""
        star_dir = f"{self.path('refresh')}/star"
        return {"staging": f"{self.path('refresh')}/staging",
                **{name: f"{star_dir}/{name}.parquet" for name in star_plan.STAR_TABLE_NAMES}}

    def _read_all(self, name: str, schema: T.StructType) -> DataFrame:
        rows = self.spark.read.schema(_with_batch(schema)).parquet(self.path(name))
        if not self.refreshed or name not in self._refreshed():
            return rows
        first = self.spark.read.schema(schema).parquet(self._refreshed()[name])
        return first.withColumn(BATCH, F.lit(REFRESH_BATCH).cast("long")).unionByName(rows)

    def progress(self) -> DataFrame:
        """One row per committed workbook: when it arrived, its lines, its batch and that batch's last keys."""
        return self._read_all("progress", PROGRESS)

    def _is_committed(self, batch_id: int) -> bool:
        rows = self.spark.read.schema(_with_batch(PROGRESS)).parquet(self.path("progress"))
        return not rows.where(F.col(BATCH) == batch_id).isEmpty()

    def _commit(self, files: DataFrame, staged: DataFrame, batch_id: int, ends: dict[str, int]) -> None:
        """Write the batch's progress last, as one small file: its arrival commits the whole batch at once."""
        per_file = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
        record = files.select("source_file", "arrived_at").join(per_file, "source_file", "left").select(
            "source_file", "arrived_at", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
            *[F.lit(ends[name]).cast("long").alias(name) for name in ("next_row_id", "last_customer_key", "last_product_key")])
        record.coalesce(1).write.mode("overwrite").parquet(self._batch_path("progress", batch_id))

    # --- a full refresh to begin with -------------------------------------------------

    def begin(self, data_dir: str, files: DataFrame, plan: DataFrame | None = None) -> None:
        """Fully refresh staging, star and warehouse from ``files``, the workbooks landed so far.

        Does nothing once it is committed; after a stop before that it starts anew. The
        stream that follows must be given the later workbooks only after this.
        """
        if self.refreshed or files.isEmpty():
            return
        if not self.progress().isEmpty():
            raise ValueError("a star that batches have built already can't begin with a refresh")
        refresh_plan.full_refresh(self.spark, data_dir, self.path("refresh"), self.warehouse, plan,
                                  files=files, partition=(LOAD_BATCH, REFRESH_BATCH))
        saved = {name: self.spark.read.schema(schemas.STAR_TABLES.get(name, schemas.STAGING)).parquet(path)
                 for name, path in self._refreshed().items()}
        self._roll_up(saved["fact_orders"], REFRESH_BATCH)
        # Keys and positions are dense, so the counts are also the last ones given.
        self._commit(files, saved["staging"], REFRESH_BATCH, {
            "next_row_id": saved["staging"].count(), "last_customer_key": saved["dim_customers"].count(),
            "last_product_key": saved["dim_products"].count()})
        self.refreshed = True

    def committed(self, name: str, before: int | None = None) -> DataFrame:
        """Rows of a maintained table from committed batches (optionally before one)."""
        schema = schemas.STAGING if name == "staging" else schemas.STAR_TABLES[name]
        rows = self._read_all(name, schema)
        done = self.progress().select(BATCH).distinct()
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
            done = done.where(F.col(BATCH) < before)
        return rows.join(done, BATCH, "left_semi")

    def table(self, name: str) -> DataFrame:
        """A maintained table as of the last committed batch, without the batch column."""
        return self.committed(name).drop(BATCH)

    # --- one micro-batch --------------------------------------------------------------

    def process_batch(self, landed: DataFrame, batch_id: int) -> None:
        """Stage and merge the workbooks of one micro-batch, exactly once."""
        if self._is_committed(batch_id):
            return  # by an earlier attempt
        done = self.progress()
        ends = done.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in
                          ("next_row_id", "last_customer_key", "last_product_key")]).first().asDict()
        landed = landed.select("source_file", "arrived_at", "date1904")
        # Only the progress rows of this batch's workbooks matter: a semi-join
        # with the (small) batch keeps the anti-join small however long the log.
        seen = done.select("source_file").join(
            landed.select("source_file"), "source_file", "left_semi")
        files = landed.join(seen, "source_file", "left_anti")
        # The batch's workbook list is read five times below: write it once.
        files = materialize(files, "batch-files")

        staged = self._stage(files, batch_id, ends)
        star_rows = self._merge(staged, batch_id, ends)
        if self.warehouse is not None:
            self._publish(star_rows, batch_id)
        self._commit(files, staged, batch_id, ends)

    def _batch_rows(self, store: DataFrame, files: DataFrame) -> DataFrame:
        """Rows of ``store`` that belong to the batch's workbooks."""
        return store.join(files.select("source_file"), "source_file", "left_semi")

    def _stage(self, files: DataFrame, batch_id: int, ends: dict[str, int]) -> DataFrame:
        """Write the batch's staging rows and move ``ends`` past them."""
        decoded = decode_cells(self._batch_rows(self.cells, files),
                               files.select("source_file", "date1904"))
        # The join that adds the arrival also picks the batch's lines.
        log = staging_plan.log_from(self.lines, decoded).join(
            files.select("source_file", "arrived_at"), "source_file", "inner")
        numbered = staging_plan.number_rows(
            log, ("arrived_at", "source_file"), start=ends["next_row_id"], values=staging_plan.clean)
        path = self._batch_path("staging", batch_id)
        ends["next_row_id"] += star_plan.write_table(numbered, path)
        return self.spark.read.schema(schemas.STAGING).parquet(path)

    def _merge(self, staged: DataFrame, batch_id: int, ends: dict[str, int]) -> dict[str, DataFrame]:
        """Write the batch's new members and facts, and move the last keys in ``ends`` past the members."""
        known: dict[str, DataFrame] = {}

        def find_known(name: str, members: DataFrame, key: str) -> DataFrame:
            """The batch's members that the dimension has already: read once, for new members and facts alike."""
            dim = self.committed(name, before=batch_id).drop(BATCH)
            known[name] = materialize(_for_batch(dim, members, key), f"known-{name}")
            return known[name]

        def insert(name: str, fresh: DataFrame) -> int:
            return star_plan.write_table(fresh.select(*schemas.STAR_TABLES[name].fieldNames()), self._batch_path(name, batch_id))

        def new_customers() -> None:
            members = materialize(star_plan.customer_members(staged), "batch-customers")
            fresh = members.join(find_known("dim_customers", members, "CustomerID"), "CustomerID", "left_anti")
            ends["last_customer_key"] += insert("dim_customers", dense_keys(
                fresh, "first_row_id", "customer_key", ends["last_customer_key"], name="new-customers"))

        def new_products() -> None:
            members = materialize(star_plan.product_members(staged), "batch-products")
            fresh = members.join(find_known("dim_products", members, "StockCode"), "StockCode", "left_anti")
            ends["last_product_key"] += insert("dim_products", dense_keys(
                fresh, "first_row_id", "product_key", ends["last_product_key"], name="new-products"))

        def new_days() -> None:
            days = materialize(star_plan.positional_date_key(staged), "batch-days")
            seen = find_known("dim_date", days, "invoice_date").select(F.col("invoice_date").alias("_seen"))
            insert("dim_date", star_plan.date_attributes(
                days.join(seen, days["invoice_date"].eqNullSafe(seen["_seen"]), "left_anti")))

        # New members of the three dimensions are independent: built side by side.
        star_plan.run_concurrently({"customers": new_customers, "products": new_products, "days": new_days})
        new_rows = {name: self.spark.read.schema(schemas.STAR_TABLES[name]).parquet(self._batch_path(name, batch_id))
                    for name in known}

        # The batch's lines only need the dimension rows of their own keys.
        fact = star_plan.fact_orders(staged, *[known[name].unionByName(new_rows[name])
                                               for name in ("dim_customers", "dim_products", "dim_date")])
        fact.write.mode("overwrite").parquet(self._batch_path("fact_orders", batch_id))
        new_rows["fact_orders"] = self.spark.read.schema(schemas.FACT_ORDERS).parquet(
            self._batch_path("fact_orders", batch_id))
        self._roll_up(new_rows["fact_orders"], batch_id)
        return new_rows

    def _roll_up(self, fact: DataFrame, batch_id: int) -> None:
        """Per-batch partial revenue by month and by product, for the live reports.

        Lines update the month of their own date however late they land: a
        month's revenue is the sum of its partials over all committed batches.
        """
        # Exact amounts are costly to make of doubles, so that the fact is summed once for both.
        sums = materialize(fact.groupBy(F.year("invoice_date").cast("int").alias("year"),
                                        F.month("invoice_date").cast("int").alias("month"), "product_key")
                           .agg(F.sum(money(F.col("line_total"))).alias("partial")), "revenue-sums")
        months = sums.groupBy("year", "month").agg(F.sum("partial").alias("partial"))
        products = sums.groupBy("product_key").agg(F.sum("partial").alias("partial"))
        star_plan.run_concurrently({
            name: (lambda n=name, df=df: df.write.mode("overwrite").parquet(self._batch_path(n, batch_id)))
            for name, df in (("rollup_months", months), ("rollup_products", products))})

    def rollup(self, name: str) -> DataFrame:
        """Committed per-batch partials of ``rollup_months`` or ``rollup_products``."""
        schema = ROLLUP_MONTHS if name == "rollup_months" else ROLLUP_PRODUCTS
        done = self.progress().select(BATCH).distinct()
        return (self._read_all(name, schema)
                .join(done, BATCH, "left_semi").drop(BATCH))

    def _publish(self, star_rows: dict[str, DataFrame], batch_id: int) -> None:
        """Append the batch's new star rows to the warehouse, replacing a failed attempt.

        Warehouse tables are partitioned by the batch that loaded them, so a
        batch overwrites only its own partition and is never loaded twice.
        """
        for name in ("dim_customers", "dim_products", "dim_date", "fact_orders"):
            target = self.warehouse.qualified(name)
            if not self.warehouse.exists(name):
                empty = star_rows[name].limit(0).withColumn(LOAD_BATCH, F.lit(None).cast("long"))
                empty.write.partitionBy(LOAD_BATCH).format("parquet").saveAsTable(target)
            view = f"_tillroll_batch_{name}_{batch_id}"
            star_rows[name].createOrReplaceTempView(view)
            try:
                # A static partition: only this batch's rows are replaced.
                self.spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({LOAD_BATCH} = {int(batch_id)}) "
                               f"SELECT * FROM {view}")
            finally:
                self.spark.catalog.dropTempView(view)

    def warehouse_table(self, name: str) -> DataFrame:
        """A warehouse table appended by this pipeline, batches of committed loads only."""
        if not self.warehouse.exists(name):  # nothing has landed yet
            return self.spark.createDataFrame([], schemas.STAR_TABLES[name])
        done = self.progress().select(F.col(BATCH).alias(LOAD_BATCH)).distinct()
        return (self.warehouse.read(name).join(done, LOAD_BATCH, "left_semi")
                .drop(LOAD_BATCH))

    def counts(self) -> DataFrame:
        """(table_name, row_count) of the four star tables as committed."""
        parts = [self.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count")
                 for name in star_plan.STAR_TABLE_NAMES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

