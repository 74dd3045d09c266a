"""Publishing star tables to a warehouse and reading them back.

The default warehouse is a database of the Spark catalog: each load is one
distributed write job and queries run on the cluster. A JDBC database can be
used instead; then each partition writes over its own connection in batches.
Credentials are taken from the caller and are never logged or echoed.

Load modes: ``replace`` drops and recreates
the table, ``append`` adds rows, ``fail`` refuses to touch an existing table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .query_text import bind, key_ranges

LOAD_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Rows per insert statement for JDBC loads.
JDBC_BATCH_ROWS = 1000


def save_mode(if_exists: str) -> str:
    try:
        return LOAD_MODES[if_exists]
    except KeyError:
        raise ValueError(f"if_exists must be one of {sorted(LOAD_MODES)}, got {if_exists!r}") from None


class Warehouse:
    """A target database: a Spark catalog database, or a JDBC URL."""

    def __init__(self, spark: SparkSession, database: str = "default",
                 jdbc_url: str | None = None, jdbc_properties: Mapping[str, str] | None = None,
                 max_connections: int | None = None):
        self.spark = spark
        self.database = database
        self.jdbc_url = jdbc_url
        self._jdbc_properties = dict(jdbc_properties or {})
        self.max_connections = max_connections

    def __repr__(self) -> str:
        # Never include connection properties: they hold credentials.
        target = "jdbc" if self.jdbc_url else f"catalog database {self.database!r}"
        return f"Warehouse({target})"

    @classmethod
    def fresh_catalog_database(cls, spark: SparkSession, name: str, location: str) -> "Warehouse":
        """Create a new, empty catalog database stored at ``location``."""
        spark.sql("CREATE DATABASE IDENTIFIER(:db) LOCATION '" + location.replace("'", "''") + "'",
                  args={"db": name})
        return cls(spark, database=name)

    def qualified(self, table: str) -> str:
        return table if self.jdbc_url else f"`{self.database}`.`{table}`"

    def write(self, df: DataFrame, table: str, if_exists: str = "replace",
              partition: tuple[str, int] | None = None) -> int:
        """Write ``df`` to ``table`` under a load mode; returns the rows written.

        On the catalog, ``partition`` puts all rows under one value of a partition column.
        """
        mode = save_mode(if_exists)
        seen = Observation()
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if self.jdbc_url:
            writer = observed.write.mode(mode).option("batchsize", JDBC_BATCH_ROWS)
            if self.max_connections:
                writer = writer.option("numPartitions", self.max_connections)
            writer.jdbc(self.jdbc_url, table, properties=self._jdbc_properties)
        else:
            writer = observed.write
            if partition:
                writer = observed.withColumn(partition[0], F.lit(partition[1]).cast("long")).write.partitionBy(partition[0])
            writer.mode(mode).format("parquet").saveAsTable(self.qualified(table))
        return int(seen.get["rows"])

    def refill(self, df: DataFrame, table: str) -> None:
        """Put ``df`` in place of a table's rows; unlike a replaced table, it exists throughout."""
        if self.jdbc_url:
            df.write.mode("overwrite").option("truncate", "true").option("batchsize", JDBC_BATCH_ROWS).jdbc(
                self.jdbc_url, table, properties=self._jdbc_properties)
        else:
            df.select(*self.read(table).columns).write.insertInto(self.qualified(table), overwrite=True)

    def read(self, table: str, split_by: str | None = None, ranges: int = 8,
             bounds: tuple[int, int] | None = None) -> DataFrame:
        """All rows of a table.

        With ``split_by``, a whole-number column, it is read in so many key ranges side by
        side: over a connection each in a database, in scans of their own on the catalog.
        ``bounds`` places the ranges (default: the column's least and largest value). Every
        row comes once, rows beyond the bounds or without a key too.
        """
        if not split_by:
            return self._jdbc(table) if self.jdbc_url else self.spark.table(self.qualified(table))
        quote = '"' if self.jdbc_url else "`"
        column = quote + split_by.replace(quote, quote * 2) + quote
        if bounds is None:
            ends = self.sql(f"SELECT min({column}) AS low, max({column}) AS high FROM {table}").first()
            bounds = (ends[0] or 0, ends[1] or 0)
        conditions = key_ranges(column, int(bounds[0]), int(bounds[1]), ranges)
        if self.jdbc_url:
            return self._jdbc(table, predicates=conditions)
        whole = self.spark.table(self.qualified(table))
        return reduce(DataFrame.unionByName, [whole.where(condition) for condition in conditions])

    def _jdbc(self, table: str, **options: object) -> DataFrame:
        return self.spark.read.jdbc(self.jdbc_url, table, properties=dict(self._jdbc_properties, preferTimestampNTZ="true"), **options)

    def exists(self, table: str) -> bool:
        if self.jdbc_url:
            return table.lower() in (name.lower() for name in self.base_tables())
        return self.spark.catalog.tableExists(f"`{self.database}`.`{table}`")

    def base_tables(self) -> list[str]:
        """Names of the warehouse's base tables, views and temporary tables excluded."""
        if self.jdbc_url:
            listing = self.spark.read.jdbc(
                self.jdbc_url,
                "(SELECT table_name FROM information_schema.tables "
                "WHERE table_type = 'BASE TABLE' AND table_schema = current_schema()) t",
                properties=self._jdbc_properties)
            return sorted(r[0] for r in listing.collect())
        return sorted(t.name for t in self.spark.catalog.listTables(self.database)
                      if not t.isTemporary and (t.tableType or "").upper() != "VIEW")

    def sql(self, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run query text with bound parameters (``:name``); tables resolve in this database.

        Spark can't pass values to a database, so they go into its text as typed literals.
        """
        if self.jdbc_url:
            return self._jdbc(f"({bind(text, args or {})}) q")
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            # Analysis happens here, so later use of the DataFrame needs no current database.
            return self.spark.sql(text, args=dict(args or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(previous)


def load_table(warehouse: Warehouse, parquet_path: str, table: str,
               if_exists: str = "replace") -> int:
    """Copy one saved Parquet table into a warehouse table; returns rows written."""
    df = warehouse.spark.read.parquet(parquet_path)
    return warehouse.write(df, table, if_exists)


def warehouse_load(warehouse: Warehouse, star_dir: str, plan: DataFrame,
                   partition: tuple[str, int] | None = None) -> DataFrame:
    """Load saved star files into warehouse tables in plan order.

    ``plan`` holds (ordinal, parquet_file, table_name, if_exists); it is a
    small control table, read on the driver. A star file that is missing is
    skipped and any existing table of that name is left untouched. Returns
    (table_name, status, row_count) per plan row, row_count null when skipped.
    """
    spark = warehouse.spark
    steps = sorted(plan.select("ordinal", "parquet_file", "table_name", "if_exists").collect(),
                   key=lambda r: r["ordinal"])
    report = []
    for step in steps:
        path = f"{star_dir.rstrip('/')}/{step['parquet_file']}"
        try:
            source = spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
                raise
            report.append((step["table_name"], "skipped", None))
            continue
        rows = warehouse.write(source, step["table_name"], step["if_exists"], partition)
        report.append((step["table_name"], "loaded", rows))
    return spark.createDataFrame(report, "table_name string, status string, row_count bigint")


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """One row per base table of the warehouse: its name as stored."""
    return warehouse.spark.createDataFrame([(t,) for t in warehouse.base_tables()],
                                           "table_name string")


def table_preview(warehouse: Warehouse, table: str, n: int = 5,
                  repeatable: bool = False) -> DataFrame:
    """Up to ``n`` actual rows of a table; with ``repeatable`` the first ``n`` by all columns."""
    if n < 0:
        raise ValueError("the preview size must not be negative")
    df = warehouse.read(table)
    if repeatable:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in df.columns])
    return df.limit(n)


def inspect_warehouse(warehouse: Warehouse, preview_rows: int = 5) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Sizes of every base table, and a few rows of each.

    Returns (table_name, row_count, column_count) per table, and a preview
    DataFrame per table.
    """
    sizes = []
    previews = {}
    for name in warehouse.base_tables():
        df = warehouse.read(name)
        sizes.append((name, df.count(), len(df.columns)))
        previews[name] = table_preview(warehouse, name, preview_rows)
    frame = warehouse.spark.createDataFrame(
        sizes, "table_name string, row_count bigint, column_count int")
    return frame, previews


# Amounts are summed as exact decimals. A revenue below half a penny gives no growth.
PRODUCT_GROWTH_QUERY = """
WITH sales AS (
  SELECT p.Description AS description, f.invoice_date >= add_months(CAST(:day AS DATE), -12) AS is_current,
         CAST(f.line_total AS DECIMAL(38, 12)) AS amount
  FROM fact_orders f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.invoice_date >= add_months(CAST(:day AS DATE), -24) AND f.invoice_date < CAST(:day AS DATE)
),
years AS (
  SELECT description, CAST(sum(amount) FILTER (WHERE NOT is_current) AS DOUBLE) AS revenue_previous,
         CAST(sum(amount) FILTER (WHERE is_current) AS DOUBLE) AS revenue_current
  FROM sales GROUP BY description
)
SELECT description, revenue_previous, revenue_current,
       CASE WHEN revenue_previous >= 0.005 THEN revenue_current / revenue_previous END AS growth
FROM years
"""


def product_growth(warehouse: Warehouse, day: str) -> DataFrame:
    """Net revenue per description in the year before ``day`` and in the year before that.

    ``day`` (yyyy-MM-dd) is a bound value: other text is an error and never part of the query.
    """
    return warehouse.sql(PRODUCT_GROWTH_QUERY, {"day": date.fromisoformat(day)})
