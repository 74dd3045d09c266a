"""The star schema: customer, product and date dimensions around an order-line fact.

Dimension members take the attributes of their first staging row and are
keyed by first appearance (``customer_key``, ``product_key``: 1..N) or by the
first position of the day (``date_key``: lowest ``row_id`` + 1). The fact keeps
every staging row, with surrogate keys in place of natural keys and the line
total as its measure.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates
from ..functions.numbers import line_total
from ..operators.joins import lookup_key
from ..operators.ordering import dense_keys, first_appearance
from ..workspace import materialize

STAR_TABLE_NAMES = ("dim_customers", "dim_products", "dim_date", "fact_orders")

T = TypeVar("T")


def drop_guests(staging: DataFrame) -> DataFrame:
    """Staging rows that carry a customer number; the only row filter of the star."""
    return staging.where(F.col("CustomerID").isNotNull())


def customer_members(staging: DataFrame) -> DataFrame:
    """(CustomerID, Country, first_row_id) per known customer."""
    return first_appearance(drop_guests(staging), "CustomerID", ["Country"])


def product_members(staging: DataFrame) -> DataFrame:
    """(StockCode, Description, first_row_id) per exact stock code."""
    return first_appearance(staging, "StockCode", ["Description"])


def dim_customers(staging: DataFrame, start_after: int = 0) -> DataFrame:
    # No intermediate table may tie a customer to a line: erasing customers doesn't reach it.
    keyed = dense_keys(customer_members(staging), "first_row_id", "customer_key",
                       start_after=start_after, name="dim-customers", keep=["CustomerID", "Country"])
    return keyed.select(*schemas.DIM_CUSTOMERS.fieldNames())


def dim_products(staging: DataFrame, start_after: int = 0) -> DataFrame:
    keyed = dense_keys(product_members(staging), "first_row_id", "product_key",
                       start_after=start_after, name="dim-products")
    return keyed.select(*schemas.DIM_PRODUCTS.fieldNames())


def distinct_days(staging: DataFrame) -> DataFrame:
    """(invoice_date, first_row_id): each distinct day, null included, and its first row."""
    return (staging.groupBy(dates.truncate_to_day(F.col("InvoiceDate")).alias("invoice_date"))
            .agg(F.min("row_id").alias("first_row_id")))


def positional_date_key(staging: DataFrame) -> DataFrame:
    """(invoice_date, date_key) with the key the day's first position plus one."""
    return distinct_days(staging).select(
        "invoice_date", (F.col("first_row_id") + 1).alias("date_key"))


def date_attributes(days: DataFrame) -> DataFrame:
    """Calendar attributes of each ``invoice_date``; all null on the null day."""
    d = F.col("invoice_date")
    return days.select(
        "invoice_date", "date_key",
        dates.year(d).alias("year"), dates.month(d).alias("month"), dates.day(d).alias("day"),
        dates.weekday(d).alias("weekday"), dates.month_name(d).alias("month_name"))


def sort_days(dim_date_df: DataFrame) -> DataFrame:
    """Days ascending with the null day last."""
    return dim_date_df.orderBy(F.asc_nulls_last("invoice_date"))


def dim_date(staging: DataFrame) -> DataFrame:
    """One row per day in the log (and one for a null date), ordered by day."""
    return sort_days(date_attributes(positional_date_key(staging)))


FACT_COLUMNS = tuple(schemas.FACT_ORDERS.fieldNames())


def fact_orders(staging: DataFrame, dim_cust: DataFrame | None, dim_prod: DataFrame | None,
                dim_day: DataFrame | None,
                columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Every staging row with its surrogate keys and line total.

    ``columns`` selects fact columns (default: all, in table order); a key
    lookup whose column is not wanted is not performed, which is exact because
    each lookup is a many-to-one left join that never changes the row count.
    """
    wanted = list(columns or FACT_COLUMNS)
    rows = staging.select(
        "row_id", "CustomerID", "StockCode", "InvoiceNo", "Quantity", "UnitPrice",
        dates.truncate_to_day(F.col("InvoiceDate")).alias("invoice_date"))
    if "customer_key" in wanted:
        rows = lookup_customer_key(rows, dim_cust)
    if "product_key" in wanted:
        rows = lookup_product_key(rows, dim_prod)
    if "date_key" in wanted:
        rows = lookup_date_key(rows, dim_day)
    exprs = {c: F.col(c) for c in FACT_COLUMNS}
    exprs["line_total"] = line_total(F.col("Quantity"), F.col("UnitPrice")).alias("line_total")
    return rows.select(*[exprs[c] for c in wanted])


def lookup_customer_key(rows: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Attach ``customer_key``; guests keep a null key and never enter the join."""
    return lookup_key(rows, dim_cust, "CustomerID", "customer_key",
                      spread_col=F.col("row_id"))


def lookup_product_key(rows: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Attach ``product_key`` by exact, case-sensitive stock code; a null code has a key of its own."""
    return lookup_key(rows, dim_prod, "StockCode", "product_key", null_matches=True)


def lookup_date_key(rows: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Attach ``date_key`` by day; a null day matches the dimension's null row."""
    if "invoice_date" not in rows.columns:
        rows = rows.withColumn("invoice_date", dates.truncate_to_day(F.col("InvoiceDate")))
    return lookup_key(rows, dim_day, "invoice_date", "date_key", null_matches=True)


def join_fact_date(fact: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Fact rows with the calendar attributes of their day."""
    attrs = dim_day.select("date_key", "year", "month", "day", "weekday", "month_name")
    return fact.join(attrs, "date_key", "inner").select(
        "date_key", "customer_key", "product_key", "InvoiceNo", "Quantity", "UnitPrice",
        "line_total", "invoice_date", "year", "month", "day", "weekday", "month_name")


def join_fact_product(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Fact rows with the product dimension's description of their code."""
    names = dim_prod.select("product_key", "Description")
    return fact.join(names, "product_key", "inner").select(
        "product_key", "invoice_date", "date_key", "customer_key", "InvoiceNo", "Quantity",
        "UnitPrice", "line_total", "Description")


class Star:
    """The four star tables as DataFrames."""

    def __init__(self, dim_customers: DataFrame, dim_products: DataFrame,
                 dim_date: DataFrame, fact_orders: DataFrame):
        self.dim_customers = dim_customers
        self.dim_products = dim_products
        self.dim_date = dim_date
        self.fact_orders = fact_orders

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "dim_date": self.dim_date, "fact_orders": self.fact_orders}

    def fact(self, columns: list[str] | tuple[str, ...]) -> DataFrame:
        """The fact's ``columns`` only."""
        return self.fact_orders.select(*columns)


class StarBuild(Star):
    """The star over staging, each table built on first use.

    Dimensions are written under the checkpoint folder once, so the fact's lookups
    and every report read them instead of re-aggregating staging.
    """

    def __init__(self, staging: DataFrame):
        self.staging = staging

    @cached_property
    def dim_customers(self) -> DataFrame:
        return materialize(dim_customers(self.staging), "dim-customers")

    @cached_property
    def dim_products(self) -> DataFrame:
        return materialize(dim_products(self.staging), "dim-products")

    @cached_property
    def dim_date(self) -> DataFrame:
        return sort_days(materialize(date_attributes(positional_date_key(self.staging)), "dim-date"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.fact(FACT_COLUMNS)

    def fact(self, columns: list[str] | tuple[str, ...]) -> DataFrame:
        """Fact columns, performing only the key lookups those columns need."""
        needed = {"customer_key": "dim_customers", "product_key": "dim_products",
                  "date_key": "dim_date"}
        wanted = [needed[c] for c in columns if c in needed]
        if len(wanted) > 1:
            # Build the dimensions this fact needs side by side.
            run_concurrently({name: (lambda n=name: getattr(self, n)) for name in wanted})
        return fact_orders(
            self.staging,
            self.dim_customers if "customer_key" in columns else None,
            self.dim_products if "product_key" in columns else None,
            self.dim_date if "date_key" in columns else None,
            columns)


class KeylessStar:
    """Fact and dimensions for reports, straight from staged lines in any order.

    Natural keys stand in for the surrogate ones, so the log is neither sorted nor
    written. ``placed`` are the same lines with a ``position``: a member's first line has the least.
    """

    def __init__(self, lines: DataFrame, placed: DataFrame):
        self.lines = lines
        self.placed = placed

    def _members(self, lines: DataFrame, natural_key: str, attr: str, key: str) -> DataFrame:
        first = first_appearance(lines, natural_key, [attr], "position")
        return first.select(natural_key, attr, F.col(natural_key).alias(key))

    @property
    def dim_customers(self) -> DataFrame:
        return self._members(drop_guests(self.placed), "CustomerID", "Country", "customer_key")

    @property
    def dim_products(self) -> DataFrame:
        return self._members(self.placed, "StockCode", "Description", "product_key")

    def fact(self, columns: list[str] | tuple[str, ...]) -> DataFrame:
        """These fact columns of every line."""
        made = {"invoice_date": dates.truncate_to_day(F.col("InvoiceDate")),
                "customer_key": F.col("CustomerID"), "product_key": F.col("StockCode"),
                "line_total": line_total(F.col("Quantity"), F.col("UnitPrice"))}
        return self.lines.select(*[made.get(c, F.col(c)).alias(c) for c in columns])


def build_star_frames(staging: DataFrame) -> StarBuild:
    """The star over staging; tables are built when first used."""
    return StarBuild(staging)


def read_star(spark: SparkSession, star_dir: str) -> Star:
    """The four star tables saved under ``star_dir``."""
    frames = {name: spark.read.schema(schemas.STAR_TABLES[name])
              .parquet(f"{star_dir.rstrip('/')}/{name}.parquet")
              for name in STAR_TABLE_NAMES}
    return Star(frames["dim_customers"], frames["dim_products"],
                frames["dim_date"], frames["fact_orders"])


def run_concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from separate driver threads; return their results.

    Spark schedules jobs from several threads at once, which keeps executors
    busy while each action's own small jobs (sampling, counting) wait on each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def write_table(df: DataFrame, path: str) -> int:
    """Overwrite one Parquet dataset and return the rows written (counted during the write)."""
    from pyspark.sql import Observation
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def build_star(staging: DataFrame, star_dir: str) -> DataFrame:
    """Build and save the star under ``star_dir``; one row per table written.

    The dimensions are written first and the fact is keyed from the saved
    dimensions, so the fact and its dimensions always agree.
    """
    spark = staging.sparkSession
    star_dir = star_dir.rstrip("/")
    builders = {"dim_customers": dim_customers, "dim_products": dim_products, "dim_date": dim_date}
    # The three dimensions are independent: their jobs run side by side.
    counts = run_concurrently({
        name: (lambda n=name, b=build: write_table(b(staging), f"{star_dir}/{n}.parquet"))
        for name, build in builders.items()})
    saved = read_star_dimensions(spark, star_dir)
    fact = fact_orders(staging, *saved)
    counts["fact_orders"] = write_table(fact, f"{star_dir}/fact_orders.parquet")
    return spark.createDataFrame(
        [(name, counts[name]) for name in STAR_TABLE_NAMES],
        "table_name string, row_count bigint")


def read_star_dimensions(spark: SparkSession, star_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(spark.read.schema(schemas.STAR_TABLES[n]).parquet(f"{star_dir}/{n}.parquet")
                 for n in ("dim_customers", "dim_products", "dim_date"))


# Reference statements of the star in DuckDB SQL over the landed tables, used
# by the tests. Unpartitioned row_number() is fine for checking small tables
# but is not how the engine computes keys.
_STAR_CTES = {
    "dim_customers": """
SELECT CustomerID, arg_min_null(Country, row_id) AS Country,
       CAST(row_number() OVER (ORDER BY min(row_id)) AS BIGINT) AS customer_key
FROM staging WHERE CustomerID IS NOT NULL GROUP BY CustomerID""",
    "dim_products": """
SELECT StockCode, arg_min_null(Description, row_id) AS Description,
       CAST(row_number() OVER (ORDER BY min(row_id)) AS BIGINT) AS product_key
FROM staging GROUP BY StockCode""",
    "dim_date": """
SELECT CAST(d AS TIMESTAMP) AS invoice_date, min(row_id) + 1 AS date_key,
       CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, CAST(isodow(d) - 1 AS INT) AS weekday,
       monthname(d) AS month_name
FROM (SELECT CAST(InvoiceDate AS DATE) AS d, row_id FROM staging) t
GROUP BY d ORDER BY d NULLS LAST""",
    "fact_orders": """
SELECT d.invoice_date, d.date_key, c.customer_key, p.product_key, s.InvoiceNo, s.Quantity,
       s.UnitPrice, s.Quantity * s.UnitPrice AS line_total
FROM staging s
LEFT JOIN dim_customers c ON s.CustomerID = c.CustomerID
LEFT JOIN dim_products p ON s.StockCode = p.StockCode
LEFT JOIN dim_date d
  ON CAST(CAST(s.InvoiceDate AS DATE) AS TIMESTAMP) IS NOT DISTINCT FROM d.invoice_date""",
}


def star_sql(select: str, staging_sql: str | None = None) -> str:
    """``select`` over the reference star: staging and the four tables as named CTEs."""
    from .staging import STAGING_SQL
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in _STAR_CTES.items())
    return f"WITH staging AS ({staging_sql or STAGING_SQL}),\n{ctes}\n{select}"


DIM_CUSTOMERS_SQL = star_sql("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = star_sql("SELECT * FROM dim_products")
DIM_DATE_SQL = star_sql("SELECT * FROM dim_date ORDER BY invoice_date NULLS LAST")
FACT_ORDERS_SQL = star_sql("SELECT * FROM fact_orders")
DROP_GUESTS_SQL = star_sql("SELECT * FROM staging WHERE CustomerID IS NOT NULL")
DEDUP_KEEP_FIRST_SQL = star_sql(
    "SELECT * FROM staging QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY row_id) = 1")
DENSE_SURROGATE_KEY_SQL = star_sql(
    "SELECT StockCode, min(row_id) AS first_row_id, "
    "CAST(row_number() OVER (ORDER BY min(row_id)) AS BIGINT) AS product_key "
    "FROM staging GROUP BY StockCode")
DISTINCT_DAYS_SQL = star_sql(
    "SELECT CAST(CAST(InvoiceDate AS DATE) AS TIMESTAMP) AS invoice_date, min(row_id) AS first_row_id "
    "FROM staging GROUP BY 1")
POSITIONAL_DATE_KEY_SQL = star_sql("SELECT invoice_date, date_key FROM dim_date")
SORT_DAYS_SQL = DIM_DATE_SQL
LOOKUP_CUSTOMER_KEY_SQL = star_sql(
    "SELECT s.row_id, s.CustomerID, c.customer_key FROM staging s "
    "LEFT JOIN dim_customers c ON s.CustomerID = c.CustomerID")
LOOKUP_PRODUCT_KEY_SQL = star_sql(
    "SELECT s.row_id, s.StockCode, p.product_key FROM staging s "
    "LEFT JOIN dim_products p ON s.StockCode = p.StockCode")
LOOKUP_DATE_KEY_SQL = star_sql(
    "SELECT s.row_id, d.invoice_date, d.date_key FROM staging s LEFT JOIN dim_date d "
    "ON CAST(CAST(s.InvoiceDate AS DATE) AS TIMESTAMP) IS NOT DISTINCT FROM d.invoice_date")
JOIN_FACT_DATE_SQL = star_sql(
    "SELECT f.date_key, f.customer_key, f.product_key, f.InvoiceNo, f.Quantity, f.UnitPrice, "
    "f.line_total, f.invoice_date, d.year, d.month, d.day, d.weekday, d.month_name "
    "FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key")
JOIN_FACT_PRODUCT_SQL = star_sql(
    "SELECT f.product_key, f.invoice_date, f.date_key, f.customer_key, f.InvoiceNo, f.Quantity, "
    "f.UnitPrice, f.line_total, p.Description "
    "FROM fact_orders f JOIN dim_products p ON f.product_key = p.product_key")
TRUNCATE_TO_DAY_SQL = star_sql(
    "SELECT row_id, CAST(CAST(InvoiceDate AS DATE) AS TIMESTAMP) AS invoice_date FROM staging")
DATE_PARTS_SQL = star_sql(
    "SELECT row_id, CAST(year(InvoiceDate) AS INT) AS year, CAST(month(InvoiceDate) AS INT) AS month, "
    "CAST(day(InvoiceDate) AS INT) AS day FROM staging")
WEEKDAY_SQL = star_sql("SELECT row_id, CAST(isodow(InvoiceDate) - 1 AS INT) AS weekday FROM staging")
MONTH_NAME_SQL = star_sql("SELECT row_id, monthname(InvoiceDate) AS month_name FROM staging")
LINE_TOTAL_SQL = star_sql(
    "SELECT row_id, CAST(Quantity AS DOUBLE) * UnitPrice AS line_total FROM staging")
