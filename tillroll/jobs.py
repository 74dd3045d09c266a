"""Ready-to-run jobs: each takes a session and the folder of landed tables.

Every job reads the landed tables (``invoice_lines``, ``sheet_cells``,
``workbook_files`` and, for loads, ``load_plan``) from ``data_dir`` and returns
its result as a DataFrame. Jobs that write (staging, star, warehouse) write
into a new private folder under the session's ``spark.checkpoint.dir`` and a
new catalog database, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .functions import dates
from .functions.numbers import line_total as line_total_expr
from .functions.text import text_or_missing
from .operators.ordering import dense_keys, keep_first
from .plans import audits, baskets, cancellations, customers, demand, erasure, estimates, landing, reports, revisions
from .plans import refresh as refresh_plan
from .plans import staging as staging_plan
from .plans import star as star_plan
from .plans.run import LogRun
from .plans.standing import StandingStar
from .sources import cells, tables
from .sources import parquet as parquet_io
from .sources import warehouse as wh
from .sources.publication import PublishedStar
from .workspace import materialize


# --- projections, casts and scalar functions -------------------------------------------

def stringify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description and Country of every landed line, missing values written as ``nan``."""
    lines = tables.invoice_lines(spark, data_dir)
    return lines.select("source_file", "sheet_row",
                        text_or_missing(F.col("Description")).alias("Description"),
                        text_or_missing(F.col("Country")).alias("Country"))


def stringify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers and stock codes of cell workbooks as text, whatever their cell type."""
    return cells.code_cells(tables.sheet_cells(spark, data_dir))


def cast_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers of landed lines as nullable integers; non-whole values fail."""
    lines = tables.invoice_lines(spark, data_dir)
    return lines.select("source_file", "sheet_row",
                        staging_plan.clean_customer_id(F.col("CustomerID")).alias("CustomerID"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-facing columns of staging, selected, ordered and renamed."""
    staged = LogRun(spark, data_dir, columns=["InvoiceNo", "InvoiceDate", "CustomerID", "Country"]).numbered
    return staged.select(
        F.col("row_id"), F.col("InvoiceNo").alias("invoice_no"),
        F.col("InvoiceDate").alias("invoice_time"), F.col("CustomerID").alias("customer_id"),
        F.col("Country").alias("country"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice dates that cell workbooks hold as text, with the time each names."""
    return cells.date_text_cells(tables.sheet_cells(spark, data_dir))


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = LogRun(spark, data_dir, columns=["InvoiceDate"]).numbered
    return staged.select("row_id", dates.truncate_to_day(F.col("InvoiceDate")).alias("invoice_date"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = LogRun(spark, data_dir, columns=["InvoiceDate"]).numbered
    t = F.col("InvoiceDate")
    return staged.select("row_id", dates.year(t).alias("year"), dates.month(t).alias("month"),
                         dates.day(t).alias("day"))


def weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = LogRun(spark, data_dir, columns=["InvoiceDate"]).numbered
    return staged.select("row_id", dates.weekday(F.col("InvoiceDate")).alias("weekday"))


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = LogRun(spark, data_dir, columns=["InvoiceDate"]).numbered
    return staged.select("row_id", dates.month_name(F.col("InvoiceDate")).alias("month_name"))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = LogRun(spark, data_dir, columns=["Quantity", "UnitPrice"]).numbered
    return staged.select("row_id", line_total_expr(F.col("Quantity"), F.col("UnitPrice")).alias("line_total"))


# --- sources and staging ---------------------------------------------------------------

def xlsx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the workbooks that arrive as cells: first sheet, header in row 1."""
    return cells.decode_cells(tables.sheet_cells(spark, data_dir),
                              tables.workbook_files(spark, data_dir), sheet=0)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging table of the whole log, written and read back."""
    return LogRun(spark, data_dir).saved_staging


def staging_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging written as Parquet, replacing what its folder held, and read back."""
    run = LogRun(spark, data_dir)
    return staging_plan.write_staging(run.numbered, run.staging_path)


def reread_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging with every sheet row once; copies left by interrupted reads go to a quarantine dataset."""
    run = LogRun(spark, data_dir)
    return landing.repair_rereads(run.lines, run.staging_path, f"{run.work_dir}/quarantine")


def log_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log rewritten in folders by the day its workbooks landed."""
    run = LogRun(spark, data_dir)
    return landing.write_by_landing_day(run.log, tables.workbook_files(spark, data_dir), f"{run.work_dir}/log-by-day")


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging as saved, scanned back with its stored row order."""
    run = LogRun(spark, data_dir)
    _ = run.saved_staging
    return parquet_io.scan_with_positions(spark, run.staging_path).select(
        *schemas.STAGING.fieldNames())


def drop_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_plan.drop_guests(LogRun(spark, data_dir).numbered)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first staging row of every stock code."""
    return keep_first(LogRun(spark, data_dir).staging_around_first("StockCode"), "StockCode", "row_id")


def dense_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes numbered 1..N by first appearance, with that first position."""
    members = star_plan.product_members(LogRun(spark, data_dir, columns=["StockCode", "Description"]).staging)
    keyed = dense_keys(members, "first_row_id", "product_key", name="product-keys")
    return keyed.select("StockCode", "first_row_id", "product_key")


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_plan.distinct_days(LogRun(spark, data_dir, columns=["InvoiceDate"]).numbered)


def positional_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_plan.positional_date_key(LogRun(spark, data_dir, columns=["InvoiceDate"]).numbered)


# --- star ------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogRun(spark, data_dir, columns=["CustomerID", "Country"]).star.dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogRun(spark, data_dir, columns=["StockCode", "Description"]).star.dim_products


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogRun(spark, data_dir, columns=["InvoiceDate"]).star.dim_date


def sort_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_plan.sort_days(LogRun(spark, data_dir, columns=["InvoiceDate"]).star.dim_date)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogRun(spark, data_dir).star.fact_orders


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LogRun(spark, data_dir, columns=["CustomerID", "Country"])
    rows = run.staging.select("row_id", "CustomerID")
    return star_plan.lookup_customer_key(rows, run.star.dim_customers).select(
        "row_id", "CustomerID", "customer_key")


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LogRun(spark, data_dir, columns=["StockCode", "Description"])
    rows = run.staging.select("row_id", "StockCode")
    return star_plan.lookup_product_key(rows, run.star.dim_products).select(
        "row_id", "StockCode", "product_key")


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LogRun(spark, data_dir, columns=["InvoiceDate"])
    rows = run.staging.select("row_id", dates.truncate_to_day(F.col("InvoiceDate")).alias("invoice_date"))
    return star_plan.lookup_date_key(rows, run.star.dim_date).select(
        "row_id", "invoice_date", "date_key")


def join_fact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).star
    return star_plan.join_fact_date(star.fact_orders, star.dim_date)


def join_fact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).star
    return star_plan.join_fact_product(star.fact_orders, star.dim_products)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the star; one row per table written with its row count."""
    return LogRun(spark, data_dir).star_counts


def star_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four star tables under one folder; counts measured on the files."""
    run = LogRun(spark, data_dir)
    return parquet_io.write_star_tables(run.star.tables(), run.star_dir)


# --- reports ---------------------------------------------------------------------------

# Fact columns each report family reads.
BY_DAY = ("invoice_date", "line_total")
BY_PRODUCT = ("product_key", "line_total")
BY_CUSTOMER = ("customer_key", "line_total")

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.monthly_revenue(star.fact(BY_DAY))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.top_products(star.fact(BY_PRODUCT), star.dim_products, 10)


def monthly_revenue_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.monthly_revenue_periods(star.fact(BY_DAY))


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.period_label(reports.monthly_revenue(star.fact(BY_DAY)))


def sum_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.sum_by_month(star.fact(BY_DAY))


def sort_months(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.sort_months(reports.sum_by_month(star.fact(BY_DAY)))


def sum_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.sum_by_description(star.fact(BY_PRODUCT), star.dim_products)


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 descriptions with the largest revenue."""
    star = LogRun(spark, data_dir).keyless_star
    return reports.top_n(reports.sum_by_description(star.fact(BY_PRODUCT), star.dim_products), 100)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.daily_revenue(star.fact(BY_DAY))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.revenue_by_weekday(star.fact(BY_DAY))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.top_products_by_month(star.fact(("invoice_date", "product_key", "line_total")), star.dim_products, 5)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.revenue_by_country(star.fact(BY_CUSTOMER), star.dim_customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    star = LogRun(spark, data_dir).keyless_star
    return reports.top_customers(star.fact(BY_CUSTOMER), None, 10)


def guest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per month, in total and of guest orders."""
    star = LogRun(spark, data_dir).keyless_star
    return reports.guest_share(star.fact(("invoice_date", "customer_key", "line_total")))


def cancellation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per month, in total and on cancellation invoices."""
    star = LogRun(spark, data_dir).keyless_star
    return reports.cancellation_share(star.fact(("invoice_date", "InvoiceNo", "line_total")))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoice_totals(LogRun(spark, data_dir).keyless_star.fact(("InvoiceNo", "line_total")))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known customer scored by how recently, how often and for how much they bought."""
    star = LogRun(spark, data_dir).keyless_star
    return customers.customer_segments(star.fact(customers.COLUMNS))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's new customers and how many of them buy again in every later month."""
    return customers.customer_retention(LogRun(spark, data_dir).keyless_star.fact(customers.COLUMNS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that share invoices, with how much more often than chance they do."""
    return baskets.products_bought_together(LogRun(spark, data_dir).lines)


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products for every known customer that go with what they have bought."""
    return baskets.customer_recommendations(LogRun(spark, data_dir).lines)


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as it was known after every month in which workbooks landed."""
    return revisions.revenue_revisions(LogRun(spark, data_dir).lines, tables.workbook_files(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many invoices each product is expected to stand in October 2023, learnt from earlier months."""
    return demand.product_demand_forecast(LogRun(spark, data_dir).lines, 2023, 10)


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled line with the purchase that it undoes, so that revenue can be restated by month of sale."""
    return cancellations.cancellation_matches(LogRun(spark, data_dir, columns=cancellations.COLUMNS).staging)


# --- audits and estimates --------------------------------------------------------------

def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LogRun(spark, data_dir)
    return audits.stage_row_counts({"staging": run.saved_staging, **run.saved_star.tables()})


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LogRun(spark, data_dir)
    return audits.star_reconciliation(run.staging, run.star)


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.file_line_counts(LogRun(spark, data_dir).lines, tables.workbook_files(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed workbook: lines, lines landing over 30 days after their invoice, largest lag."""
    return audits.arrival_lag(LogRun(spark, data_dir).lines, tables.workbook_files(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.description_conflicts(LogRun(spark, data_dir).placed_lines, "position")


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_country_conflicts(LogRun(spark, data_dir).placed_lines, "position")


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_dimension_sizes(LogRun(spark, data_dir).lines)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_products(LogRun(spark, data_dir).placed_lines)


# --- warehouse -------------------------------------------------------------------------

def _fresh_warehouse(run: LogRun) -> wh.Warehouse:
    name = f"tillroll_{uuid.uuid4().hex[:12]}"
    return wh.Warehouse.fresh_catalog_database(run.spark, name, f"{run.work_dir}/warehouse")


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> tuple[wh.Warehouse, DataFrame]:
    run = LogRun(spark, data_dir)
    _ = run.star_counts
    warehouse = _fresh_warehouse(run)
    report = wh.warehouse_load(warehouse, run.star_dir, tables.load_plan(spark, data_dir))
    return warehouse, report


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved star into a fresh warehouse in plan order; one row per plan row."""
    return _loaded_warehouse(spark, data_dir)[1]


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.table_inventory(_loaded_warehouse(spark, data_dir)[0])


def inspect_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the loaded warehouse's tables; a few rows of each are saved beside the checkpoints."""
    report, previews = wh.inspect_warehouse(_loaded_warehouse(spark, data_dir)[0])
    for name, rows in previews.items():
        materialize(rows, f"preview-{name}")
    return report


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five fact rows by all columns, from the loaded warehouse."""
    return wh.table_preview(_loaded_warehouse(spark, data_dir)[0], "fact_orders", 5, repeatable=True)


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact star file into a warehouse table with mode replace and read it back."""
    run = LogRun(spark, data_dir)
    _ = run.star_counts
    warehouse = _fresh_warehouse(run)
    wh.load_table(warehouse, f"{run.star_dir}/fact_orders.parquet", "fact_orders", "replace")
    return warehouse.read("fact_orders")


def warehouse_ranged_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact table read back in eight ranges of customer keys, guests included."""
    return _loaded_warehouse(spark, data_dir)[0].read("fact_orders", split_by="customer_key", ranges=8)


def sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A parameterised warehouse query: net revenue and lines per year from a given year."""
    warehouse = _loaded_warehouse(spark, data_dir)[0]
    text = ("SELECT d.year, count(*) AS lines, CAST(sum(CAST(f.line_total AS DECIMAL(38, 12))) "
            "AS DOUBLE) AS revenue FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key "
            "WHERE d.year >= :first_year GROUP BY d.year ORDER BY d.year")
    return warehouse.sql(text, {"first_year": 2000})


def product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per product in the year up to a day and in the year before, asked of the warehouse."""
    return wh.product_growth(_loaded_warehouse(spark, data_dir)[0], "2023-12-01")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild everything from the landed workbooks; returns the warehouse load report."""
    run = LogRun(spark, data_dir)
    return refresh_plan.full_refresh(spark, data_dir, run.work_dir, _fresh_warehouse(run))


def refreshed_star(spark: SparkSession, data_dir: str) -> StandingStar:
    """Staging, star and warehouse right after a full refresh, for jobs that change them."""
    run = LogRun(spark, data_dir)
    warehouse = _fresh_warehouse(run)
    refresh_plan.full_refresh(spark, data_dir, run.work_dir, warehouse)
    return StandingStar(spark, run.work_dir, warehouse, tables.load_plan(spark, data_dir))


def forget_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact table once all customers who haven't bought since 1 December 2022 are erased."""
    standing = refreshed_star(spark, data_dir)
    erasure.forget_inactive_customers(standing, date(2022, 12, 1))
    return standing.warehouse.read("fact_orders")


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star of the workbooks landed before 2023, then that of all; a third attempt stops before its fact.

    One row per published version and table: its rows, and whether readers get it.
    """
    run = LogRun(spark, data_dir)
    published = PublishedStar(_fresh_warehouse(run))
    early = tables.workbook_files(spark, data_dir).where(F.col("arrived_at") < F.lit(datetime(2023, 1, 1)).cast("timestamp_ntz"))
    staged = staging_plan.stage_orders(spark, data_dir, f"{run.work_dir}/early-staging", files=early)
    published.publish(star_plan.build_star_frames(staged).tables())
    published.publish(star_plan.build_star_frames(run.saved_staging).tables())
    again = star_plan.build_star_frames(run.saved_staging)
    with published.begin() as stopped:
        for name in ("dim_customers", "dim_products", "dim_date"):
            stopped.add(name, getattr(again, name))
    return published.versions()


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
def _missing_tokens_sql() -> str:
    from .functions.text import MISSING_TOKENS
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


STRINGIFY_TEXT_SQL = f"""
SELECT source_file, sheet_row,
  CASE WHEN Description IS NULL OR Description IN ({_missing_tokens_sql()}) THEN 'nan'
       ELSE Description END AS Description,
  CASE WHEN Country IS NULL OR Country IN ({_missing_tokens_sql()}) THEN 'nan'
       ELSE Country END AS Country
FROM invoice_lines
"""

CAST_CUSTOMER_ID_SQL = """
SELECT source_file, sheet_row,
  CASE WHEN CustomerID IS NULL OR isnan(CustomerID) THEN NULL
       WHEN CustomerID = floor(CustomerID) THEN CAST(CustomerID AS BIGINT)
       ELSE error('CustomerID is not a whole number') END AS CustomerID
FROM invoice_lines
"""
