"""Engine results against the reference SQL statements, on the landed tables.

The reference statements are plain DuckDB SQL over the same Parquet tables;
they state what each result is, not how the engine computes it.
"""

import os

import pytest

import support
from tillroll import jobs
from tillroll.plans import audits, baskets, customers, landing, reports, revisions, staging, star
from tillroll.plans.run import LogRun
from tillroll.sources import cells, tables

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def landed(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, LogRun(spark, data_dir), support.duckdb_over(data_dir)


def check(con, df, sql, ordered=False):
    support.assert_same_rows(df.toPandas(), con.execute(sql).fetchdf(), ordered=ordered)


def test_decoded_cells(spark, landed):
    data_dir, _, con = landed
    decoded = cells.decode_cells(tables.sheet_cells(spark, data_dir), tables.workbook_files(spark, data_dir))
    check(con, decoded, staging.DECODED_CELLS_SQL)


def test_staging(landed):
    _, run, con = landed
    check(con, run.staging, staging.STAGING_SQL)


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_orders"])
def test_star_tables(landed, name):
    _, run, con = landed
    check(con, run.star.tables()[name], getattr(star, f"{name.upper()}_SQL"))


def test_dim_date_order(landed):
    _, run, con = landed
    check(con, run.star.dim_date, star.DIM_DATE_SQL, ordered=True)


def test_monthly_revenue(landed):
    _, run, con = landed
    s = run.star
    check(con, reports.monthly_revenue(s.fact_orders), reports.MONTHLY_REVENUE_SQL,
          ordered=True)


def test_top_products(landed):
    _, run, con = landed
    s = run.star
    check(con, reports.top_products(s.fact_orders, s.dim_products), reports.TOP_PRODUCTS_SQL,
          ordered=True)
    check(con, reports.top_n(reports.sum_by_description(s.fact_orders, s.dim_products), 100),
          reports.TOP_N_SQL, ordered=True)


def test_breakdowns(landed):
    _, run, con = landed
    s = run.keyless_star
    s.fact_orders = s.fact(["invoice_date", "customer_key", "product_key", "InvoiceNo", "line_total"])
    check(con, reports.top_products_by_month(s.fact_orders, s.dim_products),
          reports.TOP_PRODUCTS_BY_MONTH_SQL)
    check(con, reports.revenue_by_country(s.fact_orders, s.dim_customers),
          reports.REVENUE_BY_COUNTRY_SQL)
    check(con, reports.top_customers(s.fact_orders, s.dim_customers), reports.TOP_CUSTOMERS_SQL,
          ordered=True)
    check(con, reports.daily_revenue(s.fact_orders), reports.DAILY_REVENUE_SQL,
          ordered=True)
    check(con, reports.guest_share(s.fact_orders), reports.GUEST_SHARE_SQL, ordered=True)
    check(con, reports.cancellation_share(s.fact_orders), reports.CANCELLATION_SHARE_SQL,
          ordered=True)


def test_conflicts(landed):
    _, run, con = landed
    check(con, audits.description_conflicts(run.staging), audits.DESCRIPTION_CONFLICTS_SQL)
    check(con, audits.customer_country_conflicts(run.staging), audits.CUSTOMER_COUNTRY_CONFLICTS_SQL)


def test_arrival_lag(spark, landed):
    data_dir, run, con = landed
    check(con, audits.arrival_lag(run.staging, tables.workbook_files(spark, data_dir)),
          audits.ARRIVAL_LAG_SQL)


def test_reconciliation_passes(landed):
    _, run, _ = landed
    assert all(r.passed for r in audits.star_reconciliation(run.staging, run.star).collect())


def test_landed_text_and_customer_numbers(spark, landed):
    data_dir, _, con = landed
    check(con, jobs.stringify_text(spark, data_dir), jobs.STRINGIFY_TEXT_SQL)
    check(con, jobs.cast_customer_id(spark, data_dir), jobs.CAST_CUSTOMER_ID_SQL)
    check(con, jobs.stringify_codes(spark, data_dir), cells.STRINGIFY_CODES_SQL)
    check(con, jobs.parse_timestamp(spark, data_dir), cells.PARSE_TIMESTAMP_SQL)


@pytest.mark.parametrize("name,module", [
    ("customer_segments", customers), ("customer_retention", customers),
    ("products_bought_together", baskets), ("customer_recommendations", baskets),
    ("reread_repair", landing), ("revenue_revisions", revisions)])
def test_jobs_with_a_statement_of_their_own(spark, landed, name, module):
    data_dir, _, con = landed
    check(con, getattr(jobs, name)(spark, data_dir), getattr(module, f"{name.upper()}_SQL"))
