"""Ten hand-made log lines with hand-derived star tables and reports.

The rows cover guests, a blank description that beats a later real one, an
earlier date arriving later, a cancellation with a second country, exact
copies, a missing price, a missing date and a revenue tie.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import reports, staging, star

D = dt.datetime

# Made-up invoice lines.
RAW = [
    (0, "1001", "200A", "RED MUG", 6, D(2011, 1, 3, 8, 26), 2.5, 17.0, "France"),
    (1, "1001", "300", "BLUE LAMP", 2, D(2011, 1, 3, 8, 26), 10.0, 17.0, "France"),
    (2, "1002", "400", None, 4, D(2011, 1, 3, 9, 0), 1.25, None, "Spain"),
    (3, "1003", "200A", "red mug v2", 2, D(2010, 12, 31, 23, 59), 2.5, 12.0, "Germany"),
    (4, "C1004", "300", "BLUE LAMP", -1, D(2011, 1, 9, 10, 0), 10.0, 17.0, "Belgium"),
    (5, "1005", "500", "RED MUG", 3, D(2011, 1, 9, 11, 0), 4.0, 15.0, "Italy"),
    (6, "1005", "500", "RED MUG", 3, D(2011, 1, 9, 11, 0), 4.0, 15.0, "Italy"),
    (7, "1006", "400", "GREEN BAG", 4, D(2011, 2, 1, 0, 0), 1.25, 12.0, "Germany"),
    (8, "1007", "600", "NO PRICE", 1, D(2011, 2, 1, 12, 0), float("nan"), 15.0, "Italy"),
    (9, "1008", "700", "POSTAGE", 1, None, 7.0, None, "Spain"),
]


@pytest.fixture(scope="module")
def golden(spark):
    raw = spark.createDataFrame(
        RAW, "row_id long, InvoiceNo string, StockCode string, Description string, Quantity long, "
             "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID double, Country string")
    raw = raw.withColumns({"source_file": F.lit("golden.xlsx"), "sheet_row": F.col("row_id") + 2})
    staged = staging.clean(raw).select(*staging.schemas.STAGING.fieldNames())
    return staged, star.build_star_frames(staged)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_customers(golden):
    _, s = golden
    assert sorted(rows(s.dim_customers)) == [(12, "Germany", 2), (15, "Italy", 3), (17, "France", 1)]


def test_dim_products(golden):
    _, s = golden
    assert sorted(rows(s.dim_products), key=lambda r: r[2]) == [
        ("200A", "RED MUG", 1), ("300", "BLUE LAMP", 2), ("400", "nan", 3),
        ("500", "RED MUG", 4), ("600", "NO PRICE", 5), ("700", "POSTAGE", 6)]


def test_dim_date_is_ordered_with_the_null_day_last(golden):
    _, s = golden
    assert rows(s.dim_date) == [
        (D(2010, 12, 31), 4, 2010, 12, 31, 4, "December"),
        (D(2011, 1, 3), 1, 2011, 1, 3, 0, "January"),
        (D(2011, 1, 9), 5, 2011, 1, 9, 6, "January"),
        (D(2011, 2, 1), 8, 2011, 2, 1, 1, "February"),
        (None, 10, None, None, None, None, None)]


def test_fact_orders(golden):
    _, s = golden
    expected = [
        (D(2011, 1, 3), 1, 1, 1, "1001", 6, 2.5, 15.0),
        (D(2011, 1, 3), 1, 1, 2, "1001", 2, 10.0, 20.0),
        (D(2011, 1, 3), 1, None, 3, "1002", 4, 1.25, 5.0),
        (D(2010, 12, 31), 4, 2, 1, "1003", 2, 2.5, 5.0),
        (D(2011, 1, 9), 5, 1, 2, "C1004", -1, 10.0, -10.0),
        (D(2011, 1, 9), 5, 3, 4, "1005", 3, 4.0, 12.0),
        (D(2011, 1, 9), 5, 3, 4, "1005", 3, 4.0, 12.0),
        (D(2011, 2, 1), 8, 2, 3, "1006", 4, 1.25, 5.0),
        (D(2011, 2, 1), 8, 3, 5, "1007", 1, None, None),
        (None, 10, None, 6, "1008", 1, 7.0, 7.0)]
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(rows(s.fact_orders), key=key) == sorted(expected, key=key)


def test_monthly_revenue(golden):
    _, s = golden
    got = reports.monthly_revenue(s.fact_orders)
    assert rows(got) == [(2010, 12, 5.0), (2011, 1, 54.0), (2011, 2, 5.0), (None, None, 7.0)]
    periods = reports.monthly_revenue_periods(s.fact_orders)
    assert [r.period for r in periods.collect()] == ["2010-12", "2011-01", "2011-02", None]


def test_top_products_ranks_null_first_and_breaks_ties_by_text(golden):
    _, s = golden
    got = reports.top_products(s.fact_orders, s.dim_products)
    assert rows(got) == [("NO PRICE", None), ("RED MUG", 44.0), ("BLUE LAMP", 10.0),
                         ("nan", 10.0), ("POSTAGE", 7.0)]


@pytest.mark.parametrize("n,expected", [(0, 0), (3, 3), (100, 5)])
def test_top_products_limit(golden, n, expected):
    _, s = golden
    assert reports.top_products(s.fact_orders, s.dim_products, n).count() == expected


def test_negative_limit_is_an_error(golden):
    _, s = golden
    with pytest.raises(ValueError):
        reports.top_products(s.fact_orders, s.dim_products, -1)


def test_reports_add_up_to_the_fact(golden):
    staged, s = golden
    from tillroll.plans import audits
    checks = dict(rows(audits.star_reconciliation(staged, s)))
    assert checks == {name: True for name in (
        "fact_rows_equal_staging", "customer_keys_dense", "product_keys_dense", "date_keys_unique",
        "fact_keys_resolve", "monthly_total_matches", "product_total_matches")}


def test_conflicts_show_what_the_dimensions_drop(golden):
    staged, _ = golden
    from tillroll.plans import audits
    assert sorted(rows(audits.description_conflicts(staged))) == [
        ("200A", "RED MUG", 1, True), ("200A", "red mug v2", 1, False),
        ("400", "GREEN BAG", 1, False), ("400", "nan", 1, True)]
    assert sorted(rows(audits.customer_country_conflicts(staged))) == [
        (17, "Belgium", 1, False), (17, "France", 2, True)]


def test_empty_log_gives_empty_tables_with_their_schemas(spark):
    raw = spark.createDataFrame([], staging.schemas.STAGING)
    s = star.build_star_frames(raw)
    for name, df in s.tables().items():
        assert df.count() == 0
        assert df.schema.fieldNames() == staging.schemas.STAR_TABLES[name].fieldNames()
    assert reports.monthly_revenue(s.fact_orders).count() == 0


def test_guest_and_cancellation_shares(golden):
    _, s = golden
    assert rows(reports.guest_share(s.fact_orders)) == [
        (2010, 12, 1, 0, 5.0, None), (2011, 1, 6, 1, 54.0, 5.0),
        (2011, 2, 2, 0, 5.0, None), (None, None, 1, 1, 7.0, 7.0)]
    assert rows(reports.cancellation_share(s.fact_orders)) == [
        (2010, 12, 1, 0, 5.0, None), (2011, 1, 6, 1, 54.0, -10.0),
        (2011, 2, 2, 0, 5.0, None), (None, None, 1, 0, 7.0, None)]
