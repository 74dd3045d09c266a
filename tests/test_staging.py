"""Staging rules over made-up landed lines: copies, order, failures."""

import datetime as dt

import pytest

from tillroll import schemas
from tillroll.plans import staging, star

D = dt.datetime


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def no_cells(spark):
    return spark.createDataFrame([], schemas.INVOICE_LINES)


def line(f, r, code="85123", cust=17.0, qty=1, price=1.0, desc="RED MUG", country="France"):
    # Made-up invoice line.
    return (f, r, "1001", code, desc, qty, D(2011, 1, 3, 8, 26), price, cust, country)


def test_copies_take_adjacent_positions_in_source_order(spark):
    rows = ([line("b.xlsx", 3)] * 40 + [line("a.xlsx", 9), line("b.xlsx", 2), line("a.xlsx", 10)]
            + [line("b.xlsx", 4, code="X")] * 5)
    log = staging.log_from(lines(spark, rows).repartition(6), no_cells(spark))
    staged = staging.build_staging(log).orderBy("row_id").collect()
    assert [r.row_id for r in staged] == list(range(len(rows)))
    order = [(r.source_file, r.sheet_row) for r in staged]
    assert order == sorted(order)
    assert order == [("a.xlsx", 9), ("a.xlsx", 10), ("b.xlsx", 2)] + [("b.xlsx", 3)] * 40 + [("b.xlsx", 4)] * 5


def test_non_whole_customer_number_fails_before_anything_is_written(spark, tmp_path):
    rows = [line("a.xlsx", 2), line("a.xlsx", 3, cust=17.5)]
    target = str(tmp_path / "staging")
    with pytest.raises(Exception, match="not a whole number"):
        staging.write_staging(staging.build_staging(staging.log_from(lines(spark, rows), no_cells(spark))),
                              target)
    assert not (tmp_path / "staging").exists()


def test_nan_customer_and_price_become_null(spark):
    rows = [line("a.xlsx", 2, cust=float("nan"), price=float("nan")), line("a.xlsx", 3, cust=None)]
    staged = staging.build_staging(staging.log_from(lines(spark, rows), no_cells(spark))).collect()
    assert all(r.CustomerID is None and (r.UnitPrice is None or r.sheet_row == 3) for r in staged)


def test_missing_text_becomes_nan_but_spaced_tokens_stay(spark):
    rows = [line("a.xlsx", 2, desc="N/A", country=None), line("a.xlsx", 3, desc=" N/A", country="")]
    staged = {r.sheet_row: r for r in
              staging.build_staging(staging.log_from(lines(spark, rows), no_cells(spark))).collect()}
    assert (staged[2].Description, staged[2].Country) == ("nan", "nan")
    assert (staged[3].Description, staged[3].Country) == (" N/A", "nan")


def test_codes_differing_by_case_or_space_are_different_products(spark):
    rows = [line("a.xlsx", 2, code="12345A"), line("a.xlsx", 3, code="12345a"),
            line("a.xlsx", 4, code="12345A "), line("a.xlsx", 5, code="12345A")]
    staged = staging.build_staging(staging.log_from(lines(spark, rows), no_cells(spark)))
    dim = {r.StockCode: r.product_key for r in star.dim_products(staged).collect()}
    assert dim == {"12345A": 1, "12345a": 2, "12345A ": 3}
