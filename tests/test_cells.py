"""Decoding workbooks that arrive as raw cells."""

import datetime as dt

import pytest

from tillroll import schemas
from tillroll.plans import staging
from tillroll.sources import cells

D = dt.datetime


def cell(f, sheet, name, row, col, kind, value, fmt=None):
    ref = f"{chr(64 + col)}{row}"
    return (f, sheet, name, row, col, ref, kind, value, fmt)


def workbook_a():
    # Made-up workbook cells.
    header = ["Description", "UnitPrice", "StockCode", "Country", "Quantity", "InvoiceDate",
              "InvoiceNo", "CustomerID", "Notes"]
    out = [cell("A.xlsx", 0, "Sheet1", 1, i + 1, "s", h) for i, h in enumerate(header)]
    out += [
        cell("A.xlsx", 0, "Sheet1", 2, 1, "s", "RED MUG"),
        cell("A.xlsx", 0, "Sheet1", 2, 2, "n", "2.5", "0.00"),
        cell("A.xlsx", 0, "Sheet1", 2, 3, "n", "85123"),
        cell("A.xlsx", 0, "Sheet1", 2, 4, "s", "France"),
        cell("A.xlsx", 0, "Sheet1", 2, 5, "n", "6"),
        cell("A.xlsx", 0, "Sheet1", 2, 6, "n", "40546.3513888889", "m/d/yyyy h:mm"),
        cell("A.xlsx", 0, "Sheet1", 2, 7, "n", "1001"),
        cell("A.xlsx", 0, "Sheet1", 2, 8, "n", "17"),
        cell("A.xlsx", 0, "Sheet1", 3, 1, "e", "#N/A"),
        cell("A.xlsx", 0, "Sheet1", 3, 3, "s", "200A"),
        cell("A.xlsx", 0, "Sheet1", 3, 4, "inlineStr", "Spain"),
        cell("A.xlsx", 0, "Sheet1", 3, 5, "n", "-1"),
        cell("A.xlsx", 0, "Sheet1", 3, 6, "s", "1/3/2011 9:00"),
        cell("A.xlsx", 0, "Sheet1", 3, 7, "s", "C1002"),
        cell("A.xlsx", 0, "Sheet1", 4, 9, "s", "call back"),
        cell("A.xlsx", 1, "Notes", 1, 1, "s", "InvoiceNo"),
        cell("A.xlsx", 1, "Notes", 2, 1, "n", "9999"),
    ]
    return out


def workbook_b():
    # 1904 date system, other column order, no CustomerID column.
    return [
        cell("B.xlsx", 0, "Export", 1, 1, "s", "InvoiceNo"),
        cell("B.xlsx", 0, "Export", 1, 2, "s", "InvoiceDate"),
        cell("B.xlsx", 0, "Export", 1, 3, "s", "StockCode"),
        cell("B.xlsx", 0, "Export", 2, 1, "n", "5001"),
        cell("B.xlsx", 0, "Export", 2, 2, "n", "39084.3513888889", "m/d/yyyy h:mm"),
        cell("B.xlsx", 0, "Export", 2, 3, "n", "1.000123E6"),
    ]


@pytest.fixture(scope="module")
def landed(spark):
    c = spark.createDataFrame(workbook_a() + workbook_b(), schemas.SHEET_CELLS)
    f = spark.createDataFrame(
        [("A.xlsx", "Sheet1", 2, False, 1, D(2011, 1, 4), D(2011, 1, 4)),
         ("B.xlsx", "Export", 1, True, 1, D(2011, 1, 5), D(2011, 1, 5))], schemas.WORKBOOK_FILES)
    return c, f


def test_first_sheet_rows(landed):
    c, f = landed
    got = sorted(tuple(r) for r in cells.decode_cells(c, f).collect())
    assert got == [
        ("A.xlsx", 2, "1001", "85123", "RED MUG", 6, D(2011, 1, 3, 8, 26), 2.5, 17.0, "France"),
        ("A.xlsx", 3, "C1002", "200A", None, -1, D(2011, 1, 3, 9, 0), None, None, "Spain"),
        ("A.xlsx", 4, None, None, None, None, None, None, None, None),
        ("B.xlsx", 2, "5001", "1000123", None, None, D(2011, 1, 3, 8, 26), None, None, None),
    ]


def test_sheet_by_name(landed):
    c, f = landed
    got = [tuple(r)[:3] for r in cells.decode_cells(c, f, sheet="Notes").collect()]
    assert got == [("A.xlsx", 2, "9999")]


def test_undated_text_fails_the_job(spark, landed):
    c, f = landed
    bad = c.unionByName(spark.createDataFrame(
        [cell("A.xlsx", 0, "Sheet1", 5, 6, "s", "next tuesday")], schemas.SHEET_CELLS))
    with pytest.raises(Exception, match="undated text"):
        cells.decode_cells(bad, f).collect()


def test_codes_print_as_typed(landed):
    c, _ = landed
    got = sorted(tuple(r) for r in cells.code_cells(c).collect())
    assert got == [("A.xlsx", 2, "InvoiceNo", "1001"), ("A.xlsx", 2, "StockCode", "85123"),
                   ("A.xlsx", 3, "InvoiceNo", "C1002"), ("A.xlsx", 3, "StockCode", "200A"),
                   ("B.xlsx", 2, "InvoiceNo", "5001"), ("B.xlsx", 2, "StockCode", "1000123")]


def test_decoded_rows_stage_in_source_order(spark, landed):
    c, f = landed
    no_lines = spark.createDataFrame([], schemas.INVOICE_LINES)
    staged = staging.build_staging(staging.log_from(no_lines, cells.decode_cells(c, f)))
    got = [(r.row_id, r.source_file, r.sheet_row, r.Description, r.CustomerID)
           for r in staged.orderBy("row_id").collect()]
    assert got == [(0, "A.xlsx", 2, "RED MUG", 17), (1, "A.xlsx", 3, "nan", None),
                   (2, "A.xlsx", 4, "nan", None), (3, "B.xlsx", 2, "nan", None)]


def test_customer_number_text(spark, landed):
    c, f = landed
    blank = c.unionByName(spark.createDataFrame(
        [cell("A.xlsx", 0, "Sheet1", 5, 8, "s", "N/A"), cell("A.xlsx", 0, "Sheet1", 5, 7, "s", "9")],
        schemas.SHEET_CELLS))
    row = [r for r in cells.decode_cells(blank, f).collect() if r.sheet_row == 5][0]
    assert row.CustomerID is None
    bad = c.unionByName(spark.createDataFrame(
        [cell("A.xlsx", 0, "Sheet1", 5, 8, "s", "abc")], schemas.SHEET_CELLS))
    with pytest.raises(Exception, match="CustomerID is not a number"):
        cells.decode_cells(bad, f).collect()


def test_cells_are_not_shuffled_to_meet_their_headers(spark):
    # Made-up cells. No table counts as small enough for Spark to broadcast it.
    c = spark.createDataFrame([("f", 0, "Sheet1", 1 + i, 1, f"A{1 + i}", "s", "StockCode" if i == 0 else "007", None) for i in range(3)], schemas.SHEET_CELLS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decoded = cells.decode_cells(c, spark.createDataFrame([], schemas.WORKBOOK_FILES))
        plan = decoded._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        assert [r.StockCode for r in decoded.collect()] == ["007", "007"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
