"""Revenue as it became known and product suggestions, on made-up lines with known answers."""

import datetime as dt

import pytest

from tillroll.plans import baskets, revisions

JAN, FEB, MAR = (dt.datetime(2024, m, 1) for m in (1, 2, 3))


def test_revenue_is_known_by_month_of_landing(spark):
    late = dt.datetime(2024, 1, 31, 23, 59)
    rows = [("a", late, 2, 5.0), ("a", late, 2, 5.0), ("b", JAN, -1, 4.0), ("b", JAN, None, 4.0), ("unlisted", JAN, 1, 4.0),
            ("a", None, None, 1.0), ("b", FEB, 1, 1.0), ("c", FEB, -1, 1.0)]
    lines = spark.createDataFrame(rows, "source_file string, InvoiceDate timestamp_ntz, Quantity long, UnitPrice double")
    files = spark.createDataFrame([("a", late), ("b", FEB), ("c", MAR), ("empty", MAR)], "source_file string, arrived_at timestamp_ntz")
    got = {(r.sale_month, r.landed_month): tuple(r)[2:] for r in revisions.revenue_revisions(lines, files).collect()}
    assert got == {
        (JAN, JAN): (2, 20.0, 20.0, 1.0), (JAN, FEB): (2, -4.0, 16.0, 0.8), (JAN, None): (1, 4.0, 20.0, 1.0),
        (None, JAN): (1, None, None, None), (FEB, FEB): (1, 1.0, 1.0, None), (FEB, MAR): (1, -1.0, 0.0, None)}


def test_customers_are_offered_what_goes_with_their_purchases(spark):
    rows = [(1, "1", "A"), (1, "1", "A"), (None, "2", "A"), (None, "2", "B"), (2, "3", "A"), (2, "3", "B"), (2, "3", "C"),
            (3, "C4", "A"), (None, "5", "c"), (4, "6", "nan"), (5, "7", "B"), (5, "C8", "C")]
    lines = spark.createDataFrame(rows, "CustomerID long, InvoiceNo string, StockCode string")
    got = sorted(tuple(r) for r in baskets.customer_recommendations(lines).collect())
    # A is in baskets 1 to 3, B in 2, 3 and 7, C in 3 only.
    assert [r[:3] for r in got] == [(1, 1, "B"), (1, 2, "C"), (5, 1, "A"), (5, 2, "C")]
    assert [r[3] for r in got] == pytest.approx([2 / 3, 1 / 3, 2 / 3, 1 / 3])
    assert sorted(tuple(r)[:3] for r in baskets.customer_recommendations(lines, most=1).collect()) == [(1, 1, "B"), (5, 1, "A")]
