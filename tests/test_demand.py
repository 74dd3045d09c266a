"""Expected demand of products, on made-up invoices with known answers."""

import datetime as dt

import pytest

from tillroll.plans import demand


def test_demand_follows_the_season_and_earlier_months_only(spark):
    def sold(code, year, month, invoices, prefix=""):
        return [(f"{prefix}{code}{year}{month}-{i}", code, dt.datetime(year, month, 1 + i)) for i in range(invoices)]

    # Two months are busy: October, and the rest of the year is even.
    rows = sold("A", 2022, 10, 6) + sold("B", 2023, 9, 3) + sold("old", 2020, 1, 4)
    for m in range(1, 10):
        rows += sold("A", 2023, m, 2)
    rows += sold("A", 2023, 9, 2)  # the same invoices once more
    rows += sold("A", 2023, 9, 5, "C") + sold("nan", 2023, 9, 1) + [("nan", "A", dt.datetime(2023, 9, 1)), ("1", "A", None)]
    later = sold("A", 2023, 10, 9) + sold("new", 2023, 10, 1)
    schema = "InvoiceNo string, StockCode string, InvoiceDate timestamp_ntz"
    got = {r.StockCode: (r.demand_before, r.forecast) for r in demand.product_demand_forecast(spark.createDataFrame(rows + later, schema), 2023, 10).collect()}
    # In all 27 invoices in a year, six of them last October; B has three of the five since its first sale.
    assert got == {"A": (2, pytest.approx(24 / 27 * 6)), "B": (3, pytest.approx(3 / 5 * 6)), "old": (0, 0.0)}
    assert demand.product_demand_forecast(spark.createDataFrame(later, schema), 2023, 10).isEmpty()
