"""How much each product will be asked for next month, so that stock can be ordered in time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import MISSING_TEXT
from ..workspace import materialize

# Months that a forecast looks back on: one of each season.
YEAR = 12


def month_number(year: int, month: int) -> int:
    """Months since year 0, so that months can be counted."""
    return year * YEAR + month


def monthly_demand(lines: DataFrame) -> DataFrame:
    """(StockCode, month, demand): on how many invoices a product stands in a month, cancellations apart."""
    sold = lines.where((F.col("InvoiceNo") != MISSING_TEXT) & (F.col("StockCode") != MISSING_TEXT)
                       & ~F.col("InvoiceNo").startswith("C") & F.col("InvoiceDate").isNotNull())
    month = F.year("InvoiceDate") * YEAR + F.month("InvoiceDate")
    return sold.groupBy("StockCode", month.alias("month")).agg(F.count_distinct("InvoiceNo").alias("demand"))


def product_demand_forecast(lines: DataFrame, year: int, month: int) -> DataFrame:
    """Every product sold before the month, with last month's demand and the demand expected.

    A product's share of the shop's trade over the past year (for a younger one, since its
    first sale) carries over to the month. How busy the month will be is taken from the same
    month a year ago; without that, an average month is expected. Later lines are never read.
    """
    target = month_number(year, month)
    earlier = lines.where(F.col("InvoiceDate") < F.lit(date(year, month, 1)).cast("timestamp_ntz"))
    demand = materialize(monthly_demand(earlier), "monthly-demand")
    recent = F.col("month") >= target - YEAR
    # At most twelve rows.
    trade = {r.month: r.trade for r in demand.where(recent).groupBy("month").agg(F.sum("demand").alias("trade")).collect()}
    average = sum(trade.values()) / len(trade) if trade else 1.0
    expected = float(trade.get(target - YEAR, average))
    since = {m: float(sum(n for later, n in trade.items() if later >= m)) for m in range(target - YEAR, target)}
    trade_since = F.create_map(*[F.lit(x) for pair in since.items() for x in pair])

    products = demand.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(F.col("month") == target - 1, F.col("demand"))), F.lit(0)).alias("demand_before"),
        F.coalesce(F.sum(F.when(recent, F.col("demand"))), F.lit(0)).alias("_sold"),
        F.greatest(F.min("month"), F.lit(target - YEAR)).alias("_first"))
    share = F.col("_sold") / F.element_at(trade_since, F.col("_first"))
    return products.select("StockCode", "demand_before",
                           F.when(F.col("_sold") > 0, share * expected).otherwise(0.0).alias("forecast"))
