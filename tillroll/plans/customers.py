"""How customers buy: segments by recency, frequency and revenue, and monthly retention.

Both read fact columns by customer, guests left out. A purchase is a line whose
invoice is not a cancellation (prefix C).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import money
from ..operators.ordering import with_positions
from ..workspace import materialize

# Fact columns these reports read.
COLUMNS = ("customer_key", "invoice_date", "InvoiceNo", "line_total")

SCORES = 5


def _is_purchase() -> Column:
    return ~F.col("InvoiceNo").startswith("C")


def _score(customers: DataFrame, value: str, n: int) -> Column:
    """1 to SCORES by the share of customers with a strictly lower value; null is the lowest.

    Sorted values are read at the SCORES - 1 borders only: a value scores a point for
    every border value it lies above.
    """
    placed = with_positions(customers.select(value), [F.asc_nulls_first(value)], "position", name=f"by-{value}")
    borders = [-(-k * n // SCORES) - 1 for k in range(1, SCORES)]
    found = {r.position: r[value] for r in placed.where(F.col("position").isin(borders)).collect()}
    kind = customers.schema[value].dataType
    points = [F.col(value).isNotNull() if found[b] is None else F.coalesce(F.col(value) > F.lit(found[b]).cast(kind), F.lit(False))
              for b in borders if b in found]
    return sum((p.cast("int") for p in points), F.lit(1))


def customer_segments(fact: DataFrame) -> DataFrame:
    """Last purchase day, invoices and revenue of every known customer, each scored from 1 to 5.

    The fact's customer_key must be the customer number itself.
    """
    bought = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.max(F.when(_is_purchase(), F.col("invoice_date"))).alias("last_day"),
        F.count_distinct(F.when(_is_purchase(), F.col("InvoiceNo"))).alias("invoices"),
        F.sum(money(F.col("line_total"))).alias("_revenue"))
    customers = materialize(
        bought.select(F.col("customer_key").alias("CustomerID"), "last_day", "invoices", F.col("_revenue").cast("double").alias("revenue"),
                F.round("_revenue", 2).alias("rounded")), "customer-totals")
    n = customers.count()
    return customers.select(
        "CustomerID", "last_day", "invoices", "revenue",
        _score(customers, "last_day", n).alias("recency_score"),
        _score(customers, "invoices", n).alias("frequency_score"),
        _score(customers, "rounded", n).alias("revenue_score"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase: how many of its customers buy in each later month.

    A customer is one row a month after the first step, so windows stay small
    however many lines a customer has.
    """
    month = F.trunc(F.col("invoice_date").cast("date"), "month")
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("invoice_date").isNotNull() & _is_purchase())
              .select("customer_key", month.alias("month")).distinct())
    cohorts = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_key")))
    later = ((F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")).cast("int")
    counted = cohorts.groupBy("first", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone in a cohort buys in its first month, so that month's count is the largest.
    size = F.max("customers").over(Window.partitionBy("first"))
    return (counted.withColumn("cohort_size", size)
            .select(F.col("first").cast("timestamp_ntz").alias("cohort_month"), "months_later", "customers",
                    "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share")))


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
def _reference(select: str) -> str:
    from .star import star_sql
    return star_sql(select)


CUSTOMER_SEGMENTS_SQL = _reference("""
SELECT CustomerID, last_day, invoices, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(revenue, 2) NULLS FIRST) - 1) // count(*) OVER () AS INT) AS revenue_score
FROM (SELECT CustomerID, max(invoice_date) FILTER (WHERE InvoiceNo NOT LIKE 'C%') AS last_day,
             count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceNo NOT LIKE 'C%') AS invoices,
             sum(CAST(line_total AS DECIMAL(38, 12))) AS revenue
      FROM fact_orders JOIN dim_customers USING (customer_key) GROUP BY CustomerID) t""")
CUSTOMER_RETENTION_SQL = _reference("""
, active AS (SELECT DISTINCT customer_key, date_trunc('month', invoice_date) AS month FROM fact_orders
             WHERE customer_key IS NOT NULL AND invoice_date IS NOT NULL AND InvoiceNo NOT LIKE 'C%'),
cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later,
       count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM active JOIN cohorts USING (customer_key) JOIN sizes USING (cohort_month) GROUP BY 1, 2""")
