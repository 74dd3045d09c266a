"""Erasing customers who no longer buy, while their lines stay as those of guests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_key
from .standing import StandingStar
from .star import star_sql


def forget_inactive_customers(standing: StandingStar, day: date) -> None:
    """Erase every customer without a line on or after ``day`` from staging, star and warehouse.

    Their lines lose the customer number, or in the fact the customer key, and nothing else.
    A cancelled line counts as one, a line without a date doesn't. The landed workbooks are
    not touched. If a run is stopped, the next one finishes the erasure.
    """
    staging, customers = standing.read("staging"), standing.read("dim_customers")
    active = staging.where(F.col("InvoiceDate") >= F.lit(day).cast("timestamp_ntz")).select("CustomerID").distinct()
    if customers.join(active, "CustomerID", "left_anti").isEmpty():
        return
    kept = standing.prepare("dim_customers", customers.join(active, "CustomerID", "left_semi"))

    def without_forgotten(rows: DataFrame, key: str, spread: list[str]) -> DataFrame:
        found = lookup_key(rows, kept.select(key, F.col(key).alias("_kept")), key, "_kept", spread_col=F.struct(*spread))
        return found.withColumn(key, F.col("_kept"))

    standing.prepare("staging", without_forgotten(staging, "CustomerID", ["row_id"]))
    standing.prepare("fact_orders", without_forgotten(
        standing.read("fact_orders"), "customer_key", ["InvoiceNo", "product_key", "Quantity", "date_key"]))
    standing.switch("erasure")


# Reference statement in DuckDB SQL over the landed tables, used by the tests: the fact after an erasure.
FACT_AFTER_ERASURE_SQL = star_sql("""
SELECT f.* REPLACE (CASE WHEN c.CustomerID IN (SELECT CustomerID FROM staging WHERE InvoiceDate >= TIMESTAMP '2022-12-01')
                         THEN f.customer_key END AS customer_key)
FROM fact_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key""")
