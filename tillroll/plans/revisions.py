"""How each month's reported revenue moved as later workbooks landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.numbers import line_total, money
from .star import star_sql

# A total closer to zero than half a penny gives no share.
LEAST_TOTAL = 0.005


def revenue_revisions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per month of sale and month of landing: lines and revenue added, revenue known by then, and its share.

    Lines are summed by workbook before the arrivals are joined, so the join and the
    running sums see no single lines. Workbooks that ``files`` doesn't list form the null
    month of landing, which comes last; lines without a date form the null month of sale.
    """
    sold = dates.truncate_to_month(F.col("InvoiceDate")).alias("sale_month")
    by_file = (lines.groupBy(sold, "source_file")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum(money(line_total(F.col("Quantity"), F.col("UnitPrice")))).alias("added")))
    landed = files.select("source_file", dates.truncate_to_month(F.col("arrived_at")).alias("landed_month"))
    cells = (by_file.join(landed, "source_file", "left").groupBy("sale_month", "landed_month")
             .agg(F.sum("lines").alias("lines"), F.sum("added").alias("added")))
    # One row per month of landing in each window.
    month = Window.partitionBy("sale_month")
    so_far = month.orderBy(F.asc_nulls_last("landed_month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known, total = F.sum("added").over(so_far).cast("double"), F.sum("added").over(month).cast("double")
    return (cells.select("sale_month", "landed_month", "lines", F.col("added").cast("double").alias("revenue_added"),
                         known.alias("revenue_known"), total.alias("_total"))
            .withColumn("share_known", F.when(F.abs("_total") > LEAST_TOTAL, F.col("revenue_known") / F.col("_total")))
            .drop("_total"))


# Reference statement in DuckDB SQL over the landed tables, used by the tests.
REVENUE_REVISIONS_SQL = star_sql(f"""
, cells AS (
  SELECT CAST(date_trunc('month', s.InvoiceDate) AS TIMESTAMP) AS sale_month,
         CAST(date_trunc('month', w.arrived_at) AS TIMESTAMP) AS landed_month,
         count(*) AS lines, sum(s.Quantity * s.UnitPrice) AS revenue_added
  FROM staging s LEFT JOIN workbook_files w ON w.source_file = s.source_file GROUP BY 1, 2),
sums AS (
  SELECT *, sum(revenue_added) OVER (PARTITION BY sale_month ORDER BY landed_month NULLS LAST) AS revenue_known,
         sum(revenue_added) OVER (PARTITION BY sale_month) AS total FROM cells)
SELECT sale_month, landed_month, lines, revenue_added, revenue_known,
       CASE WHEN abs(total) > {LEAST_TOTAL} THEN revenue_known / total END AS share_known FROM sums""")
