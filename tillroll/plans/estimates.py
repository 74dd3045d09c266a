"""Single-pass estimates over the cleaned log, without building staging or the star.

Both estimates read the log once and aggregate it with map-side combining,
so the shuffle carries sketches or per-key partial sums, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import truncate_to_day
from ..functions.numbers import line_total, money

# Relative standard deviation of the distinct-count sketches: a 2% error bound
# then lies four standard deviations out.
SKETCH_RSD = 0.005


def approx_dimension_sizes(cleaned_log: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated rows of dim_customers, dim_products and dim_date.

    Each dimension's size is a HyperLogLog++ distinct count over the cleaned
    log (guests excluded for customers; one more day when some date is null).
    """
    sizes = cleaned_log.agg(
        F.approx_count_distinct("CustomerID", rsd).alias("c"),
        F.approx_count_distinct("StockCode", rsd).alias("p"),
        (F.approx_count_distinct(truncate_to_day(F.col("InvoiceDate")), rsd)
         + F.coalesce(F.max(F.when(F.col("InvoiceDate").isNull(), 1).otherwise(0)), F.lit(0))).alias("d"))
    return sizes.select(F.stack(
        F.lit(3),
        F.lit("dim_customers"), F.col("c").cast("long"),
        F.lit("dim_products"), F.col("p").cast("long"),
        F.lit("dim_date"), F.col("d").cast("long"),
    ).alias("dimension", "estimated_rows"))


def approx_top_products(cleaned_log: DataFrame, n: int = 10) -> DataFrame:
    """The best-selling product descriptions by net revenue, in one pass over the log.

    Revenue is summed per stock code together with the code's first-seen
    description (that of the least ``position``), map-side; the
    per-code rows are then regrouped by description. Memory is bounded by the
    number of codes, not lines, and the sums are exact, so every returned
    revenue is the description's true revenue. Descriptions whose revenue is
    null are left out.
    """
    per_code = cleaned_log.groupBy("StockCode").agg(
        F.min_by("Description", "position").alias("description"),
        F.sum(money(line_total(F.col("Quantity"), F.col("UnitPrice")))).alias("_revenue"))
    return (per_code.groupBy("description")
            .agg(F.sum("_revenue").cast("double").alias("revenue"))
            .where(F.col("revenue").isNotNull())
            .orderBy(F.desc("revenue"), F.asc("description"))
            .limit(n))
