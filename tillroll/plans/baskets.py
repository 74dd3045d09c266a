"""Products that are bought together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import MISSING_TEXT
from ..workspace import materialize

# A pair is reported if at least one in so many baskets holds both products.
ONE_IN = 200


def products_bought_together(lines: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Pairs of stock codes that share invoices, with their confidence and lift.

    A pair can't be in more baskets than either of its codes. So codes in too few baskets
    leave before pairs are made, and what a basket can pair is bounded by how many codes
    are that common, however long its invoice.
    """
    sold = (F.col("InvoiceNo") != MISSING_TEXT) & (F.col("StockCode") != MISSING_TEXT) & ~F.col("InvoiceNo").startswith("C")
    items = materialize(lines.where(sold).select("InvoiceNo", "StockCode").distinct(), "basket-items")
    baskets = items.select("InvoiceNo").distinct().count()
    common = (items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") * one_in >= baskets))
    kept = items.join(common, "StockCode")
    a, b = (kept.select("InvoiceNo", F.col("StockCode").alias(f"code_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = (a.join(b, "InvoiceNo").where("code_a < code_b")
             .groupBy("code_a", "code_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") * one_in >= baskets))
    return pairs.select(
        "code_a", "code_b", "together", (F.col("together") / F.col("n_a")).alias("confidence_ab"),
        (F.col("together") / F.col("n_b")).alias("confidence_ba"),
        (F.col("together") * F.lit(float(baskets)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def customer_recommendations(lines: DataFrame, most: int = 5, one_in: int = ONE_IN) -> DataFrame:
    """Up to ``most`` products per known customer that they haven't bought, best first.

    A product's score sums, over what the customer has bought, the share of baskets with that
    which also hold the product. Only pairs that ``products_bought_together`` reports count,
    so a customer has no more candidates than there are common codes. Scores add up as
    exact decimals, so that ties don't depend on partitions; they are broken by stock code.

    All of a customer's products are brought into one partition before their candidates are
    listed, so candidates, of which there are many times more than purchases, are never shuffled.
    """
    purchases = materialize(lines.select("CustomerID", "InvoiceNo", "StockCode").distinct(), "purchases")
    pairs = materialize(products_bought_together(purchases, one_in), "basket-pairs")
    ways = pairs.select(F.inline(F.array(
        F.struct(F.col("code_a").alias("StockCode"), F.col("code_b").alias("candidate"), F.col("confidence_ab").alias("confidence")),
        F.struct(F.col("code_b").alias("StockCode"), F.col("code_a").alias("candidate"), F.col("confidence_ba").alias("confidence")))))
    ways = ways.groupBy("StockCode").agg(F.collect_list(F.struct("candidate", F.col("confidence").cast("decimal(28, 18)").alias("confidence"))).alias("ways"))
    # A given number of partitions isn't lowered for the few purchases, which would pile up their many candidates.
    partitions = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = (purchases.where(F.col("CustomerID").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
              .select("CustomerID", "StockCode").distinct().repartition(partitions, "CustomerID"))
    # What a customer has is a candidate without confidence. There are few ways: each pair is in one of so many baskets.
    own = F.array(F.struct(F.col("StockCode").alias("candidate"), F.lit(None).cast("decimal(28, 18)").alias("confidence")))
    listed = bought.join(F.broadcast(ways), "StockCode", "left").select("CustomerID", F.inline(F.concat(own, F.coalesce("ways", F.array_except(own, own)))))
    scored = (listed.groupBy("CustomerID", F.col("candidate").alias("StockCode"))
              .agg(F.sum("confidence").cast("double").alias("score"), F.bool_or(F.isnull("confidence")).alias("_has")).where(~F.col("_has")))
    best = Window.partitionBy("CustomerID").orderBy(F.round("score", 6).desc(), "StockCode")
    return (scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .select("CustomerID", "place", "StockCode", "score"))


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
def _reference(select: str) -> str:
    from .star import star_sql
    return star_sql(select)


PRODUCTS_BOUGHT_TOGETHER_SQL = _reference(f"""
, items AS (SELECT DISTINCT InvoiceNo, StockCode FROM staging
            WHERE InvoiceNo <> 'nan' AND StockCode <> 'nan' AND InvoiceNo NOT LIKE 'C%'),
codes AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
total AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM items)
SELECT a.StockCode AS code_a, b.StockCode AS code_b, count(*) AS together, count(*) / ca.n AS confidence_ab,
       count(*) / cb.n AS confidence_ba, count(*) * baskets / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
JOIN codes ca ON ca.StockCode = a.StockCode JOIN codes cb ON cb.StockCode = b.StockCode, total
GROUP BY a.StockCode, b.StockCode, ca.n, cb.n, baskets HAVING count(*) * {ONE_IN} >= baskets""")

CUSTOMER_RECOMMENDATIONS_SQL = _reference(f"""
, pairs AS ({PRODUCTS_BOUGHT_TOGETHER_SQL}),
ways AS (SELECT code_a AS code, code_b AS candidate, confidence_ab AS confidence FROM pairs
         UNION ALL SELECT code_b, code_a, confidence_ba FROM pairs),
bought AS (SELECT DISTINCT CustomerID, StockCode FROM staging WHERE CustomerID IS NOT NULL AND InvoiceNo NOT LIKE 'C%'),
scored AS (SELECT CustomerID, candidate AS StockCode, sum(confidence) AS score
           FROM bought JOIN ways ON StockCode = code GROUP BY CustomerID, candidate)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY round(score, 6) DESC, StockCode) AS INT) AS place,
       StockCode, score
FROM scored s WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = s.CustomerID AND b.StockCode = s.StockCode)
QUALIFY place <= 5""")
