"""Checks and data-quality reports over staging and the star.

These answer "did the build do what it should" (counts, dense keys, resolved
references, totals that add up) and "what did the dimensions drop" (the
second descriptions of a code, the second countries of a customer).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import truncate_to_day
from ..functions.numbers import money
from ..workspace import materialize
from . import reports
from .star import Star, drop_guests

# Relative tolerance when comparing report totals with the fact total.
TOTAL_TOLERANCE = 1e-9


def stage_row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of every stage's output as it was left, one row per stage.

    Over stored tables a count reads file footers only.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("stage"), "row_count", F.lit(len(df.columns)).alias("column_count"))
             for name, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def file_line_counts(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Staged lines per landed workbook, 0 for workbooks without lines."""
    per_file = staging.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return (files.select("source_file", "arrived_at")
            .join(per_file, "source_file", "left")
            .select("source_file", "arrived_at",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")))


# Lines whose workbook landed more than this many days after the invoice are late.
LATE_AFTER_DAYS = 30


def arrival_lag(staging: DataFrame, files: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landed workbook: its lines, the lines that landed late, and the largest lag in days.

    A line is late when its workbook arrived more than ``late_after_days`` days
    after the invoice time; lines without a date are counted but never late.
    """
    arrivals = files.select("source_file", "arrived_at")
    lag_seconds = F.timestamp_diff("SECOND", F.col("InvoiceDate"), F.col("arrived_at"))
    per_file = (staging.select("source_file", "InvoiceDate")
                .join(arrivals, "source_file", "inner")
                .groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(lag_seconds > F.lit(late_after_days * 86400)).alias("late_lines"),
                     F.max(lag_seconds).alias("_max_lag")))
    return (arrivals.join(per_file, "source_file", "left")
            .select("source_file", "arrived_at",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("late_lines"), F.lit(0)).cast("long").alias("late_lines"),
                    (F.col("_max_lag") / F.lit(86400.0)).alias("max_lag_days")))


def _value_conflicts(rows: DataFrame, key: str, value: str, order_col: str) -> DataFrame:
    """(key, value, lines, kept) for keys seen with two or more distinct values.

    Per-key totals are a partial aggregate over the (key, value) pairs joined
    back on the key, so even a key with millions of distinct values is spread
    over many tasks rather than held in one window partition.
    """
    pairs = rows.groupBy(key, value).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.min(order_col).alias("_first"))
    per_key = (pairs.groupBy(F.col(key).alias("_key"))
               .agg(F.count(F.lit(1)).alias("_values"), F.min("_first").alias("_key_first"))
               .where(F.col("_values") >= 2))
    return (pairs.join(per_key, pairs[key].eqNullSafe(per_key["_key"]), "inner")
            .select(key, value, "lines", (F.col("_first") == F.col("_key_first")).alias("kept")))


def description_conflicts(staging: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Stock codes with several descriptions; ``kept`` marks the one the dimension keeps."""
    return _value_conflicts(staging, "StockCode", "Description", order_col)


def customer_country_conflicts(staging: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Customers with several countries; ``kept`` marks the one the dimension keeps."""
    return _value_conflicts(staging.where(F.col("CustomerID").isNotNull()), "CustomerID", "Country", order_col)


def _check(name: str, passed_expr: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(passed_expr.alias("passed")).select(
        F.lit(name).alias("check_name"), F.coalesce(F.col("passed"), F.lit(False)).alias("passed"))


def _dense_check(name: str, dim: DataFrame, key: str) -> DataFrame:
    n = F.count(F.lit(1))
    dense = ((F.count_distinct(key) == n) & (F.min(key) == 1) & (F.max(key) == n)
             & (F.count(key) == n)) | (n == 0)
    return _check(name, dense, dim)


def _unresolved(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    return (fact.select(key).where(F.col(key).isNotNull()).distinct()
            .join(dim.select(key), key, "left_anti"))


def _tagged_amounts(report_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Report revenues and fact line totals in one column, tagged by origin."""
    return (report_df.select(F.lit("report").alias("origin"), F.col("revenue").alias("amount"))
            .unionByName(fact.select(F.lit("fact").alias("origin"),
                                     F.col("line_total").alias("amount"))))


def _totals_match(name: str, report_df: DataFrame, fact: DataFrame) -> DataFrame:
    """True when the report's revenues add up to the fact's line totals."""
    amounts = _tagged_amounts(report_df, fact)

    def total(origin: str):
        return F.coalesce(F.sum(F.when(F.col("origin") == origin, money(F.col("amount"))))
                          .cast("double"), F.lit(0.0))

    diff = F.abs(total("report") - total("fact"))
    ok = diff <= F.lit(TOTAL_TOLERANCE) * F.greatest(F.abs(total("fact")), F.lit(1.0))
    return amounts.agg(ok.alias("passed")).select(F.lit(name).alias("check_name"), "passed")


def star_reconciliation(staging: DataFrame, star: Star) -> DataFrame:
    """One row per consistency check between staging, the star and both reports."""
    # Every check reads the fact: its joins run once.
    fact = materialize(star.fact_orders, "fact-orders")
    checks = [
        _check("fact_rows_equal_staging",
               F.count_if(F.col("origin") == "staging") == F.count_if(F.col("origin") == "fact"),
               staging.select(F.lit("staging").alias("origin"))
               .unionByName(fact.select(F.lit("fact").alias("origin")))),
        _dense_check("customer_keys_dense", star.dim_customers, "customer_key"),
        _dense_check("product_keys_dense", star.dim_products, "product_key"),
        _check("date_keys_unique",
               (F.count_distinct("date_key") == F.count(F.lit(1))) & (F.count("date_key") == F.count(F.lit(1))),
               star.dim_date),
    ]
    unresolved = (_unresolved(fact, star.dim_customers, "customer_key")
                  .select(F.lit(1).alias("u"))
                  .unionByName(_unresolved(fact, star.dim_products, "product_key").select(F.lit(1).alias("u")))
                  .unionByName(_unresolved(fact, star.dim_date, "date_key").select(F.lit(1).alias("u")))
                  .unionByName(fact.where(F.col("product_key").isNull() | F.col("date_key").isNull())
                               .select(F.lit(1).alias("u"))))
    checks.append(unresolved.agg((F.count(F.lit(1)) == 0).alias("passed"))
                  .select(F.lit("fact_keys_resolve").alias("check_name"), "passed"))
    checks.append(_totals_match("monthly_total_matches",
                                reports.sum_by_month(fact), fact))
    checks.append(_totals_match("product_total_matches",
                                reports.sum_by_description(fact, star.dim_products), fact))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
def _reference(select: str) -> str:
    from .star import star_sql
    return star_sql(select)


STAGE_ROW_COUNTS_SQL = _reference(
    "SELECT 'staging' AS stage, count(*) AS row_count, 11 AS column_count FROM staging UNION ALL "
    "SELECT 'dim_customers', count(*), 3 FROM dim_customers UNION ALL "
    "SELECT 'dim_products', count(*), 3 FROM dim_products UNION ALL "
    "SELECT 'dim_date', count(*), 7 FROM dim_date UNION ALL "
    "SELECT 'fact_orders', count(*), 8 FROM fact_orders")
FILE_LINE_COUNTS_SQL = _reference(
    "SELECT w.source_file, w.arrived_at, count(s.row_id) AS lines FROM workbook_files w "
    "LEFT JOIN staging s ON s.source_file = w.source_file GROUP BY w.source_file, w.arrived_at")
DESCRIPTION_CONFLICTS_SQL = _reference(
    "SELECT StockCode, Description, lines, first_row = min(first_row) OVER (PARTITION BY StockCode) AS kept "
    "FROM (SELECT StockCode, Description, count(*) AS lines, min(row_id) AS first_row, "
    "count(*) OVER (PARTITION BY StockCode) AS n FROM staging GROUP BY StockCode, Description) t "
    "WHERE n >= 2")
CUSTOMER_COUNTRY_CONFLICTS_SQL = _reference(
    "SELECT CustomerID, Country, lines, first_row = min(first_row) OVER (PARTITION BY CustomerID) AS kept "
    "FROM (SELECT CustomerID, Country, count(*) AS lines, min(row_id) AS first_row, "
    "count(*) OVER (PARTITION BY CustomerID) AS n FROM staging WHERE CustomerID IS NOT NULL "
    "GROUP BY CustomerID, Country) t WHERE n >= 2")
ARRIVAL_LAG_SQL = _reference(
    "SELECT w.source_file, w.arrived_at, count(s.row_id) AS lines, "
    "count(*) FILTER (WHERE date_diff('second', s.InvoiceDate, w.arrived_at) > 30 * 86400) AS late_lines, "
    "max(date_diff('second', s.InvoiceDate, w.arrived_at)) / 86400.0 AS max_lag_days "
    "FROM workbook_files w LEFT JOIN staging s ON s.source_file = w.source_file "
    "GROUP BY w.source_file, w.arrived_at")
