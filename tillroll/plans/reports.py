"""Revenue reports over the star.

Every report first sums the fact by day or dimension key, on the map side, before
anything else happens: that shrinks the fact to one row per key per task, so
the join to a dimension and the final regrouping move only a handful of rows,
whatever the size of the fact. The fact carries its day, so reports over time
derive year, month and weekday from it and join nothing. Money is summed as exact decimals (see
``functions.numbers.money_sum``), so totals never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.dates import period_label as period_text
from ..functions.numbers import money

_PARTIAL = "_partial"


def _partial_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Sum of line totals per key, as an exact decimal (null if all lines null)."""
    return fact.groupBy(*keys).agg(F.sum(money(F.col("line_total"))).alias(_PARTIAL))


def _revenue() -> F.Column:
    return F.sum(_PARTIAL).cast("double").alias("revenue")


def check_limit(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool):
        raise TypeError("the row limit must be an integer")
    if n < 0:
        raise ValueError(f"the row limit must not be negative, got {n}")
    return n


def _month() -> list[F.Column]:
    day = F.col("invoice_date")
    return [dates.year(day).alias("year"), dates.month(day).alias("month")]


def sum_by_month(fact: DataFrame) -> DataFrame:
    """Revenue per (year, month) of the fact's day; null dates form the null month."""
    return _partial_by(fact, "invoice_date").groupBy(*_month()).agg(_revenue())


def sort_months(monthly: DataFrame) -> DataFrame:
    """Year ascending, then month ascending, nulls last in both."""
    return monthly.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per calendar month, months without sales absent, in month order."""
    return sort_months(sum_by_month(fact)).select("year", "month", "revenue")


def period_label(monthly: DataFrame) -> DataFrame:
    """Each reported month with its ``YYYY-MM`` label (null for the null month)."""
    return monthly.select("year", "month",
                          period_text(F.col("year"), F.col("month")).alias("period"))


def monthly_revenue_periods(fact: DataFrame) -> DataFrame:
    """Monthly revenue with its period label: the data behind the revenue chart."""
    return monthly_revenue(fact).select(
        period_text(F.col("year"), F.col("month")).alias("period"), "year", "month", "revenue")


def sum_by_description(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Revenue per product-dimension description; codes sharing a text merge."""
    by_product = _partial_by(fact, "product_key")
    names = dim_prod.select("product_key", F.col("Description").alias("description"))
    return (by_product.join(names, "product_key", "inner")
            .groupBy("description").agg(_revenue()))


def top_n(by_description: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows by revenue descending (null first), ties by description."""
    n = check_limit(n)
    return (by_description
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("description"))
            .limit(n))


def top_products(fact: DataFrame, dim_prod: DataFrame, top_n_rows: int = 10) -> DataFrame:
    """The top N product descriptions by net revenue (N defaults to 10)."""
    return top_n(sum_by_description(fact, dim_prod), top_n_rows).select("description", "revenue")


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per day, in day order with the null day last."""
    return (_partial_by(fact, "invoice_date")
            .select("invoice_date", F.col(_PARTIAL).cast("double").alias("revenue"))
            .orderBy(F.asc_nulls_last("invoice_date")))


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Net revenue per weekday (Monday 0), null weekday for null dates last."""
    return (_partial_by(fact, "invoice_date")
            .groupBy(dates.weekday(F.col("invoice_date")).alias("weekday")).agg(_revenue())
            .orderBy(F.asc_nulls_last("weekday")))


def top_products_by_month(fact: DataFrame, dim_prod: DataFrame, per_month: int = 5) -> DataFrame:
    """The ``per_month`` best descriptions of every month (null month included)."""
    per_month = check_limit(per_month)
    cells = _partial_by(fact.select(*_month(), "product_key", "line_total"), "year", "month", "product_key")
    names = dim_prod.select("product_key", F.col("Description").alias("description"))
    grouped = (cells.join(names, "product_key", "inner")
               .groupBy("year", "month", "description").agg(_revenue()))
    # One window partition per month; each holds one row per description.
    order = Window.partitionBy("year", "month").orderBy(
        F.desc_nulls_first("revenue"), F.asc_nulls_last("description"))
    return (grouped.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= per_month)
            .select("year", "month", F.col("rank").cast("int"), "description", "revenue"))


def revenue_by_country(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Net revenue and customer count per dimension country; guests as the null country."""
    by_customer = _partial_by(fact, "customer_key")
    countries = dim_cust.select("customer_key", F.col("Country").alias("country"))
    return (by_customer.join(countries, "customer_key", "left")
            .groupBy("country")
            .agg(_revenue(), F.count("customer_key").cast("long").alias("customers"))
            .select("country", "revenue", "customers"))


def top_customers(fact: DataFrame, dim_cust: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The ``n`` known customers with the largest net revenue.

    Without ``dim_cust``, the fact's customer_key is the customer number itself.
    """
    n = check_limit(n)
    by_customer = _partial_by(fact.where(F.col("customer_key").isNotNull()), "customer_key")
    named = (by_customer.withColumn("CustomerID", F.col("customer_key")) if dim_cust is None
             else by_customer.join(dim_cust.select("customer_key", "CustomerID"), "customer_key"))
    return (named
            .select("CustomerID", F.col(_PARTIAL).cast("double").alias("revenue"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("CustomerID"))
            .limit(n))


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Line count and net total of every invoice number (exact text)."""
    return fact.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(money(F.col("line_total"))).cast("double").alias("revenue"))


def _share_by_month(fact: DataFrame, flag: F.Column, prefix: str) -> DataFrame:
    """Lines and revenue per month, in total and for the lines where ``flag`` holds."""
    partial = fact.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(flag).alias("_flag_lines"),
        F.sum(money(F.col("line_total"))).alias("_revenue"),
        F.sum(F.when(flag, money(F.col("line_total")))).alias("_flag_revenue"))
    grouped = (partial.groupBy(*_month())
               .agg(F.sum("_lines").cast("long").alias("lines"),
                    F.sum("_flag_lines").cast("long").alias(f"{prefix}_lines"),
                    F.sum("_revenue").cast("double").alias("revenue"),
                    F.sum("_flag_revenue").cast("double").alias(f"{prefix}_revenue")))
    return sort_months(grouped).select("year", "month", "lines", f"{prefix}_lines",
                                       "revenue", f"{prefix}_revenue")


def guest_share(fact: DataFrame) -> DataFrame:
    """Per month: all lines and revenue, and those of guests (no customer number).

    Guests are the part of the log the customer dimension leaves out.
    """
    return _share_by_month(fact, F.col("customer_key").isNull(), "guest")


def cancellation_share(fact: DataFrame) -> DataFrame:
    """Per month: all lines and revenue, and those on cancellation invoices (prefix C)."""
    return _share_by_month(fact, F.col("InvoiceNo").startswith("C"), "cancelled")


# Reference statements of the reports in DuckDB SQL over the landed tables,
# used by the tests. Money is summed as the same exact decimals the engine uses.
def _reference(select: str) -> str:
    from .star import star_sql
    return star_sql(select)


_MONEY = "CAST(sum(CAST({} AS DECIMAL(38, 12))) AS DOUBLE)"

SUM_BY_MONTH_SQL = _reference(
    f"SELECT year, month, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_date USING (date_key) GROUP BY year, month")
MONTHLY_REVENUE_SQL = _reference(
    f"SELECT year, month, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_date USING (date_key) GROUP BY year, month "
    "ORDER BY year NULLS LAST, month NULLS LAST")
SORT_MONTHS_SQL = MONTHLY_REVENUE_SQL
MONTHLY_REVENUE_PERIODS_SQL = _reference(
    "SELECT CASE WHEN year IS NOT NULL AND month IS NOT NULL "
    "THEN lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') END AS period, "
    f"year, month, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_date USING (date_key) GROUP BY year, month "
    "ORDER BY year NULLS LAST, month NULLS LAST")
PERIOD_LABEL_SQL = _reference(
    "SELECT year, month, CASE WHEN year IS NOT NULL AND month IS NOT NULL "
    "THEN lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') END AS period "
    "FROM fact_orders JOIN dim_date USING (date_key) GROUP BY year, month")
SUM_BY_DESCRIPTION_SQL = _reference(
    f"SELECT Description AS description, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_products USING (product_key) GROUP BY 1")
TOP_PRODUCTS_SQL = _reference(
    f"SELECT Description AS description, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_products USING (product_key) GROUP BY 1 "
    "ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 10")
TOP_N_SQL = _reference(
    f"SELECT Description AS description, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_products USING (product_key) GROUP BY 1 "
    "ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 100")
DAILY_REVENUE_SQL = _reference(
    f"SELECT d.invoice_date, (SELECT {_MONEY.format('f.line_total')} FROM fact_orders f "
    "WHERE f.date_key = d.date_key) AS revenue FROM dim_date d ORDER BY d.invoice_date NULLS LAST")
REVENUE_BY_WEEKDAY_SQL = _reference(
    f"SELECT weekday, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders JOIN dim_date USING (date_key) GROUP BY weekday ORDER BY weekday NULLS LAST")
TOP_PRODUCTS_BY_MONTH_SQL = _reference(
    "SELECT year, month, CAST(rank AS INT) AS rank, description, revenue FROM ("
    f"SELECT year, month, Description AS description, {_MONEY.format('line_total')} AS revenue, "
    "row_number() OVER (PARTITION BY year, month ORDER BY "
    f"{_MONEY.format('line_total')} DESC NULLS FIRST, Description) AS rank "
    "FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_products USING (product_key) "
    "GROUP BY year, month, Description) t WHERE rank <= 5")
REVENUE_BY_COUNTRY_SQL = _reference(
    f"SELECT c.Country AS country, {_MONEY.format('f.line_total')} AS revenue, "
    "count(DISTINCT f.customer_key) AS customers "
    "FROM fact_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1")
TOP_CUSTOMERS_SQL = _reference(
    f"SELECT c.CustomerID, {_MONEY.format('f.line_total')} AS revenue "
    "FROM fact_orders f JOIN dim_customers c ON f.customer_key = c.customer_key "
    "GROUP BY c.CustomerID ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 10")
INVOICE_TOTALS_SQL = _reference(
    f"SELECT InvoiceNo, count(*) AS lines, {_MONEY.format('line_total')} AS revenue "
    "FROM fact_orders GROUP BY InvoiceNo")

GUEST_SHARE_SQL = _reference(
    "SELECT year, month, count(*) AS lines, count(*) FILTER (WHERE customer_key IS NULL) AS guest_lines, "
    f"{_MONEY.format('line_total')} AS revenue, "
    "CAST(sum(CAST(line_total AS DECIMAL(38, 12))) FILTER (WHERE customer_key IS NULL) AS DOUBLE) "
    "AS guest_revenue FROM fact_orders JOIN dim_date USING (date_key) GROUP BY year, month "
    "ORDER BY year NULLS LAST, month NULLS LAST")
CANCELLATION_SHARE_SQL = _reference(
    "SELECT year, month, count(*) AS lines, count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) "
    f"AS cancelled_lines, {_MONEY.format('line_total')} AS revenue, "
    "CAST(sum(CAST(line_total AS DECIMAL(38, 12))) FILTER (WHERE starts_with(InvoiceNo, 'C')) "
    "AS DOUBLE) AS cancelled_revenue FROM fact_orders JOIN dim_date USING (date_key) "
    "GROUP BY year, month ORDER BY year NULLS LAST, month NULLS LAST")
