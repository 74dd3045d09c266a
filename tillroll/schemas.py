"""Declared schemas for every table the engine reads or writes.

Sources are always read against these schemas so that a workbook export with
an unexpected physical type fails loudly instead of silently changing the
meaning of a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed invoice lines as a loose workbook reader yields them.
INVOICE_LINES = _schema(
    ("source_file", StringType()),
    ("sheet_row", LongType()),
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", DoubleType()),
    ("CustomerID", DoubleType()),
    ("Country", StringType()),
)

# Raw lines in folders by the day their workbook landed.
LOG_BY_DAY = StructType([*INVOICE_LINES.fields, StructField("landing_day", TimestampNTZType())])

# Workbooks that arrive as raw stored cells.
SHEET_CELLS = _schema(
    ("source_file", StringType()),
    ("sheet_index", IntegerType()),
    ("sheet_name", StringType()),
    ("row_num", LongType()),
    ("col_num", IntegerType()),
    ("cell_ref", StringType()),
    ("cell_type", StringType()),
    ("value", StringType()),
    ("num_format", StringType()),
)

# Listing of the landing folder.
WORKBOOK_FILES = _schema(
    ("source_file", StringType()),
    ("sheet_name", StringType()),
    ("sheet_count", IntegerType()),
    ("date1904", BooleanType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
)

# Which star file goes to which warehouse table.
LOAD_PLAN = _schema(
    ("ordinal", IntegerType()),
    ("parquet_file", StringType()),
    ("table_name", StringType()),
    ("if_exists", StringType()),
)

# Decoded workbook rows: invoice_lines without the cleaning of staging.
DECODED_LINES = INVOICE_LINES

STAGING = _schema(
    ("row_id", LongType()),
    ("source_file", StringType()),
    ("sheet_row", LongType()),
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", DoubleType()),
    ("CustomerID", LongType()),
    ("Country", StringType()),
)

DIM_CUSTOMERS = _schema(
    ("CustomerID", LongType()),
    ("Country", StringType()),
    ("customer_key", LongType()),
)

DIM_PRODUCTS = _schema(
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("product_key", LongType()),
)

DIM_DATE = _schema(
    ("invoice_date", TimestampNTZType()),
    ("date_key", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
    ("month_name", StringType()),
)

FACT_ORDERS = _schema(
    ("invoice_date", TimestampNTZType()),
    ("date_key", LongType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("InvoiceNo", StringType()),
    ("Quantity", LongType()),
    ("UnitPrice", DoubleType()),
    ("line_total", DoubleType()),
)

MONTHLY_REVENUE = _schema(
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("revenue", DoubleType()),
)

TOP_PRODUCTS = _schema(
    ("description", StringType()),
    ("revenue", DoubleType()),
)

STAR_TABLES = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_date": DIM_DATE,
    "fact_orders": FACT_ORDERS,
}

SOURCE_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "sheet_cells": SHEET_CELLS,
    "workbook_files": WORKBOOK_FILES,
    "load_plan": LOAD_PLAN,
}

# The columns of a workbook sheet that the log understands, in staging order.
LOG_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
