"""Decode workbooks that arrive as raw stored cells into invoice-line rows.

A workbook cell table has one row per stored cell (blank cells are absent).
Decoding is a pair of distributed steps:

1. every body cell is joined to its column's header text (row 1 of the same
   sheet) and to its workbook's date system, and converted to the typed value
   of that column on the spot;
2. cells are grouped by sheet row into one output row; cells of columns the
   log does not use still make their row exist.

Both steps run on executors; no workbook is ever gathered into one task as a
whole, so a single huge workbook spreads over as many tasks as its rows need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_invoice_time, serial_to_time
from ..functions.numbers import number_text
from ..functions.text import is_missing
from ..schemas import LOG_COLUMNS

TEXT_CELL_TYPES = ("s", "inlineStr", "str")
NUMBER_CELL = "n"
BOOLEAN_CELL = "b"
ERROR_CELL = "e"

# Header cells that a task can hold, some 150 bytes each: eight for a workbook.
BROADCAST_HEADERS = 1_000_000

_TEXT_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Country")
_NUMBER_COLUMNS = ("Quantity", "UnitPrice", "CustomerID")


def choose_sheet(cells: DataFrame, sheet: int | str = 0) -> DataFrame:
    """Cells of one sheet per workbook: by 0-based index, or by sheet name."""
    if isinstance(sheet, bool) or not isinstance(sheet, (int, str)):
        raise TypeError("sheet must be a 0-based index or a sheet name")
    if isinstance(sheet, int):
        return cells.where(F.col("sheet_index") == F.lit(sheet))
    return cells.where(F.col("sheet_name") == F.lit(sheet))


def header_columns(cells: DataFrame) -> DataFrame:
    """(source_file, col_num, header) for each log column named in row 1.

    If a header text repeats, the leftmost column with that text is used.
    """
    return (cells.where((F.col("row_num") == 1) & F.col("value").isin(*LOG_COLUMNS))
            .groupBy("source_file", F.col("value").alias("header"))
            .agg(F.min("col_num").alias("col_num")))


def cell_text(cell_type: Column, value: Column) -> Column:
    """A cell as text: stored text as is, numbers as typed, errors as null."""
    return (F.when(cell_type.isin(*TEXT_CELL_TYPES), value)
            .when(cell_type == NUMBER_CELL, number_text(value))
            .when(cell_type == BOOLEAN_CELL,
                  F.when(value.isin("1", "true", "TRUE"), F.lit("True")).otherwise(F.lit("False")))
            .when(cell_type == ERROR_CELL, F.lit(None).cast("string"))
            .otherwise(value))


def cell_number(cell_type: Column, value: Column) -> Column:
    """A cell as a double: numbers, and text that spells a number; else null."""
    return (F.when(cell_type == NUMBER_CELL, value.try_cast("double"))
            .when(cell_type.isin(*TEXT_CELL_TYPES), F.trim(value).try_cast("double"))
            .when(cell_type == BOOLEAN_CELL, value.try_cast("double")))


def customer_number(cell_type: Column, value: Column) -> Column:
    """A customer-number cell as a double; text that is not a number fails the job.

    Blank-like text (the missing-value tokens) and error cells are null, as a
    spreadsheet reader leaves them; any other unreadable text cannot become a
    customer number.
    """
    number = cell_number(cell_type, value)
    unreadable = cell_type.isin(*TEXT_CELL_TYPES) & number.isNull() & ~is_missing(value)
    return F.when(unreadable, F.raise_error(
        F.concat(F.lit("CustomerID is not a number: "), value)).cast("double")).otherwise(number)


def cell_time(cell_type: Column, value: Column, date1904: Column) -> Column:
    """A date cell: a serial number in the workbook's date system, or date text."""
    return (F.when(cell_type == NUMBER_CELL, serial_to_time(value.try_cast("double"), date1904))
            .when(cell_type.isin(*TEXT_CELL_TYPES), parse_invoice_time(value)))


def decode_cells(cells: DataFrame, files: DataFrame, sheet: int | str = 0) -> DataFrame:
    """Workbook cells to invoice-line rows (the columns of ``invoice_lines``).

    One row per sheet row of 2 or more that has any stored cell, with
    ``sheet_row`` the sheet's row number. Columns named otherwise in row 1 are
    ignored and absent columns are null. Missing-value tokens stay as text.
    Date text in neither supported form fails the job.
    """
    chosen = choose_sheet(cells, sheet).select(
        "source_file", "row_num", "col_num", "cell_type", "value")
    headers = header_columns(chosen).join(
        files.select("source_file", "date1904"), "source_file", "left")
    # One row per workbook and log column. Spark takes it to be as large as the cells, and would shuffle them all.
    if header_columns(chosen).count() <= BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    body = chosen.where(F.col("row_num") >= 2).join(
        headers, ["source_file", "col_num"], "left")

    # Each cell is converted once, to the kind of value its column holds.
    header, kind, value = F.col("header"), F.col("cell_type"), F.col("value")
    date1904 = F.coalesce(F.col("date1904"), F.lit(False))
    typed = body.select(
        "source_file", "row_num", "header",
        F.when(header.isin(*_TEXT_COLUMNS), cell_text(kind, value)).alias("_text"),
        F.when(header == "CustomerID", customer_number(kind, value))
        .when(header.isin(*_NUMBER_COLUMNS), cell_number(kind, value)).alias("_number"),
        F.when(header == "InvoiceDate", cell_time(kind, value, date1904)).alias("_time"))

    def pick(column: str, source: str):
        # At most one cell per (row, log column), so max() simply picks it.
        return F.max(F.when(F.col("header") == column, F.col(source))).alias(column)

    # Spark sorts for the text columns, which is fastest by a number first.
    rows = typed.groupBy("row_num", "source_file").agg(
        *[pick(c, "_text") for c in _TEXT_COLUMNS],
        *[pick(c, "_number") for c in _NUMBER_COLUMNS],
        pick("InvoiceDate", "_time"))
    return rows.select(
        "source_file",
        F.col("row_num").alias("sheet_row"),
        F.col("InvoiceNo").cast("string"),
        F.col("StockCode").cast("string"),
        F.col("Description").cast("string"),
        F.col("Quantity").cast("long"),
        F.col("InvoiceDate").cast("timestamp_ntz"),
        F.col("UnitPrice").cast("double"),
        F.col("CustomerID").cast("double"),
        F.col("Country").cast("string"),
    )


def code_cells(cells: DataFrame, sheet: int | str = 0) -> DataFrame:
    """Every stored cell under an ``InvoiceNo`` or ``StockCode`` header, as code text.

    Numbers print as typed integers or shortest decimals; error cells become
    the missing-value text ``nan``.
    """
    chosen = choose_sheet(cells, sheet)
    headers = (chosen.where((F.col("row_num") == 1) & F.col("value").isin("InvoiceNo", "StockCode"))
               .select("source_file", "col_num", F.col("value").alias("column")))
    body = chosen.where(F.col("row_num") >= 2).join(
        headers, ["source_file", "col_num"])
    code = F.when(F.col("cell_type") == ERROR_CELL, F.lit("nan")).otherwise(
        cell_text(F.col("cell_type"), F.col("value")))
    return body.select("source_file", F.col("row_num").cast("long"), "column", code.alias("code"))


def date_text_cells(cells: DataFrame, sheet: int | str = 0) -> DataFrame:
    """Every text cell under an ``InvoiceDate`` header with the time it names."""
    chosen = choose_sheet(cells, sheet)
    headers = (chosen.where((F.col("row_num") == 1) & (F.col("value") == "InvoiceDate"))
               .select("source_file", "col_num"))
    body = (chosen.where((F.col("row_num") >= 2) & F.col("cell_type").isin(*TEXT_CELL_TYPES))
            .join(headers, ["source_file", "col_num"]))
    return body.select("source_file", F.col("row_num").cast("long"),
                       F.col("value").alias("text"),
                       parse_invoice_time(F.col("value")).alias("parsed"))


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
STRINGIFY_CODES_SQL = """
WITH header AS (
  SELECT source_file, col_num, value AS "column" FROM sheet_cells
  WHERE sheet_index = 0 AND row_num = 1 AND value IN ('InvoiceNo', 'StockCode')
)
SELECT c.source_file, c.row_num, h."column",
  CASE WHEN c.cell_type IN ('s', 'inlineStr', 'str') THEN c.value
       WHEN c.cell_type = 'e' THEN 'nan'
       WHEN c.cell_type = 'n' THEN
         CASE WHEN TRY_CAST(c.value AS DOUBLE) IS NULL THEN c.value
              WHEN TRY_CAST(c.value AS DOUBLE) = floor(TRY_CAST(c.value AS DOUBLE))
                THEN CAST(CAST(TRY_CAST(c.value AS DOUBLE) AS HUGEINT) AS VARCHAR)
              ELSE CAST(TRY_CAST(c.value AS DOUBLE) AS VARCHAR) END
       WHEN c.cell_type = 'b' THEN CASE WHEN c.value IN ('1', 'true', 'TRUE') THEN 'True' ELSE 'False' END
       ELSE c.value END AS code
FROM sheet_cells c JOIN header h ON c.source_file = h.source_file AND c.col_num = h.col_num
WHERE c.sheet_index = 0 AND c.row_num >= 2
"""

PARSE_TIMESTAMP_SQL = """
WITH header AS (
  SELECT source_file, col_num FROM sheet_cells
  WHERE sheet_index = 0 AND row_num = 1 AND value = 'InvoiceDate'
)
SELECT c.source_file, c.row_num, c.value AS text,
  coalesce(try_strptime(c.value, '%Y-%m-%d %H:%M:%S'), try_strptime(c.value, '%m/%d/%Y %H:%M'),
           error('undated text in a date column: ' || c.value)) AS parsed
FROM sheet_cells c JOIN header h ON c.source_file = h.source_file AND c.col_num = h.col_num
WHERE c.sheet_index = 0 AND c.row_num >= 2 AND c.cell_type IN ('s', 'inlineStr', 'str')
"""
