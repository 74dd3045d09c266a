"""Staging: the whole invoice log as one typed table in source order.

The log is every row of the workbooks that were already read into rows
(``invoice_lines``) plus every row decoded from the workbooks that still
arrive as cells. Staging cleans each value and numbers the rows by source
position (``row_id``): workbooks by path in binary order, then sheet row.
Copies of a row keep adjacent positions; no row is dropped or merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numbers import nan_to_null, whole_number_or_fail
from ..functions.text import MISSING_TEXT, MISSING_TOKENS, text_or_missing
from ..operators.numbering import with_sheet_positions
from ..sources import tables
from ..sources.cells import decode_cells

LOG_FIELDS = ["source_file", "sheet_row"] + schemas.LOG_COLUMNS


def read_log(spark: SparkSession, data_dir: str, sheet: int | str = 0, files: DataFrame | None = None) -> DataFrame:
    """All log rows, read and unread workbooks alike, in the raw line layout.

    ``files`` (rows of ``workbook_files``) limits the log to those workbooks.
    """
    lines, cells = tables.invoice_lines(spark, data_dir), tables.sheet_cells(spark, data_dir)
    if files is not None:
        lines, cells = (t.join(files.select("source_file"), "source_file", "left_semi") for t in (lines, cells))
    return log_from(lines, decode_cells(cells, tables.workbook_files(spark, data_dir), sheet))


def read_workbook_log(spark: SparkSession, path: str, sheet: int | str = 0,
                      pattern: str = "*.xlsx") -> DataFrame:
    """All rows of the ``.xlsx`` workbooks under ``path``, in the raw line layout."""
    from ..sources import xlsx
    no_lines = spark.createDataFrame([], schemas.INVOICE_LINES)
    decoded = decode_cells(xlsx.read_cells(spark, path, pattern),
                           xlsx.read_listing(spark, path, pattern), sheet)
    return log_from(no_lines, decoded)


def log_from(lines: DataFrame, decoded: DataFrame) -> DataFrame:
    """Rows that were read already and decoded rows together."""
    return lines.select(*LOG_FIELDS).unionByName(decoded.select(*LOG_FIELDS))


def clean_customer_id(col: Column) -> Column:
    """Spreadsheet customer number to a nullable integer; non-whole values fail."""
    return whole_number_or_fail(col.cast("double"), "CustomerID")


def clean(log: DataFrame, missing_text: str | None = MISSING_TEXT) -> DataFrame:
    """Apply the staging value rules to raw log rows (no ordering involved).

    Text and code columns: missing values become ``missing_text``. UnitPrice:
    NaN becomes null. CustomerID: null or NaN becomes null, whole numbers
    become integers, anything else fails the job.
    """
    return log.withColumns({
        "InvoiceNo": text_or_missing(F.col("InvoiceNo"), missing_text),
        "StockCode": text_or_missing(F.col("StockCode"), missing_text),
        "Description": text_or_missing(F.col("Description"), missing_text),
        "Country": text_or_missing(F.col("Country"), missing_text),
        "UnitPrice": nan_to_null(F.col("UnitPrice")),
        "CustomerID": clean_customer_id(F.col("CustomerID")),
    })


def checked(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that fail on a bad customer number or date even where no one reads those columns.

    Spark drops unused columns together with the errors in them. These conditions
    always hold, but Spark has to read both columns to know.
    """
    return cleaned.where((F.coalesce(F.col("CustomerID") % 2, F.lit(0)) < 2)
                         & (F.coalesce(F.year("InvoiceDate"), F.lit(0)) < 1_000_000))


def number_rows(rows: DataFrame, workbook_order: Sequence[str] = ("source_file",),
                start: int = 0, columns: Sequence[str] | None = None, log: DataFrame | None = None,
                values: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Give log rows their ``row_id`` and the staging column order.

    Workbooks are numbered in the order of the columns in ``workbook_order``. ``columns``
    names the staging columns to keep beside the number (default: all). ``rows`` are cleaned, or
    ``values`` cleans them once they are placed. If they are, ``log``, the rows before cleaning, is
    enough to count them.
    """
    kept = [c for c in schemas.STAGING.fieldNames()
            if c != "row_id" and (columns is None or c in columns)]
    return with_sheet_positions(rows, "row_id", workbook_order, start, kept, log, values=values).select("row_id", *kept)


def build_staging(log: DataFrame, missing_text: str | None = MISSING_TEXT) -> DataFrame:
    """Cleaned and numbered staging rows from a raw log; only the row counts are computed at once."""
    return number_rows(log, values=lambda rows: clean(rows, missing_text))


def write_staging(staging: DataFrame, path: str) -> DataFrame:
    """Write staging as Parquet, replacing what was there, and read it back."""
    staging.select(*schemas.STAGING.fieldNames()).write.mode("overwrite").parquet(path)
    return read_staging(staging.sparkSession, path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STAGING).parquet(path)


def stage_orders(spark: SparkSession, data_dir: str, staging_path: str,
                 sheet: int | str = 0, files: DataFrame | None = None) -> DataFrame:
    """Read the log (of all workbooks, or of ``files``), build staging and write it once, to ``staging_path``."""
    return write_staging(build_staging(read_log(spark, data_dir, sheet, files)), staging_path)


def _missing_to_nan_sql(column: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return (f"CASE WHEN {column} IS NULL OR {column} IN ({tokens}) "
            f"THEN 'nan' ELSE {column} END AS {column}")


# Reference statement of staging in DuckDB SQL over the landed tables
# (invoice_lines, sheet_cells, workbook_files), used by the tests. It states
# the result with an unpartitioned row_number(), which is fine for checking a
# small table but is not how the engine computes it.
DECODED_CELLS_SQL = """
WITH header AS (
  SELECT source_file, value AS header, min(col_num) AS col_num
  FROM sheet_cells
  WHERE sheet_index = 0 AND row_num = 1
    AND value IN ('InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate',
                  'UnitPrice', 'CustomerID', 'Country')
  GROUP BY source_file, value
),
body AS (
  SELECT c.source_file, c.row_num, h.header, c.cell_type, c.value,
         coalesce(w.date1904, false) AS date1904,
         TRY_CAST(CASE WHEN c.cell_type = 'n' THEN c.value
                       WHEN c.cell_type IN ('s', 'inlineStr', 'str', 'b') THEN trim(c.value) END
                  AS DOUBLE) AS num
  FROM sheet_cells c
  LEFT JOIN header h ON c.source_file = h.source_file AND c.col_num = h.col_num
  LEFT JOIN workbook_files w ON c.source_file = w.source_file
  WHERE c.sheet_index = 0 AND c.row_num >= 2
),
typed AS (
  SELECT source_file, row_num, header,
    CASE WHEN cell_type IN ('s', 'inlineStr', 'str') THEN value
         WHEN cell_type = 'n' THEN
           CASE WHEN num IS NULL THEN value
                WHEN num = floor(num) THEN CAST(CAST(num AS HUGEINT) AS VARCHAR)
                ELSE CAST(num AS VARCHAR) END
         WHEN cell_type = 'b' THEN CASE WHEN value IN ('1', 'true', 'TRUE') THEN 'True' ELSE 'False' END
         WHEN cell_type = 'e' THEN NULL
         ELSE value END AS txt,
    CASE WHEN header = 'InvoiceDate' THEN
      CASE WHEN cell_type = 'n' THEN
             CASE WHEN date1904 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END
             + to_seconds(CAST(round(num * 86400) AS BIGINT))
           WHEN cell_type IN ('s', 'inlineStr', 'str') THEN
             coalesce(try_strptime(value, '%Y-%m-%d %H:%M:%S'),
                      try_strptime(value, '%m/%d/%Y %H:%M'),
                      error('undated text in a date column: ' || value))
      END END AS ts,
    CASE WHEN header = 'CustomerID' AND cell_type IN ('s', 'inlineStr', 'str') AND num IS NULL
              AND value IS NOT NULL AND value NOT IN (__TOKENS__)
         THEN error('CustomerID is not a number: ' || value) ELSE num END AS num
  FROM body
)
SELECT source_file, row_num AS sheet_row,
  max(txt) FILTER (WHERE header = 'InvoiceNo') AS InvoiceNo,
  max(txt) FILTER (WHERE header = 'StockCode') AS StockCode,
  max(txt) FILTER (WHERE header = 'Description') AS Description,
  CAST(trunc(max(num) FILTER (WHERE header = 'Quantity')) AS BIGINT) AS Quantity,
  max(ts) FILTER (WHERE header = 'InvoiceDate') AS InvoiceDate,
  max(num) FILTER (WHERE header = 'UnitPrice') AS UnitPrice,
  max(num) FILTER (WHERE header = 'CustomerID') AS CustomerID,
  max(txt) FILTER (WHERE header = 'Country') AS Country
FROM typed
GROUP BY source_file, row_num
""".replace("__TOKENS__", ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS))

STAGING_SQL = f"""
WITH decoded AS ({DECODED_CELLS_SQL}),
log AS (
  SELECT source_file, sheet_row, InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         UnitPrice, CustomerID, Country FROM invoice_lines
  UNION ALL
  SELECT * FROM decoded
)
SELECT CAST(row_number() OVER (ORDER BY source_file, sheet_row) - 1 AS BIGINT) AS row_id,
  source_file, sheet_row,
  {_missing_to_nan_sql("InvoiceNo")},
  {_missing_to_nan_sql("StockCode")},
  {_missing_to_nan_sql("Description")},
  Quantity, InvoiceDate,
  CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
  CASE WHEN CustomerID IS NULL OR isnan(CustomerID) THEN NULL
       WHEN CustomerID = floor(CustomerID) THEN CAST(CustomerID AS BIGINT)
       ELSE error('CustomerID is not a whole number') END AS CustomerID,
  {_missing_to_nan_sql("Country")}
FROM log
"""
