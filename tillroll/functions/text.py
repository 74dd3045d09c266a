"""Text normalisation for the free-text and code columns of the log.

A spreadsheet reader treats a small, fixed set of cell texts as "no value".
Staging writes the text ``nan`` for every missing value so that downstream
grouping treats all of them as one member, exactly as the warehouse always has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that count as a missing value when they are the whole cell
# (the default missing-value tokens of a pandas spreadsheet reader).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MISSING_TEXT = "nan"

TEXT_COLUMNS = ("Description", "Country")
CODE_COLUMNS = ("InvoiceNo", "StockCode")


def is_missing(col: Column) -> Column:
    """True when a text value is null or exactly one of the missing tokens."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def text_or_missing(col: Column, missing_text: str | None = MISSING_TEXT) -> Column:
    """The value unchanged, or ``missing_text`` when it is a missing value.

    Matching is on the whole value only: no trimming, case folding or Unicode
    normalisation, so ``' N/A'`` and ``'n/a '`` stay as typed.
    """
    if missing_text is None:
        return F.when(~is_missing(col), col)
    return F.when(is_missing(col), F.lit(missing_text)).otherwise(col)


def stringify_text(df: DataFrame, columns=TEXT_COLUMNS + CODE_COLUMNS,
                   missing_text: str | None = MISSING_TEXT) -> DataFrame:
    """Replace missing values of the given string columns by ``missing_text``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: text_or_missing(F.col(c).cast("string"), missing_text)
                           for c in present})
