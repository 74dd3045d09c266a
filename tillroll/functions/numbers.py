"""Number handling for spreadsheet values.

Spreadsheets store every number as a double. Codes that happen to be all
digits (invoice numbers, stock codes) must print as the integer a person typed,
never ``1000123.0`` or ``1.000123E6``; customer numbers must become integers and
anything that is not a whole number is a data error that stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude that still converts to a 64-bit integer without overflow.
_LONG_LIMIT = 9.2e18


def number_text(value: Column) -> Column:
    """Print a stored number the way it was typed.

    Whole numbers print as integers without a decimal point or exponent; other
    numbers print as their shortest plain decimal. ``value`` is the cell's
    stored text (``"85123"``, ``"1.000123E6"``, ``"2.5"``). Text that is not a
    number is returned unchanged.
    """
    exact = value.try_cast("decimal(38,18)")
    # Whole numbers too large for 18 decimal places still print as integers.
    large = value.try_cast("decimal(38,0)")
    # Several decimals can stand for one stored double; its shortest one is what was typed.
    number = value.try_cast("double")
    whole = (exact == F.floor(exact)) & ((exact != 0) | (number == 0))
    shortest = number.cast("string")
    decimal = F.coalesce(shortest.try_cast("decimal(38,30)").cast("string"), shortest.try_cast("decimal(38,18)").cast("string"))
    as_integer = exact.cast("decimal(38,0)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(decimal, "0+$", ""), "\\.$", "")
    # Most codes are plain integers already and need no arithmetic.
    return (F.when(value.rlike("^(0|-?[1-9][0-9]{0,17})$"), value)
            .when(exact.isNotNull() & whole, as_integer)
            .when(exact.isNotNull(), plain)
            .when(large.isNotNull(), large.cast("string"))
            .otherwise(value))


def whole_number_or_fail(value: Column, what: str) -> Column:
    """Convert a double holding a whole number to a nullable 64-bit integer.

    Null and NaN become null. A fractional, infinite or out-of-range value
    raises, failing the whole job: silently truncating an identifier would
    attach lines to the wrong customer.
    """
    missing = value.isNull() | F.isnan(value)
    ok = (value == F.floor(value)) & (F.abs(value) < F.lit(_LONG_LIMIT))
    return (F.when(missing, F.lit(None).cast("long"))
            .when(ok, value.cast("long"))
            .otherwise(F.raise_error(F.concat(
                F.lit(f"{what} is not a whole number: "), value.cast("string")))
                .cast("long")))


def nan_to_null(value: Column) -> Column:
    """A double with NaN replaced by null, so sums skip it like a blank cell."""
    return F.nanvl(value, F.lit(None).cast("double"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price as a double; null when either is null."""
    return (quantity.cast("double") * unit_price.cast("double")).cast("double")


# Sums of money are accumulated as exact decimals so that a total never depends
# on how the rows were partitioned; the result is returned as a double.
MONEY_SUM_TYPE = "decimal(38,12)"


def money(value: Column) -> Column:
    """A double amount as the exact decimal that report sums accumulate."""
    return value.cast(MONEY_SUM_TYPE)


def money_sum(value: Column) -> Column:
    """Order-independent sum of a double amount, returned as a double.

    Nulls are skipped; a group whose amounts are all null sums to null.
    """
    return F.sum(money(value)).cast("double")
