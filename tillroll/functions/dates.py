"""Calendar functions over zone-free invoice times.

Invoice times carry no time zone. Every function here works on
``TIMESTAMP_NTZ`` values with zone-free operations only, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Text forms of an invoice time that workbooks may hold.
ISO_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"  # 2022-03-01 08:26:00
US_TEXT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"      # 3/1/2022 8:26
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
US_FORMAT = "M/d/yyyy H:mm"

# Day zero of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"


def truncate_to_day(ts: Column) -> Column:
    """Midnight of the same calendar day, still a zone-free timestamp."""
    return F.to_date(ts).cast("timestamp_ntz")


def truncate_to_month(ts: Column) -> Column:
    """Midnight of the first day of the month, still a zone-free timestamp."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def year(ts: Column) -> Column:
    return F.year(ts).cast("int")


def month(ts: Column) -> Column:
    return F.month(ts).cast("int")


def day(ts: Column) -> Column:
    return F.dayofmonth(ts).cast("int")


def weekday(ts: Column) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(ts).cast("int")


def month_name(ts: Column) -> Column:
    """Full English month name, independent of any locale setting."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(ts.isNotNull(), F.element_at(names, F.month(ts)))


def period_label(year_col: Column, month_col: Column) -> Column:
    """``YYYY-MM`` for a reported month; null when either part is null."""
    return F.when(year_col.isNotNull() & month_col.isNotNull(),
                  F.format_string("%04d-%02d", year_col, month_col))


def parse_invoice_time(text: Column) -> Column:
    """Parse date text in ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` form.

    The form is recognised by a pattern first and then parsed into a zone-free
    timestamp, so no session time zone can shift the result. Text in neither
    form, or naming an impossible date, raises and fails the job.
    """
    parsed = (F.when(text.rlike(ISO_TEXT), F.to_timestamp_ntz(text, F.lit(ISO_FORMAT)))
              .when(text.rlike(US_TEXT), F.to_timestamp_ntz(text, F.lit(US_FORMAT))))
    return F.coalesce(
        parsed,
        F.when(text.isNotNull(),
               F.raise_error(F.concat(F.lit("undated text in a date column: "), text)))
        .cast("timestamp_ntz"))


def serial_to_time(days: Column, date1904: Column) -> Column:
    """A spreadsheet date serial (days with fraction) as a zone-free time.

    Days count from 1899-12-30, or from 1904-01-01 for workbooks in the 1904
    date system; the time is rounded to the nearest second.
    """
    epoch = F.when(date1904, F.lit(EPOCH_1904).cast("timestamp_ntz")) \
             .otherwise(F.lit(EPOCH_1900).cast("timestamp_ntz"))
    seconds = F.round(days.cast("double") * F.lit(86400.0)).cast("long")
    return F.timestamp_add("SECOND", seconds, epoch)
