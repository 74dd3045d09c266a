"""Which purchase each cancelled line undoes.

A cancellation undoes the latest purchase of the same customer and code that is not
later and has at least as many units. Both are swept in order of time. The sweep keeps a
stack of purchases: a new one removes those before it with no more units, which can
never be the answer again. What is left has fewer units the later it is, so the answer is
found by bisection, and a customer's whole history is no more than its distinct quantities.

A busy customer and code is parted by month. The purchases that stay on the stack at the end
of a month are few; swept in order, they give each month with cancellations the ones to start from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize

COLUMNS = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID"]

_GROUP = ("CustomerID", "StockCode")
# What a sweep reads of each purchase or cancellation.
_EVENT = [*_GROUP, "month", "cancelled", "units", "row_id", "InvoiceNo", "InvoiceDate"]


class Stack:
    """Purchases in order of time, each with fewer units than the one before."""

    def __init__(self):
        self.purchases: list[dict] = []

    def push(self, purchase: dict) -> None:
        while self.purchases and self.purchases[-1]["units"] <= purchase["units"]:
            self.purchases.pop()
        self.purchases.append(purchase)

    def latest(self, units: int) -> dict | None:
        """The latest purchase of at least so many units."""
        low, high = 0, len(self.purchases)
        while low < high:
            middle = (low + high) // 2
            if self.purchases[middle]["units"] >= units:
                low = middle + 1
            else:
                high = middle
        return self.purchases[low - 1] if low else None


def _values(column: pa.Array) -> list:
    """Plain Python values; days and times as the whole numbers that Arrow stores, which are far quicker to make."""
    if pa.types.is_date32(column.type):
        column = column.view(pa.int32())
    elif pa.types.is_timestamp(column.type):
        column = column.view(pa.int64())
    return column.to_numpy(zero_copy_only=False).tolist()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_values, batch.columns), strict=True)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8192) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def _carried(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The purchases on the stack at the start of each month with cancellations, as events of that month.

    A month's cancellations come before its purchases here.
    """
    for group, events in groupby(rows, key=lambda row: row[:2]):
        stack, begun = Stack(), None
        for _, _, month, cancelled, units, row_id, invoice, at in events:
            if not cancelled:
                stack.push({"units": units, "row_id": row_id, "invoice": invoice, "at": at})
            elif month != begun:
                begun = month
                for p in stack.purchases:
                    yield (*group, month, False, p["units"], p["row_id"], p["invoice"], p["at"])


def _matches(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(row_id, purchase_row_id, purchase_invoice, purchase_date) of every cancellation."""
    for _, events in groupby(rows, key=lambda row: row[:3]):
        stack = Stack()
        for _, _, _, cancelled, units, row_id, invoice, at in events:
            if not cancelled:
                stack.push({"units": units, "row_id": row_id, "invoice": invoice, "at": at})
            else:
                found = stack.latest(units)
                yield (row_id, *((found["row_id"], found["invoice"], found["at"]) if found else (None, None, None)))


def _swept(rows: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, arrow: pa.Schema) -> DataFrame:
    return rows.mapInArrow(lambda batches: _in_batches(step(_rows(batches)), arrow), schema)


def cancellation_matches(staging: DataFrame) -> DataFrame:
    """One row per cancelled line (InvoiceNo starting with C): row_id, InvoiceNo and its purchase.

    The purchase is null for guests, for lines without a date or without negative units, and
    where none fits. Of purchases at the same time the one with the highest row_id counts.
    One purchase may be found for several cancellations. ``staging`` is read several times.
    """
    cancelled = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    placed = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    lines = staging.select(
        *_GROUP, F.date_trunc("month", F.col("InvoiceDate")).cast("date").alias("month"), cancelled.alias("cancelled"),
        F.abs("Quantity").alias("units"), "row_id", "InvoiceNo", "InvoiceDate",
        (placed & F.when(cancelled, F.col("Quantity") < 0).otherwise(F.col("Quantity") > 0)).alias("counts"))
    asked = lines.where("cancelled and counts").select(*_EVENT)
    # Most purchases are never cancelled: only customers and codes with a cancellation go on.
    bought = lines.where("not cancelled and counts").select(*_EVENT).join(asked.select(*_GROUP).distinct(), list(_GROUP), "left_semi")
    month = Window.partitionBy(*_GROUP, "month")
    later = month.orderBy(F.desc("InvoiceDate"), F.desc("row_id")).rowsBetween(Window.unboundedPreceding, -1)
    later_units = F.max(F.when(~F.col("cancelled"), F.col("units"))).over(later)
    events = materialize(
        bought.unionByName(asked).repartition(*_GROUP, "month")
        .select(*_EVENT, (F.col("cancelled") | later_units.isNull() | (F.col("units") > later_units)).alias("stays"),
                F.max("cancelled").over(month).alias("asked")), "cancellation-events")

    event = ("CustomerID long, StockCode string, month date, cancelled boolean, units long, row_id long, InvoiceNo string, InvoiceDate timestamp_ntz",
             pa.schema([("CustomerID", pa.int64()), ("StockCode", pa.string()), ("month", pa.date32()), ("cancelled", pa.bool_()), ("units", pa.int64()),
                        ("row_id", pa.int64()), ("InvoiceNo", pa.string()), ("InvoiceDate", pa.timestamp("us"))]))
    staying = events.where("stays").select(*_EVENT).repartition(*_GROUP)
    carried = _swept(staying.sortWithinPartitions(*_GROUP, "month", F.desc("cancelled"), "InvoiceDate", "row_id"), _carried, *event)
    swept = events.where("asked").select(*_EVENT).unionByName(carried).repartition(*_GROUP, "month")
    found = _swept(
        swept.sortWithinPartitions(*_GROUP, "month", "InvoiceDate", "cancelled", "row_id"), _matches,
        "row_id long, purchase_row_id long, purchase_invoice string, purchase_date timestamp_ntz",
        pa.schema([("row_id", pa.int64()), ("purchase_row_id", pa.int64()), ("purchase_invoice", pa.string()), ("purchase_date", pa.timestamp("us"))]))
    return lines.where("cancelled").select("row_id", "InvoiceNo").join(found, "row_id", "left")


# Reference statement in DuckDB SQL over the landed tables, used by the tests. It
# compares every cancellation with all purchases of its customer and code.
def _reference() -> str:
    from .star import star_sql
    return star_sql("""
SELECT c.row_id, c.InvoiceNo, p.row_id AS purchase_row_id, p.InvoiceNo AS purchase_invoice, p.InvoiceDate AS purchase_date
FROM staging c LEFT JOIN staging p
  ON c.Quantity < 0 AND p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode AND p.InvoiceNo NOT LIKE 'C%'
     AND p.InvoiceDate <= c.InvoiceDate AND p.Quantity > 0 AND p.Quantity >= -c.Quantity
WHERE c.InvoiceNo LIKE 'C%'
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY p.InvoiceDate DESC NULLS LAST, p.row_id DESC NULLS LAST) = 1""")


CANCELLATION_MATCHES_SQL = _reference()
