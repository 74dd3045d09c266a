"""Source positions of sheet rows from counts, without moving or sorting most of the log.

A narrow pass notes which of every 64 sheet rows occur, and how many log rows they have.
From that, each part's first position follows: workbooks come one after the other, and so
do a workbook's parts. Where sheet rows follow each other, once each, a row's own number
gives its position. Only parts with copies or gaps are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize

# Sheet rows of a block, whose parts are looked up together, and the log rows from which a part is taken to hold piles of copies.
BLOCK_ROWS = 4096
CROWDED_ROWS = 1_000_000
# Rows that one task sorts, about: larger logs get more tasks, not larger ones.
TASK_ROWS = 1_000_000
# Sheet rows of a part: one bit each of a long. Sheets whose parts have fewer rows than the second number are sorted too.
PART_ROWS = 64
SPARSE_ROWS = 8
# Blocks whose shifts a task can hold: some 600 bytes each. So many have up to two billion log rows.
BROADCAST_BLOCKS = 500_000

_BLOCK, _PART, _START, _ROWS, _SHIFT = "_block", "_part", "_start", "_rows", "_shift"


def part_of(size: int) -> Column:
    """Which stretch of ``size`` sheet rows a row is in. Never null, so that joins add no filters of their own to a scan."""
    return F.coalesce(F.floor(F.col("sheet_row") / size), F.lit(-1))


def part_rows(rows: DataFrame, workbook_order: Sequence[str] = ("source_file",)) -> DataFrame:
    """Log rows (_rows) and different sheet rows (_sheet_rows) of every part, with its first and last sheet row."""
    row = F.col("sheet_row")
    bit = F.expr(f"shiftleft(1L, CAST(pmod(sheet_row, {PART_ROWS}) AS INT))")
    counted = rows.where(row.isNotNull()).groupBy(*workbook_order, part_of(PART_ROWS).alias(_PART)).agg(
        F.count(F.lit(1)).alias(_ROWS), F.bit_count(F.bit_or(bit)).alias("_sheet_rows"), F.min(row).alias("_first"), F.max(row).alias("_last"))
    return materialize(counted, "part-rows")


def part_starts(counted: DataFrame, workbook_order: Sequence[str], start: int) -> DataFrame:
    """(source_file, _part, _rows, _start, _shift): where every part of the log begins.

    ``_shift`` is what a position is more than the sheet row's number. It is null where rows have to be sorted.
    """
    # One row per workbook, so this window without partitions stays small.
    before = Window.orderBy(*workbook_order).rowsBetween(Window.unboundedPreceding, -1)
    files = (counted.groupBy(*workbook_order).agg(F.sum(_ROWS).alias("_file_rows"), F.count(F.lit(1)).alias("_file_parts"))
             .select("source_file", (F.col("_file_rows") < F.col("_file_parts") * SPARSE_ROWS).alias("_sparse"),
                     (F.coalesce(F.sum("_file_rows").over(before), F.lit(0)) + start).alias("_file_start")))
    earlier = Window.partitionBy("source_file").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    even = (F.col(_ROWS) == F.col("_sheet_rows")) & (F.col(_ROWS) == F.col("_last") - F.col("_first") + 1) & ~F.col("_sparse")
    return (counted.join(files, "source_file")
            .withColumn(_START, F.col("_file_start") + F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)))
            .select("source_file", _PART, _ROWS, _START, F.when(even, F.col(_START) - F.col("_first")).alias(_SHIFT)))


def block_shifts(parts: DataFrame) -> DataFrame:
    """(source_file, _block, _shifts): the shifts of a block's parts, in order."""
    size = BLOCK_ROWS // PART_ROWS
    shifts = F.map_from_entries(F.collect_list(F.struct(F.pmod(_PART, F.lit(size)).cast("int"), _SHIFT)))
    return (parts.groupBy("source_file", F.floor(F.col(_PART) / size).alias(_BLOCK)).agg(shifts.alias("_by_part"))
            .select("source_file", _BLOCK, F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.try_element_at("_by_part", i)).alias("_shifts")))


def with_sheet_positions(rows: DataFrame, out_col: str, workbook_order: Sequence[str] = ("source_file",), start: int = 0,
                         keep: Sequence[str] | None = None, counted: DataFrame | None = None,
                         crowded_rows: int = CROWDED_ROWS, task_rows: int = TASK_ROWS,
                         values: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``out_col``: dense positions from ``start`` on, by workbook, then sheet row.

    ``workbook_order`` names columns that order the workbooks, ``source_file`` among them.
    Only the columns in ``keep`` (default: all) are returned beside the position. ``counted``
    may give the same rows before costly steps that the count doesn't need. ``values`` is such a
    step that keeps every row: it is taken once a row, where the row is placed, although the log is read
    again for the rows to sort. Rows of one
    sheet row are ordered by what they hold, so copies may take each other's place and the
    positions are the same whenever they are computed. A part crowded with copies is summed
    up to one row for each different one before it is shuffled, and spread out again after.
    """
    kept = list(keep or rows.columns)
    parts = materialize(part_starts(part_rows(rows if counted is None else counted, workbook_order), workbook_order, start), "part-starts")
    shifts = materialize(block_shifts(parts), "block-shifts")
    if shifts.count() <= BROADCAST_BLOCKS:
        shifts = F.broadcast(shifts)
    values = values or (lambda placed: placed)
    part = F.pmod(F.floor(F.col("sheet_row") / PART_ROWS), F.lit(BLOCK_ROWS // PART_ROWS)).cast("int")
    shifted = (rows.withColumn(_BLOCK, part_of(BLOCK_ROWS)).join(shifts, ["source_file", _BLOCK])
               .withColumn(out_col, F.col("sheet_row") + F.get("_shifts", part)))
    even = values(shifted.where(F.col(out_col).isNotNull())).select(*kept, out_col)

    uneven = parts.where(F.col(_SHIFT).isNull()).select("source_file", _PART, _ROWS, _START)
    total, largest = uneven.agg(F.sum(_ROWS), F.max(_ROWS)).first()
    if not total:
        return even
    # The parts to sort may be too many to broadcast: rows of all others are left out before they could be shuffled to meet them.
    unplaced = values(shifted.where(F.col(out_col).isNull())).select(*{*kept, "source_file", "sheet_row"}, part_of(PART_ROWS).alias(_PART))
    within = Window.partitionBy("source_file", _PART).orderBy("sheet_row", F.xxhash64(*kept))
    # No more than one part for each ``crowded_rows`` log rows.
    crowded = F.broadcast(uneven.where(F.col(_ROWS) > crowded_rows).drop(_ROWS))
    some = unplaced if largest <= crowded_rows else unplaced.join(crowded, ["source_file", _PART], "left_anti")
    if total // task_rows > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        some = some.repartition(total // task_rows, "source_file", _PART)
    some = some.join(uneven.where(F.col(_ROWS) <= crowded_rows).drop(_ROWS), ["source_file", _PART])
    numbered = even.unionByName(some.select(*kept, (F.col(_START) + F.row_number().over(within) - 1).cast("long").alias(out_col)))
    if largest <= crowded_rows:
        return numbered
    packed = unplaced.join(crowded, ["source_file", _PART]).groupBy(*unplaced.columns, _START).agg(F.count(F.lit(1)).alias(_ROWS))
    last = F.col(_START) + F.sum(_ROWS).over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1
    spread = (packed.withColumn("_last", last)
              .withColumn(out_col, F.explode(F.sequence(F.col("_last") - F.col(_ROWS) + 1, F.col("_last")))))
    return numbered.unionByName(spread.select(*kept, F.col(out_col).cast("long").alias(out_col)))
