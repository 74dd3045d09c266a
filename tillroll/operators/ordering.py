"""Source order, dense numbering and keep-first selection without a single task.

The log's meaning depends on row order: dimension attributes come from the
first line of each member and surrogate keys number members by first
appearance. Spark rows have no order, so order is made explicit as a position
column, computed with a distributed sort instead of an unpartitioned window:

1. range-partition and sort the rows on the order columns (any hot group is
   spread over several ranges by a tiebreak column),
2. tag each row with its partition and its index inside the sorted partition,
   and write the tagged rows under the checkpoint folder so positions can no
   longer change,
3. count rows per partition (one small row per partition), turn the counts
   into start offsets and add them back with a broadcast join whose size is
   bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize

_SEQ = "_seq"
_PART = "_part"
_START = "_start"
_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_positions(df: DataFrame, order_by: Sequence[str | Column], out_col: str,
                   start: int | Column = 0, name: str = "positions",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``out_col``: dense positions ``start, start+1, ...`` in the order given.

    Only the columns in ``keep`` (default: all) are written and returned beside it.

    ``order_by`` must order the rows totally, except among rows that are
    identical copies (their relative order cannot be observed). Rows are
    spread over range partitions by the sort itself, so the work and memory of
    every task stay bounded however skewed the order columns are.
    """
    ordered = df.orderBy(*_as_columns(order_by))
    tagged = ordered.select(*(df.columns if keep is None else keep),
                            F.monotonically_increasing_id().alias(_SEQ))
    stable = materialize(tagged, name)

    seq = F.col(_SEQ)
    parts = (stable.select(F.shiftright(seq, 33).alias(_PART))
             .groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows")))
    # One row per sort partition: the single-partition window and the broadcast
    # below are bounded by the partition count, not by the data.
    starts = materialize(parts.select(
        _PART,
        F.coalesce(F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_START)), f"{name}-starts")
    base = start if isinstance(start, Column) else F.lit(start)
    return (stable.withColumn(_PART, F.shiftright(seq, 33))
            .join(F.broadcast(starts), _PART)
            .withColumn(out_col, (base + F.col(_START) + F.col(_SEQ).bitwiseAND(F.lit(_LOW_BITS)))
                        .cast("long"))
            .drop(_PART, _START, _SEQ))


def first_appearance(df: DataFrame, key: str | Sequence[str], attrs: Sequence[str],
                     order_col: str = "row_id") -> DataFrame:
    """One row per key: the attributes of its earliest row and that row's position.

    Rows with a null key form their own group, like any other value. The log is
    first reduced to its distinct keys and attributes: that needs only the least
    position of each, which Spark keeps in a hash table on every map task, so a hot
    key (one customer with a tenth of the log) is never sorted or sent row by row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = f"first_{order_col}"
    seen = df.groupBy(*keys, *attrs).agg(F.min(order_col).alias(first))
    return seen.groupBy(*keys).agg(
        *[F.min_by(F.col(a), F.col(first)).alias(a) for a in attrs], F.min(first).alias(first))


def keep_first(df: DataFrame, key: str | Sequence[str], order_col: str = "row_id") -> DataFrame:
    """The whole earliest row for each key, columns unchanged; ``order_col`` must be unique."""
    keys = [key] if isinstance(key, str) else list(key)
    first = df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)
    return df.join(first, order_col, "left_semi").select(*df.columns)


def dense_keys(members: DataFrame, order_col: str, key_col: str,
               start_after: int | Column = 0, name: str = "dense-keys",
               keep: Sequence[str] | None = None) -> DataFrame:
    """Number members ``start_after + 1, +2, ...`` by ascending ``order_col``.

    ``order_col`` must be unique per member (a first position), which makes the
    numbering deterministic and gap-free. Only the columns in ``keep`` (default: all)
    are written and returned beside the number.
    """
    base = start_after + 1 if not isinstance(start_after, Column) else start_after + F.lit(1)
    return with_positions(members, [order_col], key_col, start=base, name=name, keep=keep)
