"""One run of the log-to-star chain over a landing folder.

A run builds each intermediate once, on first use, and keeps what it wrote in
a private work folder under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.numbering import BLOCK_ROWS
from ..sources import tables
from ..workspace import materialize, scratch_path
from . import staging as staging_plan
from . import star as star_plan


# Sheets have about a million rows; a position leaves room for far more.
SHEET_ROW_BITS = 32


class LogRun:
    """Lazily built staging and star for the tables in ``data_dir``.

    A run that needs only some staging columns names them in ``columns``; the
    others are then neither sorted nor written.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 sheet: int | str = 0, columns: Sequence[str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.sheet = sheet
        self.columns = columns
        self._work_dir = work_dir

    @cached_property
    def work_dir(self) -> str:
        return (self._work_dir or scratch_path(self.spark, "run")).rstrip("/")

    @property
    def staging_path(self) -> str:
        return f"{self.work_dir}/staging"

    @property
    def star_dir(self) -> str:
        return f"{self.work_dir}/star"

    @cached_property
    def log(self) -> DataFrame:
        return staging_plan.read_log(self.spark, self.data_dir, self.sheet)

    @cached_property
    def lines(self) -> DataFrame:
        """Staged values of all log rows, in no order and without ``row_id``."""
        return staging_plan.checked(staging_plan.clean(self.log))

    @cached_property
    def placed_lines(self) -> DataFrame:
        """``lines`` with ``position``, one number that orders them by workbook path, then sheet row.

        Spark keeps the least number of a group in a hash table; for a path and a row it would
        sort the lines. Only the workbooks' names are read for it.
        """
        names = tables.invoice_lines(self.spark, self.data_dir).select("source_file").union(
            tables.sheet_cells(self.spark, self.data_dir).select("source_file")).distinct()
        # One row per workbook, so this window without partitions stays small.
        workbooks = names.select("source_file", F.row_number().over(Window.orderBy("source_file")).cast("long").alias("_workbook"))
        return (self.lines.join(workbooks, "source_file")
                .withColumn("position", F.shiftleft("_workbook", SHEET_ROW_BITS) + F.col("sheet_row")).drop("_workbook"))

    @cached_property
    def keyless_star(self) -> star_plan.KeylessStar:
        """The star for reports, which need no stored keys."""
        return star_plan.KeylessStar(self.lines, self.placed_lines)

    @cached_property
    def numbered(self) -> DataFrame:
        """Staging rows for a single use: each further one would compute them anew."""
        return staging_plan.number_rows(self.log, columns=self.columns, values=lambda rows: staging_plan.checked(staging_plan.clean(rows)))

    @cached_property
    def staging(self) -> DataFrame:
        """Staging rows, written under the checkpoint folder for all that read them."""
        return materialize(self.numbered, "staging")

    def staging_around_first(self, key: str) -> DataFrame:
        """Staging rows of those blocks of sheet rows in which a value of ``key`` is first seen.

        Every value's first row is among them, with the number it has in the whole of staging.
        The other blocks are only counted, not sorted or written.
        """
        block = F.floor(F.col("position") / BLOCK_ROWS).alias("_first_block")
        blocks = materialize(self.placed_lines.groupBy(key).agg(F.min("position").alias("position")).select(block).distinct(), "first-blocks")
        around = self.placed_lines.withColumn("_first_block", block).join(blocks, "_first_block", "left_semi")
        return materialize(staging_plan.number_rows(around, columns=self.columns, log=self.log), "staging-around-first")

    @cached_property
    def saved_staging(self) -> DataFrame:
        """Staging written to this run's staging folder and read back."""
        return staging_plan.write_staging(self.numbered, self.staging_path)

    @cached_property
    def star(self) -> star_plan.Star:
        return star_plan.build_star_frames(self.staging)

    @cached_property
    def star_counts(self) -> DataFrame:
        """Build and save the star under this run's star folder."""
        return star_plan.build_star(self.saved_staging, self.star_dir)

    @cached_property
    def saved_star(self) -> star_plan.Star:
        """The star as written by ``star_counts`` and read back."""
        _ = self.star_counts
        return star_plan.read_star(self.spark, self.star_dir)
