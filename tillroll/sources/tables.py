"""Readers for the landed tables, always against the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: one Parquet dataset named after it."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one landed table with its declared schema.

    Declaring the schema skips inference and makes a changed physical type a
    read error rather than a silent change of meaning.
    """
    schema = schema or schemas.SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_plan")
