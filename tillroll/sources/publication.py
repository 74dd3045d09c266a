"""Publishing whole builds of the star, so that readers never mix tables of two.

Every build is kept under a version of its own. Readers ask for ``dim_customers`` or
``fact_orders`` as ever: those names are views of the version last published. A small
table, ``publications``, records each switch. One new partition of it turns all four
views at once, so a publication that is stopped before that changes nothing for readers.
"""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .. import schemas
from .warehouse import Warehouse

SWITCHES = "publications"


class PublishedStar:
    """The versions of a star in a catalog database; one publisher at a time may add to them."""

    def __init__(self, warehouse: Warehouse):
        if warehouse.jdbc_url:
            raise ValueError("versions of a star are kept in a catalog database")
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._create(SWITCHES, "version int, table_name string, row_count bigint, switch bigint", "switch")
        for name, schema in schemas.STAR_TABLES.items():
            self._create(self._builds(name), StructType([*schema.fields, StructField("version", IntegerType())]), "version")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {warehouse.qualified(name)} AS "
                           f"SELECT {', '.join(schema.names)} FROM {warehouse.qualified(self._builds(name))} "
                           f"WHERE version = (SELECT max_by(version, switch) FROM {warehouse.qualified(SWITCHES)})")

    @staticmethod
    def _builds(name: str) -> str:
        return f"{name}_builds"

    def _create(self, table: str, schema: StructType | str, partition: str) -> None:
        (self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition)
         .format("parquet").saveAsTable(self.warehouse.qualified(table)))

    def _fill(self, table: str, partition: str, value: int, rows: DataFrame) -> None:
        """Write one partition, in place of what a stopped attempt may have left there."""
        view = f"_tillroll_publish_{table}"
        rows.createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.warehouse.qualified(table)} PARTITION ({partition} = {int(value)}) SELECT * FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def _switches(self) -> DataFrame:
        return self.warehouse.read(SWITCHES)

    def current_version(self) -> int | None:
        """The version that readers get; none before the first publication."""
        return self._switches().agg(F.max_by("version", "switch")).first()[0]

    def versions(self) -> DataFrame:
        """(version, table_name, row_count, is_current) of every version published in full."""
        current = F.lit(self.current_version()).cast("int")
        return (self._switches().select("version", "table_name", "row_count").distinct()
                .withColumn("is_current", F.col("version") == current))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A star table as readers get it, or as it was in an earlier version."""
        if version is None:
            return self.warehouse.read(name)
        self._published(version)
        return self.warehouse.read(self._builds(name)).where(F.col("version") == version).drop("version")

    def _published(self, version: int) -> list[Row]:
        """The version's four tables and their row counts."""
        rows = self._switches().where(F.col("version") == version).select("version", "table_name", "row_count").distinct().collect()
        if not rows:
            raise ValueError(f"version {version} was never published")
        return rows

    def _switch(self, tables: list[Row] | list[tuple]) -> None:
        last = self._switches().agg(F.max("switch")).first()[0] or 0
        self._fill(SWITCHES, "switch", last + 1, self.spark.createDataFrame(
            tables, "version int, table_name string, row_count bigint").coalesce(1))

    def go_back(self, version: int) -> None:
        """Give readers an earlier version again."""
        self._switch(self._published(version))

    def begin(self) -> "Publication":
        """Start the next version. A number that a stopped publication had is used again."""
        last = self._switches().agg(F.max("version")).first()[0] or 0
        return Publication(self, last + 1)

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Publish all four tables of a build; returns their version."""
        with self.begin() as publication:
            for name, rows in tables.items():
                publication.add(name, rows)
            publication.finish()
        return publication.version


class Publication:
    """A version in the making. Left without ``finish``, it clears away what it wrote."""

    def __init__(self, star: PublishedStar, version: int):
        self.star = star
        self.version = version
        self.begun: list[str] = []
        self.finished = False

    def add(self, name: str, rows: DataFrame) -> None:
        self.begun.append(name)
        self.star._fill(self.star._builds(name), "version", self.version, rows.select(*schemas.STAR_TABLES[name].names))

    def finish(self) -> None:
        """Give readers this version, which must have all four tables."""
        missing = sorted(set(schemas.STAR_TABLES) - set(self.begun))
        if missing:
            raise ValueError(f"version {self.version} lacks {', '.join(missing)}")
        builds = self.star.warehouse.read
        counts = [(self.version, name, builds(self.star._builds(name)).where(F.col("version") == self.version).count())
                  for name in schemas.STAR_TABLES]
        self.star._switch(counts)
        self.finished = True

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if not self.finished:
            for name in self.begun:
                table = self.star.warehouse.qualified(self.star._builds(name))
                self.star.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (version = {self.version})")
