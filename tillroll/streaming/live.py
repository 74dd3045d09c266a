"""Landing-folder streams and the reports they keep current.

The listing of landed workbooks is read with Structured Streaming's file
source; every micro-batch is handed to :class:`IncrementalStar` through
``foreachBatch``, whose batch-keyed writes make the sink exactly-once. The
stream's checkpoint records which listing files were consumed, so a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans import reports
from .incremental import IncrementalStar


def landed_workbooks(spark: SparkSession, listing_dir: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of listing rows (the ``workbook_files`` layout) from a folder."""
    reader = (spark.readStream.schema(schemas.WORKBOOK_FILES)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(listing_dir)


def run_landing(landed: DataFrame, inc: IncrementalStar, checkpoint_dir: str) -> None:
    """Process every listing file available now, batch by batch, then stop."""
    query = (landed.writeStream
             .foreachBatch(inc.process_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_monthly_revenue(inc: IncrementalStar) -> DataFrame:
    """Monthly revenue as of the last committed batch, in month order."""
    monthly = (inc.rollup("rollup_months").groupBy("year", "month")
               .agg(F.sum("partial").cast("double").alias("revenue")))
    return reports.sort_months(monthly).select("year", "month", "revenue")


def current_top_products(inc: IncrementalStar, n: int = 10) -> DataFrame:
    """Top product descriptions by revenue as of the last committed batch."""
    per_product = inc.rollup("rollup_products").groupBy("product_key").agg(
        F.sum("partial").alias("partial"))
    names = inc.table("dim_products").select(
        "product_key", F.col("Description").alias("description"))
    by_description = (per_product.join(names, "product_key", "inner")
                      .groupBy("description").agg(F.sum("partial").cast("double").alias("revenue")))
    return reports.top_n(by_description, n).select("description", "revenue")
