"""Command line: run the rebuild, the landing stream or one job.

    python -m tillroll refresh  DATA_DIR WORK_DIR [--database NAME]
    python -m tillroll stream   LISTING_DIR DATA_DIR STATE_DIR [--database NAME]
    python -m tillroll report   NAME DATA_DIR OUT_DIR

The session takes its settings from the Spark configuration in effect (for a
cluster, ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``);
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="stage, build the star, load the warehouse, write reports")
    refresh.add_argument("data_dir")
    refresh.add_argument("work_dir")
    refresh.add_argument("--database", default="retail")

    stream = sub.add_parser("stream", help="stage and merge workbooks listed in a landing folder")
    stream.add_argument("listing_dir")
    stream.add_argument("data_dir")
    stream.add_argument("state_dir")
    stream.add_argument("--database", default=None)
    stream.add_argument("--max-files-per-trigger", type=int, default=None)

    report = sub.add_parser("report", help="run one job and write its result as Parquet")
    report.add_argument("name")
    report.add_argument("data_dir")
    report.add_argument("out_dir")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()

    if args.command == "refresh":
        from .plans.refresh import full_refresh
        from .sources.warehouse import Warehouse
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": args.database})
        full_refresh(spark, args.data_dir, args.work_dir, Warehouse(spark, args.database)).show()
    elif args.command == "stream":
        from .sources import tables
        from .sources.warehouse import Warehouse
        from .streaming import live
        from .streaming.incremental import IncrementalStar
        warehouse = None
        if args.database:
            spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": args.database})
            warehouse = Warehouse(spark, args.database)
        inc = IncrementalStar(spark, f"{args.state_dir}/state", tables.invoice_lines(spark, args.data_dir),
                              tables.sheet_cells(spark, args.data_dir), warehouse)
        landed = live.landed_workbooks(spark, args.listing_dir,
                                       max_files_per_trigger=args.max_files_per_trigger)
        live.run_landing(landed, inc, f"{args.state_dir}/checkpoint")
        inc.counts().show()
    else:
        from . import jobs
        from .streaming import jobs as stream_jobs
        job = getattr(jobs, args.name, None) or getattr(stream_jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        job(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
