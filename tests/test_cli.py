"""The command line runs a job and writes its result."""

import os

from tillroll.__main__ import main


def test_report_command_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "monthly")
    assert main(["report", "monthly_revenue", os.path.join(data_root, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["year", "month", "revenue"]
    assert written.count() > 0
