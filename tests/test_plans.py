"""Physical plan shape: built-in operators, distributed sorts, partial aggregation."""

import os
from unittest.mock import patch

import pytest

from tillroll import jobs
from tillroll.operators import numbering, ordering
from tillroll.plans import audits, baskets, reports, staging, star
from tillroll.plans.run import LogRun


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, data_root):
    return LogRun(spark, os.path.join(data_root, "sf0.001"))


def test_no_python_evaluation_in_staging_star_or_reports(run):
    s = run.star
    for df in (run.staging, s.fact_orders, reports.monthly_revenue(s.fact_orders),
               reports.top_products(s.fact_orders, s.dim_products)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_staging_moves_the_log_once_and_writes_only_counts(run):
    with patch.object(numbering, "materialize", wraps=numbering.materialize) as written:
        text = plan_text(staging.number_rows(run.lines, log=run.log))
    assert "SinglePartition" not in text and "rangepartitioning" not in text.lower()
    # Above the cells' decoding most of the log isn't shuffled at all, and the parts to sort are once, by workbook and part.
    even, uneven = text[text.find("Union") + len("Union"):].split("Window")
    assert "+ _shifts#" in even[:even.find("Union")] and "Exchange hash" not in even[:even.find("Union")]
    assert "hashpartitioning(source_file" in uneven[:uneven.find("Union")] and uneven[:uneven.find("Union")].count("Exchange hash") == 1
    assert all(set(call.args[0].columns) <= {"source_file", "_block", "_part", "_rows", "_sheet_rows", "_first", "_last", "_start", "_shift", "_shifts"}
               for call in written.call_args_list)


def test_first_seen_attributes_are_hash_aggregates(run):
    for df in (star.customer_members(run.staging), star.product_members(run.staging)):
        text = plan_text(df)
        # Plans print from the result down to the scan: what is sorted comes after a hash aggregate.
        assert -1 < text.rfind("SortAggregate") < text.find("HashAggregate")
    assert "SortAggregate" not in plan_text(ordering.keep_first(run.staging, "StockCode"))


@pytest.mark.parametrize("job", [
    jobs.top_products, jobs.sum_by_description, jobs.top_n, jobs.top_products_by_month, jobs.revenue_by_country,
    jobs.description_conflicts, jobs.customer_country_conflicts])
def test_reports_find_first_lines_in_hash_tables(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    first = [line for line in text.splitlines() if "partial_min(position" in line]
    assert first and all("HashAggregate" in line for line in first)
    assert not [line for line in text.splitlines() if "SortAggregate" in line and "source_file" in line and "row_num" not in line]


def test_a_stage_that_loses_a_line_shows_in_the_counts(run):
    counted = audits.stage_row_counts({"staging": run.staging, "fact_orders": run.star.fact_orders.limit(run.staging.count() - 1)})
    rows = {r.stage: (r.row_count, r.column_count) for r in counted.collect()}
    assert rows["fact_orders"] == (rows["staging"][0] - 1, 8) and rows["staging"][1] == 11


def test_reports_aggregate_before_joining(run):
    s = run.star
    text = reports.top_products(s.fact_orders, s.dim_products)._jdf.queryExecution() \
        .optimizedPlan().toString()
    # The fact is summed per product key below the join to the dimension.
    join_at = text.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate [product_key" in text[join_at:]


def test_staging_does_not_depend_on_partitioning_or_time_zone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    results = []
    previous = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        for parts, zone in (("3", "UTC"), ("17", "America/New_York")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            s = LogRun(spark, data_dir).star
            results.append((sorted(tuple(r) for r in s.dim_products.collect()),
                            [tuple(r) for r in reports.monthly_revenue(s.fact_orders).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous[0])
        spark.conf.set("spark.sql.session.timeZone", previous[1])
    assert results[0] == results[1]


def test_candidates_of_customers_are_not_shuffled(spark):
    lines = spark.createDataFrame([(1, "10", "a"), (1, "10", "b"), (2, "11", "a")], "CustomerID long, InvoiceNo string, StockCode string")
    best = baskets.customer_recommendations(lines)
    text = plan_text(best)
    # Plans print from the result down: candidates are listed after the last shuffle.
    assert -1 < text.find("Generate") < text.find("Exchange hash")
    assert [tuple(r) for r in best.collect()] == [(2, 1, "b", 0.5)]


def test_a_large_log_is_numbered_in_more_tasks(spark):
    rows = spark.range(40_000).selectExpr("'book' as source_file", "id * 1000 as sheet_row")
    numbered = numbering.with_sheet_positions(rows, "position", task_rows=1000)
    assert ", 40)" in plan_text(numbered)
    assert numbered.where("position * 1000 = sheet_row").count() == 40_000


def test_only_blocks_with_first_rows_are_numbered(spark, data_root):
    run = LogRun(spark, os.path.join(data_root, "sf0.01"))
    around = run.staging_around_first("Country")
    assert around.count() < run.log.count()
    first = ordering.keep_first(around, "Country").collect()
    assert sorted(first) == sorted(ordering.keep_first(run.staging, "Country").collect())
