"""Dimension lookups give the same rows whether Spark broadcasts the dimension or shuffles it."""

import os

from tillroll.operators import joins
from tillroll.plans import reports
from tillroll.plans.run import LogRun


def test_lookup_with_guests_spreads_null_keys(spark):
    # Made-up lines: a hot customer, many guests and one unknown customer.
    facts = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else (None if i % 3 == 1 else 9)) for i in range(300)] + [(300, 42)],
        "row_id long, CustomerID long")
    dim = spark.createDataFrame([(7, 1), (9, 2)], "CustomerID long, customer_key long")
    small = joins.lookup_key(facts, dim, "CustomerID", "customer_key")
    large = joins.lookup_key(facts, dim, "CustomerID", "customer_key",
                             spread_col=facts["row_id"])
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    expected = sorted((tuple(r) for r in small.collect()), key=key)
    assert sorted((tuple(r) for r in large.collect()), key=key) == expected
    assert len(expected) == 301
    assert dict((r[0], r[2]) for r in expected)[300] is None
    assert sum(1 for r in expected if r[1] is None and r[2] is None) == 100


def test_a_log_is_only_shuffled_for_more_members_than_a_task_holds(spark):
    # Made-up lines of three customers, of whom one is unknown, and of guests.
    facts = spark.range(400).selectExpr("id as row_id", "nullif(id % 4, 0) as CustomerID")
    dim = spark.createDataFrame([(1, 5), (2, 6)], "CustomerID long, customer_key long")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for members, shuffled in ((2, False), (1, True)):
            found = joins.lookup_key(facts, dim, "CustomerID", "customer_key", spread_col=facts["row_id"], broadcast_members=members)
            assert ("Exchange hash" in found._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert {tuple(r): r["count"] for r in found.groupBy("CustomerID", "customer_key").count().collect()} == {
                (None, None, 100): 100, (1, 5, 100): 100, (2, 6, 100): 100, (3, None, 100): 100}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_star_without_broadcasts_matches(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    broadcast = LogRun(spark, data_dir).star
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = LogRun(spark, data_dir).star
        got_fact = [tuple(r) for r in shuffled.fact_orders.collect()]
        got_top = reports.top_products(shuffled.fact_orders, shuffled.dim_products).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(got_fact, key=key) == sorted((tuple(r) for r in broadcast.fact_orders.collect()), key=key)
    assert got_top == reports.top_products(broadcast.fact_orders, broadcast.dim_products).collect()
