"""Positions, dense keys and keep-first selection against brute force."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import numbering, ordering


def test_positions_follow_the_order_and_are_dense(spark):
    rows = [(f"f{i % 7}", (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "f string, r long").repartition(5)
    got = ordering.with_positions(df, ["f", "r"], "pos").collect()
    expected = sorted(rows)
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(len(rows)))
    assert [(r.f, r.r) for r in by_pos] == expected


def test_positions_split_a_hot_group_of_copies(spark):
    # Made-up rows: one key holds most of the table, as a hot group of copies would.
    rows = [("hot", 1, i) for i in range(3000)] + [("a", i, 0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, r long, tie long").repartition(8)
    numbered = ordering.with_positions(df, ["k", "r", "tie"], "pos", start=10)
    positions = sorted(r.pos for r in numbered.collect())
    assert positions == list(range(10, 10 + len(rows)))


def test_range_sort_spreads_a_hot_group(spark):
    # Made-up rows: one key holds most of the table; the tiebreak lets the sort split it.
    rows = [("hot", 1, i) for i in range(3000)] + [("a", i, 0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, r long, tie long").repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tagged = df.orderBy("k", "r", "tie").withColumn("part", F.spark_partition_id())
        sizes = [r["count"] for r in tagged.groupBy("part").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert len(sizes) > 1 and max(sizes) < 3000


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 13, i) for i in range(300)]
    results = []
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "a long, b long").repartition(parts)
        results.append(sorted(tuple(r) for r in ordering.with_positions(df, ["a", "b"], "p").collect()))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("crowded_rows", [10**6, 100])
def test_sheet_positions_follow_workbook_and_row(spark, crowded_rows):
    # Made-up rows: one sheet row was read 500 times, and a sheet spans several blocks.
    rows = [(f"f{i % 3}", 1 + i * 97 % 40_000, f"text {i}") for i in range(600)] + [("f1", 5, "copy")] * 500 + [(None, 2, "no file")]
    df = spark.createDataFrame(rows, "source_file string, sheet_row long, note string").repartition(5)
    got = numbering.with_sheet_positions(df.where("source_file is not null"), "pos", start=7, crowded_rows=crowded_rows).collect()
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(7, 7 + len(rows) - 1))
    assert [(r.source_file, r.sheet_row) for r in by_pos] == sorted(r[:2] for r in rows if r[0])


def test_only_parts_with_copies_are_sorted_for_positions(spark):
    # Made-up rows: two sheets without gaps, of which a few rows were read twice.
    rows = [(f"f{i % 2}", 2 + i // 2) for i in range(20_000)] + [("f1", 70), ("f1", 5000), ("f1", 5000)]
    df = spark.createDataFrame(rows, "source_file string, sheet_row long").repartition(5)
    numbered = numbering.with_sheet_positions(df, "pos")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    # The first branch of the union has most rows: it looks positions up and shuffles nothing.
    first, second = plan[plan.find("Union"):].split("Window")
    assert "+ _shifts#" in first and "Exchange hash" not in first and "Exchange hash" in second
    assert [(r.source_file, r.sheet_row) for r in sorted(numbered.collect(), key=lambda r: r.pos)] == sorted(rows)
    assert sorted(r.pos for r in numbered.select("pos").collect()) == list(range(len(rows)))


def test_values_are_made_after_rows_are_placed(spark):
    # Made-up rows, of which one was read twice.
    rows = [("f1", 2 + i, i) for i in range(300)] + [("f1", 70, 68)]
    df = spark.createDataFrame(rows, "source_file string, sheet_row long, n long")
    costly = lambda placed: placed.withColumn("n", F.sqrt("n"))
    numbered = numbering.with_sheet_positions(df, "pos", values=costly)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    # Plans print from the result down. In both branches the root is taken above the join that tells them apart.
    assert plan.count("SQRT") == 2
    for branch in plan.split("SQRT")[1:]:
        assert "Join" in branch
    assert [r.pos for r in sorted(numbered.collect(), key=lambda r: (r.n, r.pos))] == list(range(301))


def test_a_log_with_many_parts_is_not_shuffled_to_meet_them(spark):
    # Made-up rows, of which one was read twice. No table counts as small enough for Spark to broadcast it.
    rows = [("f1", 2 + i) for i in range(5_000)] + [("f1", 70)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = numbering.with_sheet_positions(spark.createDataFrame(rows, "source_file string, sheet_row long"), "pos")
        first, second = numbered._jdf.queryExecution().executedPlan().toString().split("Window", 1)
        assert "BroadcastHashJoin" in first and "Exchange hash" not in first
        # Plans print from the result down: rows are shuffled after those with a position were left out.
        assert -1 < second.find("Exchange hash") < second.find("BroadcastHashJoin")
        assert sorted(r.pos for r in numbered.collect()) == list(range(len(rows)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_dense_keys_rank_by_first_position(spark):
    members = spark.createDataFrame([("x", 40), ("y", 3), ("z", 17)], "code string, first long")
    got = {r.code: r.key for r in ordering.dense_keys(members, "first", "key").collect()}
    assert got == {"y": 1, "z": 2, "x": 3}
    after = {r.code: r.key for r in ordering.dense_keys(members, "first", "key", 5).collect()}
    assert after == {"y": 6, "z": 7, "x": 8}


def test_first_appearance_keeps_the_earliest_value_even_if_missing(spark):
    df = spark.createDataFrame([("A", "nan", 5), ("A", "RED", 9), ("B", "BLUE", 1), (None, "Q", 2)],
                               "k string, v string, row_id long")
    got = {r.k: (r.v, r.first_row_id) for r in ordering.first_appearance(df, "k", ["v"]).collect()}
    assert got == {"A": ("nan", 5), "B": ("BLUE", 1), None: ("Q", 2)}


def test_keep_first_returns_whole_rows(spark):
    df = spark.createDataFrame([(3, "A", "late"), (1, "A", "early"), (2, "B", "only")],
                               "row_id long, k string, note string")
    got = sorted(tuple(r) for r in ordering.keep_first(df, "k").collect())
    assert got == [(1, "A", "early"), (2, "B", "only")]
