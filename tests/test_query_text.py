"""Query text for databases: values stay values, and key ranges take every row once."""

import datetime as dt
from decimal import Decimal
from unittest.mock import MagicMock

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.sources import warehouse as wh
from tillroll.sources.query_text import bind, key_ranges, literal


@given(st.one_of(st.none(), st.booleans(), st.integers(-2**62, 2**62), st.dates(), st.datetimes(),
                 st.text(st.characters(codec="utf-8", exclude_characters="\x00\\"))))
def test_literals_come_back_as_the_value(value):
    assert duckdb.sql(bind("SELECT :v AS v", {"v": value})).fetchall() == [(value,)]


def test_only_free_parameters_are_replaced():
    text = """SELECT ':n', "a:n", x::int, :n -- :n\n/* :n */ FROM t WHERE day < :day AND p = :price LIMIT :n"""
    bound = bind(text, {"n": 5, "day": dt.date(2024, 1, 2), "price": Decimal("1.50")})
    assert bound == """SELECT ':n', "a:n", x::int, 5 -- :n\n/* :n */ FROM t WHERE day < DATE '2024-01-02' AND p = 1.50 LIMIT 5"""
    with pytest.raises(ValueError, match=":n"):
        bind("SELECT :n", {})
    for refused in (b"x", "back\\slash", ["a"]):
        with pytest.raises(TypeError):
            literal(refused)


@given(st.integers(-50, 50), st.integers(-50, 50), st.integers(1, 12))
def test_every_key_is_in_one_range(low, high, ranges):
    conditions = key_ranges("k", low, high, ranges)
    assert len(conditions) <= ranges
    hits = " + ".join(f"coalesce(CAST({c} AS INT), 0)" for c in (f"({c})" for c in conditions))
    assert duckdb.sql(f"SELECT DISTINCT {hits} FROM (SELECT range AS k FROM range(-60, 60) UNION ALL SELECT NULL)").fetchall() == [(1,)]


def test_catalog_tables_come_back_whole_for_any_ranges(spark, scratch):
    warehouse = wh.Warehouse.fresh_catalog_database(spark, "ranged_test", f"{scratch}/warehouse")
    rows = [(k, f"line {i}") for i, k in enumerate([None, None, 1, 1, 2, 9, 10_000, -5])]
    warehouse.write(spark.createDataFrame(rows, "k long, line string"), "lines")
    warehouse.write(spark.createDataFrame([], "k long, line string"), "nothing")
    for settings in ({}, {"ranges": 1}, {"ranges": 3, "bounds": (2, 4)}, {"bounds": (7, 7)}, {"bounds": (50, -50)}):
        assert sorted(map(tuple, warehouse.read("lines", split_by="k", **settings).collect()), key=str) == sorted(rows, key=str)
        assert warehouse.read("nothing", split_by="k", **settings).count() == 0


def test_databases_get_ranges_and_values_in_their_text():
    # Made-up credentials; no database is asked, only the reader's arguments are looked at.
    spark = MagicMock()
    spark.read.jdbc.return_value.first.return_value = (1, 8)
    warehouse = wh.Warehouse(spark, jdbc_url="jdbc:postgresql://db/retail", jdbc_properties={"user": "etl", "password": "not-a-real-secret"})
    warehouse.read("fact_orders", split_by="customer_key", ranges=2)
    (bounds, _), (read, options) = ((c.args[1], c.kwargs) for c in spark.read.jdbc.call_args_list)
    assert 'min("customer_key")' in bounds and "not-a-real-secret" not in bounds
    assert (read, options["predicates"]) == ("fact_orders", ['"customer_key" < 5 OR "customer_key" IS NULL', '"customer_key" >= 5'])
    warehouse.sql("SELECT * FROM top LIMIT :n", {"n": 10})
    assert spark.read.jdbc.call_args.args[1] == "(SELECT * FROM top LIMIT 10) q"
