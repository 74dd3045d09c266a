"""Scalar rules: missing text, number printing, customer numbers, dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import dates, numbers, text


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_match_whole_values_only(spark):
    values = [None, "", "N/A", "NA", "NULL", "None", "#N/A", "nan", "null", "n/a", "<NA>",
              " N/A", "n/a ", "NaN ", "Nan", "RED MUG"]
    got = one_column(spark, values, "string", text.text_or_missing)
    assert got[:11] == ["nan"] * 11
    assert got[11:] == [" N/A", "n/a ", "NaN ", "Nan", "RED MUG"]


def test_missing_tokens_can_stay_null(spark):
    got = one_column(spark, ["N/A", "x"], "string", lambda c: text.text_or_missing(c, None))
    assert got == [None, "x"]


def test_numbers_print_as_typed(spark):
    values = ["85123", "1000123.0", "1.000123E6", "2.5", "0.30000000000000004", "-7", "abc",
              "1E+20", "-0.0"]
    got = one_column(spark, values, "string", numbers.number_text)
    assert got == ["85123", "1000123", "1000123", "2.5", "0.30000000000000004", "-7", "abc",
                   "100000000000000000000", "0"]


def test_customer_numbers_become_integers(spark):
    got = one_column(spark, [17.0, None, float("nan"), 14523.0, -3.0], "double",
                     lambda c: numbers.whole_number_or_fail(c, "CustomerID"))
    assert got == [17, None, None, 14523, -3]


@pytest.mark.parametrize("bad", [17.5, float("inf"), 1e30])
def test_non_whole_customer_number_fails(spark, bad):
    with pytest.raises(Exception, match="not a whole number"):
        one_column(spark, [17.0, bad], "double",
                   lambda c: numbers.whole_number_or_fail(c, "CustomerID"))


def test_nan_price_becomes_null_and_is_skipped_by_sums(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "p double")
    cleaned = df.select(numbers.nan_to_null(F.col("p")).alias("p"))
    assert [r.p for r in cleaned.collect()] == [1.0, None, None]
    assert cleaned.agg(numbers.money_sum(F.col("p"))).first()[0] == 1.0
    assert cleaned.where("p IS NULL").agg(numbers.money_sum(F.col("p"))).first()[0] is None


def test_date_text_in_both_forms(spark):
    got = one_column(spark, ["2022-03-01 08:26:00", "3/1/2022 8:26", "12/31/2021 23:59", None],
                     "string", dates.parse_invoice_time)
    assert got == [dt.datetime(2022, 3, 1, 8, 26), dt.datetime(2022, 3, 1, 8, 26),
                   dt.datetime(2021, 12, 31, 23, 59), None]


@pytest.mark.parametrize("junk", ["yesterday", "2022/03/01", "13/45/2022 8:26", "2022-03-01"])
def test_undated_text_fails(spark, junk):
    with pytest.raises(Exception):
        one_column(spark, [junk], "string", dates.parse_invoice_time)


def test_date_serials_in_both_date_systems(spark):
    df = spark.createDataFrame([(44551.6333333333, False), (43089.6333333333, True), (1.5, False)],
                               "d double, f boolean")
    got = [r[0] for r in df.select(dates.serial_to_time(F.col("d"), F.col("f"))).collect()]
    assert got == [dt.datetime(2021, 12, 21, 15, 12), dt.datetime(2021, 12, 21, 15, 12),
                   dt.datetime(1899, 12, 31, 12, 0)]


def test_calendar_parts_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    rows = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql("SELECT timestamp_ntz'2011-03-13 02:30:00' AS t UNION ALL "
                           "SELECT CAST(NULL AS timestamp_ntz)")
            t = F.col("t")
            rows.append(df.select(dates.truncate_to_day(t), dates.year(t), dates.month(t),
                                  dates.day(t), dates.weekday(t), dates.month_name(t)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows[0] == rows[1] == rows[2]
    assert tuple(rows[0][0]) == (dt.datetime(2011, 3, 13), 2011, 3, 13, 6, "March")
    assert all(v is None for v in rows[0][1])


def test_period_label_is_null_guarded(spark):
    df = spark.createDataFrame([(2022, 3), (None, None), (2011, 12)], "y int, m int")
    got = [r[0] for r in df.select(dates.period_label(F.col("y"), F.col("m"))).collect()]
    assert got == ["2022-03", None, "2011-12"]
