"""Star invariants over random made-up logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.plans import audits, staging, star

FILES = ["a.xlsx", "b.xlsx", "c.xlsx"]
CODES = ["10001", "10002", "10002a", "SHIP", "nan", "N/A"]
TEXTS = ["RED MUG", "red mug", None, "BLUE LAMP", "", "NULL"]


def made_up_line():
    # Made-up invoice lines, including guests, missing values and null dates.
    return st.tuples(
        st.sampled_from(FILES), st.integers(2, 40), st.sampled_from(["1001", "C1002", None]),
        st.sampled_from(CODES), st.sampled_from(TEXTS), st.integers(-5, 50),
        st.one_of(st.none(), st.datetimes(dt.datetime(2010, 12, 1), dt.datetime(2012, 1, 31))),
        st.one_of(st.none(), st.just(float("nan")), st.floats(0, 100)),
        st.one_of(st.none(), st.sampled_from([12.0, 17.0, 15.0, float("nan")])),
        st.sampled_from(["France", "France ", "Spain", None]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(made_up_line(), min_size=1, max_size=30), st.integers(1, 4))
def test_star_invariants(spark, rows, copies):
    rows = [r for r in rows for _ in range(copies if r[1] % 7 == 0 else 1)]
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    no_cells = spark.createDataFrame([], schemas.INVOICE_LINES)
    staged = staging.build_staging(staging.log_from(lines, no_cells))
    built = star.build_star_frames(staged)
    checks = {r.check_name: r.passed for r in audits.star_reconciliation(staged, built).collect()}
    assert all(checks.values()), checks
    ids = sorted(r.row_id for r in staged.select("row_id").collect())
    assert ids == list(range(len(rows)))
    by_key = {}
    for r in staged.select("source_file", "sheet_row", "row_id").collect():
        by_key.setdefault((r.source_file, r.sheet_row), []).append(r.row_id)
    for positions in by_key.values():  # copies sit next to each other
        assert max(positions) - min(positions) == len(positions) - 1
