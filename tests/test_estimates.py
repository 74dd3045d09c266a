"""Single-pass estimates against exact counts and sums."""

import os

import pytest

from tillroll.plans import estimates, reports
from tillroll.plans import staging as staging_plan
from tillroll.plans.run import LogRun


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(request, spark, data_root):
    return LogRun(spark, os.path.join(data_root, request.param))


def test_dimension_sizes_within_two_percent(run):
    got = {r.dimension: r.estimated_rows
           for r in estimates.approx_dimension_sizes(staging_plan.clean(run.log)).collect()}
    exact = {name: df.count() for name, df in run.star.tables().items() if name != "fact_orders"}
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(0.02 * n, 1), (name, got[name], n)


def test_top_products_estimate_is_within_bounds(run):
    got = [tuple(r) for r in estimates.approx_top_products(run.placed_lines).collect()]
    s = run.star
    exact = {r.description: r.revenue
             for r in reports.sum_by_description(s.fact_orders, s.dim_products).collect()
             if r.revenue is not None}
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    assert len(got) == min(10, len(exact))
    for description, revenue in got:
        assert abs(revenue - exact[description]) <= 0.01 * abs(exact[description]) + 1e-6
    returned = {d for d, _ in got}
    for description, revenue in exact.items():
        if revenue >= 1.02 * tenth and tenth > 0:
            assert description in returned
    assert [r for _, r in got] == sorted((r for _, r in got), reverse=True)
