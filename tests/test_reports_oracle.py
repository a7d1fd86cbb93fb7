"""Every report against its reference SQL, run by DuckDB over the same files."""

import pytest

from tablespoon import jobs
from tablespoon.operators import insights

from .compare import assert_same_rows, duckdb_over


def test_restaurant_monthly_revenue(spark, odd_dir):
    assert_same_rows(
        jobs.restaurant_monthly_revenue(spark, odd_dir),
        duckdb_over(odd_dir),
        insights.RESTAURANT_MONTHLY_REVENUE_SQL,
    )


def test_courier_delay_percentiles_against_exact_ranks(spark, small_dir):
    """Brute force: for each courier, the reported quantiles are delays of the
    courier whose rank is within one element of the exact p50 and p90 ranks."""
    import math

    from tablespoon.functions.expressions import delay_minutes
    from tablespoon.sources.tables import Tables

    t = Tables.from_folder(spark, small_dir)
    got = {r.courier_id: r for r in jobs.courier_delay_percentiles(spark, small_dir).collect()}
    delays = {}
    for r in t.deliveries.filter(
        "courier_id IS NOT NULL AND estimated_time IS NOT NULL AND actual_time IS NOT NULL"
    ).select("courier_id", delay_minutes("estimated_time", "actual_time").alias("d")).collect():
        delays.setdefault(r.courier_id, []).append(r.d)
    assert set(got) == set(delays)
    for courier, values in delays.items():
        values.sort()
        n = len(values)
        row = got[courier]
        assert row.timed_deliveries == n
        assert abs(row.on_time_share - sum(v <= 0 for v in values) / n) < 1e-12
        for p, value in ((0.5, row.p50_delay_minutes), (0.9, row.p90_delay_minutes)):
            rank = max(1, math.ceil(p * n))
            near = values[max(0, rank - 2): min(n, rank + 1)]
            assert value in near


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_approx_retention_is_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = jobs.approx_customer_retention(spark, folder).first()
    exact = jobs.customer_retention(spark, folder).first()
    for field in ("total_customers", "active_customers"):
        assert abs(approx[field] - exact[field]) <= 0.05 * exact[field]
