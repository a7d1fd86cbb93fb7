"""Kept daily totals equal a fresh count after edits, deletions and new orders."""

from datetime import date, datetime

import pytest

from tablespoon.operators.dashboard import orders_statistics, top_dishes_by_quantity
from tablespoon.plans import daily_totals
from tablespoon.session import new_run_folder
from tablespoon.sources.tables import Tables

from .tables import bundle


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_equals_a_fresh_count(spark, small_dir):
    out = new_run_folder(spark, "totals-test")
    refreshed = daily_totals.refresh_daily_totals(spark, small_dir, out).cache()
    finished = Tables.from_folder(spark, f"{out}/snapshot")
    fresh = daily_totals.count_days(finished)
    for name in daily_totals.DAILY_TABLES:
        stored = spark.read.parquet(f"{out}/snapshot/{name}.parquet")
        assert rows(stored.select(*fresh[name].columns)) == rows(fresh[name]), name
    before = {r[:2]: r[2:] for r in map(tuple, spark.read.parquet(f"{out}/ingested/daily_orders.parquet").collect())}
    for day, status, count, revenue, changed in map(tuple, refreshed.collect()):
        assert changed == (before.get((day, status)) != (count, revenue))
    assert not refreshed.where("changed").isEmpty() and not refreshed.where("not changed").isEmpty()
    touched = spark.read.parquet(f"{out}/touched_days.parquet").count()
    assert 0 < touched < refreshed.select("day").distinct().count()

    snapshot = f"{out}/snapshot"
    assert rows(daily_totals.orders_statistics_from_totals(finished, snapshot)) == rows(orders_statistics(finished))
    assert rows(daily_totals.top_dishes_from_totals(finished, snapshot)) == rows(top_dishes_by_quantity(finished))

    for first, last in [(None, None), (date(2026, 6, 1), date(2026, 6, 30)), (date(2025, 11, 5), date(2025, 12, 4)), (date(1990, 1, 1), date(1990, 1, 30))]:
        (got,) = daily_totals.customers_from_totals(finished, snapshot, first, last).first()
        orders = finished.food_orders.where("customer_id is not null")
        if first:
            orders = orders.where(f"date(order_time) between date'{first}' and date'{last}'")
        assert got == pytest.approx(orders.select("customer_id").distinct().count(), rel=0.05), first


def test_lines_without_a_day_are_counted_in_one_pass(spark):
    first, second = datetime(2026, 6, 1, 9), datetime(2026, 6, 2, 9)
    tables = bundle(
        spark,
        food_orders=[(1, 1, 1, first, None), (2, 1, 1, second, None), (3, 1, 1, None, None)],
        order_items=[(1, 9, 1, None), (2, 9, 2, None), (3, 9, 4, None), (4, 9, 8, None)],
    ).mark_clean("food_orders", "order_items")
    days = spark.createDataFrame([(first.date(),), (None,)], "day date")
    dishes = daily_totals.count_days(tables, days)["daily_dishes"]
    # Order 3 has no time and order 4 is unknown.
    assert rows(dishes) == rows(spark.createDataFrame([(first.date(), 9, 1), (None, 9, 12)], "day date, dish_id long, n long"))
    assert "Union" not in dishes._jdf.queryExecution().optimizedPlan().toString()
