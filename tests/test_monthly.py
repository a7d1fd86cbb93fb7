"""Snapshots by month: what an intake writes and what a report over a time window reads."""

from datetime import datetime

from tablespoon.operators.statistical import revenue_last_30_days
from tablespoon.plans import monthly
from tablespoon.session import new_run_folder

from .tables import bundle


def made_up_bundle(spark):
    days = {1: datetime(2026, 4, 3), 2: datetime(2026, 5, 30), 3: datetime(2026, 6, 2), 4: datetime(2026, 6, 20)}
    request = {"dish_id": 9, "quantity": 2, "price": None}
    return bundle(
        spark,
        customers=[(1, "+7", "Анна", "Тест", None)],
        dishes=[(9, 4, "Суп", None, "10", True)],
        couriers=[(3, "+7", "Олег", "Тест", "К1", None, None, True)],
        food_orders=[(i, 1, 1, day, None) for i, day in days.items()],
        order_items=[(i, 9, 1, None) for i in (1, 2, 3, 4, 77)],
        deliveries=[(i, i, 3, None, None, None, None) for i in (1, 4)],
        order_requests=[(1, 1, None, [request], datetime(2026, 6, 30)), (2, 5, None, [request], datetime(2026, 6, 30))],
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def written(spark, folder):
    return {(r.table_name, r.month) for r in monthly.months_written(spark, folder).where("rows_written > 0").collect()}


def test_intake_writes_only_its_months(spark):
    t = made_up_bundle(spark)
    first, second, third = (new_run_folder(spark, "monthly") for _ in range(3))
    monthly.save_by_month(t, first)
    stored = monthly.read_by_month(spark, first)
    for name in monthly.MONTHLY_TABLES:
        assert rows(stored[name]) == rows(t[name])

    outcome = monthly.take_in_orders(spark, first, t.order_requests, second)
    assert {(r.request_id, r.order_id) for r in outcome.collect()} == {(1, 5), (2, None)}
    assert written(spark, second) == {(name, "2026-06") for name in monthly.MONTHLY_TABLES}
    grown = monthly.read_by_month(spark, second)
    assert {r.order_id for r in grown.food_orders.collect()} == {1, 2, 3, 4, 5}
    assert monthly.read_by_month(spark, first).food_orders.count() == 4
    # The same feed again adds nothing.
    monthly.take_in_orders(spark, second, t.order_requests, third)
    assert monthly.read_by_month(spark, third).food_orders.count() == 5


def test_window_report_reads_only_its_months(spark):
    first = new_run_folder(spark, "monthly")
    monthly.save_by_month(made_up_bundle(spark), first)
    recent = monthly.read_by_month(spark, first, since=datetime(2026, 5, 31))
    files = recent.food_orders.inputFiles()
    assert files and not any("2026-04" in f for f in files)
    whole = monthly.read_by_month(spark, first)
    assert rows(revenue_last_30_days(recent)) == rows(revenue_last_30_days(whole))


def test_changed_months_are_replaced(spark):
    first, second = new_run_folder(spark, "monthly"), new_run_folder(spark, "monthly")
    monthly.save_by_month(made_up_bundle(spark), first)
    t = monthly.read_by_month(spark, first)
    t = t.replace(food_orders=t.food_orders.where("order_id <> 2"), order_items=t.order_items.where("order_id <> 2"))
    monthly.replace_months(t, first, second, ["2026-05", monthly.NO_MONTH])
    after = monthly.read_by_month(spark, second)
    assert {r.order_id for r in after.food_orders.collect()} == {1, 3, 4}
    assert {r.order_id for r in after.order_items.collect()} == {1, 3, 4, 77}
    assert written(spark, second) == {("order_items", monthly.NO_MONTH)}
