"""Edge cases on small hand-made tables (all values made up for the tests)."""

from datetime import datetime
from decimal import Decimal

from tablespoon.operators import dashboard, lookups, statistical

from .tables import bundle

AS_OF = datetime(2026, 6, 30, 23, 59, 59)


def order(oid, cust=1, status=5, when=datetime(2026, 6, 15, 12), amount="100.00"):
    return (oid, cust, status, when, None if amount is None else Decimal(amount))


def test_no_orders(spark):
    t = bundle(spark)
    assert dashboard.today_stats(t).collect()[0].asDict() == {
        "today_orders": 0, "today_revenue": None, "today_avg_order": None,
    }
    weeks = dashboard.weekly_comparison(t).collect()
    assert [(r.period, r.order_count, r.revenue) for r in weeks] == [
        ("Эта неделя", 0, None), ("Прошлая неделя", 0, None),
    ]
    stats = dashboard.orders_statistics(t).first()
    assert (stats.total_orders, stats.status_counts, stats.delivered_count, stats.delivery_rate) == (
        0, {}, 0, 0.0,
    )
    assert statistical.average_order_value(t).collect()[0].avg_order_value is None
    assert statistical.total_orders(t).first()["count"] == 0
    assert dashboard.system_health(t).count() == 4


def test_window_bounds_are_inclusive_to_the_second(spark):
    t = bundle(
        spark,
        food_orders=[
            order(1, when=datetime(2026, 5, 31, 23, 59, 59)),
            order(2, when=datetime(2026, 5, 31, 23, 59, 58)),
            order(3, when=datetime(2026, 7, 2, 9)),
            order(3, when=datetime(2026, 7, 2, 9)),
        ],
        customers=[(1, "+70000000000", "Анна", "Тест", None)],
    )
    days = {r.date.isoformat(): r["count"] for r in statistical.orders_last_30_days(t).collect()}
    assert days == {"2026-05-31": 1, "2026-07-02": 1}
    assert statistical.customer_retention(t).first().asDict() == {
        "total_customers": 1, "active_customers": 1,
    }
    top = dashboard.top_customers(t).first()
    assert (top.order_count, top.total_spent) == (2, Decimal("200.00"))


def test_week_before_a_year_boundary(spark):
    t = bundle(
        spark,
        food_orders=[order(1, when=datetime(2024, 1, 6, 10)), order(2, when=datetime(2024, 1, 7, 0))],
    )
    rows = {r.period: r.order_count for r in dashboard.weekly_comparison(t, as_of="2024-01-07 12:00:00").collect()}
    assert rows == {"Эта неделя": 1, "Прошлая неделя": 1}


def test_rating_bands_and_labels(spark):
    long_name = "Очень длинное название ресторана номер один"
    t = bundle(
        spark,
        restaurants=[
            (1, long_name, "x", Decimal("4.50"), None, None),
            (2, "B", "x", Decimal("4.49"), None, None),
            (3, "C", "x", Decimal("3.50"), None, None),
            (4, "D", "x", Decimal("3.49"), None, None),
            (5, "E", "x", None, None, None),
        ],
    )
    rows = dashboard.rating_bands(t).collect()
    assert [r.band for r in rows] == ["Отлично", "Хорошо", "Удовлетворительно", "Плохо"]
    assert rows[0].label == long_name[:25] + "..."


def test_order_details_takes_the_lowest_delivery(spark):
    t = bundle(
        spark,
        food_orders=[order(1)],
        couriers=[(7, "+7", "Глеб", "Тест", "А001", None, None, True)],
        deliveries=[(9, 1, None, datetime(2026, 6, 2), None, None, None),
                    (5, 1, 7, datetime(2026, 6, 1), None, None, None)],
    )
    rows = lookups.order_details(t, [1]).collect()
    assert len(rows) == 1 and rows[0].courier_name == "Глеб Тест"
    stats = dashboard.orders_statistics(t).first()
    assert (stats.delivered_count, stats.delivery_rate) == (2, 200.0)


def test_recent_orders_skips_orphans_even_when_they_fill_the_newest_slots(spark):
    # 369 newest-looking orders belong to an unknown customer; made-up values.
    orders = [
        (i, 99 if i > 30 else 1, 5, datetime(2026, 6, 1, 0, 0, i % 60), Decimal("1.00"))
        for i in range(1, 400)
    ]
    t = bundle(spark, food_orders=orders + orders[:5], customers=[(1, "+7", "A", "B", None)])
    got = [r.order_id for r in dashboard.recent_orders(t, k=10).collect()]
    assert got == list(range(30, 20, -1))
