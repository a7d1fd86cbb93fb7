"""Plan checks: no Python in any report, top-k without a global sort, time windows
pushed into the Parquet scan, and scans that read only the columns they need."""

import re

import pytest

from tablespoon import jobs

REPORTS = [
    "total_customers", "total_orders", "orders_by_status", "orders_last_30_days",
    "popular_dishes", "restaurant_ratings", "revenue_last_30_days", "average_order_value",
    "customer_retention", "approx_customer_retention", "customers_list", "orders_detailed",
    "deliveries_info", "order_items_detailed", "restaurants_detailed", "couriers_detailed",
    "sales_trend", "customer_behavior", "dish_popularity", "delivery_performance",
    "time_analysis", "today_stats", "weekly_comparison", "top_customers", "system_health",
    "orders_statistics", "top_dishes_by_quantity", "status_share", "rating_bands",
    "dishes_by_restaurant", "orders_with_details", "order_details", "order_lines_lookup",
    "customer_orders", "display_labels", "validate_customers", "validate_dishes",
    "validate_order_requests", "audit_unique_keys", "audit_foreign_keys", "audit_orders",
    "assign_couriers", "resolve_carts", "dependency_counts", "restaurant_monthly_revenue",
    "courier_delay_percentiles",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_plan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


@pytest.mark.parametrize(
    "name", ["popular_dishes", "restaurant_ratings", "top_customers", "rating_bands"]
)
def test_top_k_has_no_global_sort(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


@pytest.mark.parametrize(
    "name",
    ["orders_last_30_days", "revenue_last_30_days", "average_order_value", "sales_trend",
     "today_stats", "weekly_comparison", "top_customers"],
)
def test_time_window_reaches_the_scan(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "order_time" in line]
    assert scans and all("PushedFilters: [" in s and "order_time" in s.split("PushedFilters:")[1] for s in scans)


def test_scans_read_only_the_columns_they_need(spark, small_dir):
    text = jobs.orders_last_30_days(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    schema = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    read = schema.split("ReadSchema: ")[1]
    assert "order_time" in read and "total_amount" not in read and "customer_id" not in read


@pytest.mark.parametrize("name", ["restaurant_monthly_revenue", "dishes_ordered_together", "orders_detailed", "order_lines_lookup", "orders_with_details"])
def test_no_table_of_all_lines_in_a_task(spark, small_dir, name):
    """Few lines have a copy, so copies are found by a sort, not by a hash table of every line."""
    assert not re.search(r"Aggregate\(keys=\[order_id#\w+, (dish|restaurant)_id#", plan_text(getattr(jobs, name)(spark, small_dir)))


def test_first_deliveries_are_found_by_a_sort(spark, small_dir):
    """Most orders have one delivery, so an aggregate would hold nearly all of them in a task."""
    assert "min_by" not in plan_text(jobs.order_details(spark, small_dir))


@pytest.mark.parametrize("name", ["orders_with_details", "orders_detailed", "customer_orders"])
def test_line_totals_need_no_table_of_orders(spark, small_dir, name):
    """Lines are sorted by order to find copies; the totals per order are read off that sort."""
    assert not re.search(r"Aggregate\(keys=\[order_id#\w+\], functions=\[(partial_)?count", plan_text(getattr(jobs, name)(spark, small_dir)))


@pytest.mark.parametrize("name", ["orders_detailed", "orders_with_details", "customer_orders"])
def test_order_copies_are_found_by_a_sort(spark, small_dir, name):
    """Few orders have a copy, so an aggregate would hold nearly all of them in a task."""
    assert not re.search(r"Aggregate\(keys=\[order_id#\w+\], functions=\[(partial_)?max", plan_text(getattr(jobs, name)(spark, small_dir)))
