"""The statistical report pack: record counts, status counts and 30-day activity.

Every time window is a range filter on the raw ``order_time`` column with a
literal bound, so the Parquet scan can skip row groups, and every de-duplication
runs after the filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablespoon.functions.expressions import as_of_datetime, days_before, mean_as_double, ts_lit
from tablespoon.operators.common import unique_lines, unique_orders
from tablespoon.sources.tables import Tables

RECENT_DAYS = 30


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def total_customers(t: Tables) -> DataFrame:
    return _count_rows(t.customers)


def total_restaurants(t: Tables) -> DataFrame:
    return _count_rows(t.restaurants)


def total_couriers(t: Tables) -> DataFrame:
    return _count_rows(t.couriers)


def total_dishes(t: Tables) -> DataFrame:
    return _count_rows(t.dishes)


def total_orders(t: Tables) -> DataFrame:
    return t.food_orders.agg(F.count_distinct("order_id").alias("count"))


def orders_by_status(t: Tables) -> DataFrame:
    """Orders per known status name; unknown and NULL statuses are left out."""
    per_status = (
        unique_orders(t.food_orders.select("order_id", "status_id"), t)
        .groupBy("status_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # statuses is a fixed six-row table.
    return (
        per_status.join(t.statuses, "status_id")
        .groupBy("status_name")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def recent_orders_since(t: Tables, as_of: str | datetime | None) -> DataFrame:
    start = days_before(as_of_datetime(as_of), RECENT_DAYS)
    return t.food_orders.filter(F.col("order_time") >= ts_lit(start))


def orders_last_30_days(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    return (
        unique_orders(recent_orders_since(t, as_of).select("order_id", "order_time"), t)
        .groupBy(F.to_date("order_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("date")
    )


def popular_dishes(t: Tables, k: int = 5) -> DataFrame:
    """Dishes on the most order lines, grouped by id; quantities play no part."""
    lines = (
        unique_lines(t.order_items, t)
        .groupBy("dish_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return (
        lines.join(t.dishes.select("dish_id", "name"), "dish_id")
        .orderBy(F.col("order_count").desc(), F.col("dish_id").asc())
        .limit(k)
        .select("dish_id", "name", "order_count")
    )


def restaurant_ratings(t: Tables, k: int = 5) -> DataFrame:
    return (
        t.restaurants.filter(F.col("rating").isNotNull())
        .orderBy(F.col("rating").desc(), F.col("restaurant_id").asc())
        .limit(k)
        .select("restaurant_id", "name", "rating")
    )


def revenue_last_30_days(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    return (
        unique_orders(recent_orders_since(t, as_of).select("order_id", "order_time", "total_amount"), t)
        .groupBy(F.to_date("order_time").alias("date"))
        .agg(F.sum("total_amount").alias("revenue"))
        .orderBy("date")
    )


def average_order_value(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    recent = recent_orders_since(t, as_of).select("order_id", "total_amount")
    return unique_orders(recent, t).agg(mean_as_double("total_amount").alias("avg_order_value"))


def customer_retention(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Distinct customers ever and in the last 30 days, over orders alone.

    One pass: a per-customer flag (partially aggregated before the shuffle, so a
    customer with millions of orders costs one row per task), then a global count.
    """
    start = days_before(as_of_datetime(as_of), RECENT_DAYS)
    per_customer = (
        t.food_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.col("order_time") >= ts_lit(start)).alias("recent"))
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("recent")).alias("active_customers"),
    )


def approx_customer_retention(
    t: Tables, as_of: str | datetime | None = None, log_registers: int = 14
) -> DataFrame:
    """customer_retention with HyperLogLog sketches: one scan and no shuffle of ids.

    A sketch of 2^14 registers errs by about 0.8%; an empty input gives 0.
    """
    start = days_before(as_of_datetime(as_of), RECENT_DAYS)
    recent = F.col("order_time") >= ts_lit(start)

    def distinct(ids: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(ids, log_registers))

    return t.food_orders.agg(
        distinct(F.col("customer_id")).alias("total_customers"),
        distinct(F.when(recent, F.col("customer_id"))).alias("active_customers"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an
# independent statement of each report. Bounds are for the default as_of.
TOTAL_CUSTOMERS_SQL = "SELECT count(*)::BIGINT AS count FROM customers"
TOTAL_RESTAURANTS_SQL = "SELECT count(*)::BIGINT AS count FROM restaurants"
TOTAL_COURIERS_SQL = "SELECT count(*)::BIGINT AS count FROM couriers"
TOTAL_DISHES_SQL = "SELECT count(*)::BIGINT AS count FROM dishes"
TOTAL_ORDERS_SQL = "SELECT count(DISTINCT order_id)::BIGINT AS count FROM food_orders"
ORDERS_BY_STATUS_SQL = """
SELECT s.status_name, count(*)::BIGINT AS count
FROM (SELECT DISTINCT * FROM food_orders) o JOIN statuses s ON o.status_id = s.status_id
GROUP BY s.status_name
"""
ORDERS_LAST_30_DAYS_SQL = """
SELECT CAST(order_time AS DATE) AS date, count(*)::BIGINT AS count
FROM (SELECT DISTINCT * FROM food_orders)
WHERE order_time >= TIMESTAMP '2026-05-31 23:59:59'
GROUP BY 1 ORDER BY 1
"""
POPULAR_DISHES_SQL = """
SELECT d.dish_id, d.name, count(*)::BIGINT AS order_count
FROM (SELECT DISTINCT * FROM order_items) i JOIN dishes d ON i.dish_id = d.dish_id
GROUP BY d.dish_id, d.name
ORDER BY order_count DESC, d.dish_id
LIMIT 5
"""
RESTAURANT_RATINGS_SQL = """
SELECT restaurant_id, name, rating FROM restaurants
WHERE rating IS NOT NULL ORDER BY rating DESC, restaurant_id LIMIT 5
"""
REVENUE_LAST_30_DAYS_SQL = """
SELECT CAST(order_time AS DATE) AS date, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM food_orders)
WHERE order_time >= TIMESTAMP '2026-05-31 23:59:59'
GROUP BY 1 ORDER BY 1
"""
AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM (SELECT DISTINCT * FROM food_orders)
WHERE order_time >= TIMESTAMP '2026-05-31 23:59:59'
"""
CUSTOMER_RETENTION_SQL = """
SELECT count(DISTINCT customer_id)::BIGINT AS total_customers,
       count(DISTINCT CASE WHEN order_time >= TIMESTAMP '2026-05-31 23:59:59'
                           THEN customer_id END)::BIGINT AS active_customers
FROM food_orders
"""
