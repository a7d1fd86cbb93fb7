"""Dashboard reports: today's numbers, week against week, top customers, newest
orders, headline metrics, the order summary and the chart data behind it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.functions.expressions import (
    as_of_datetime,
    day_bounds,
    days_before,
    full_name,
    line_quantity,
    mean_as_double,
    ts_lit,
    week_start,
)
from tablespoon.operators.common import unique_lines, unique_orders
from tablespoon.operators.statistical import RECENT_DAYS, orders_by_status
from tablespoon.sources.tables import Tables

THIS_WEEK = "Эта неделя"
LAST_WEEK = "Прошлая неделя"

# Headline metric labels: all orders, active couriers, available dishes, mean restaurant rating.
METRIC_ORDERS = "Всего заказов"
METRIC_COURIERS = "Активные курьеры"
METRIC_DISHES = "Доступные блюда"
METRIC_RATING = "Средний рейтинг ресторанов"

# Rating bands of the ratings chart, best first: (lower bound, label).
RATING_BANDS = ((4.5, "Отлично"), (4.0, "Хорошо"), (3.5, "Удовлетворительно"))
LOWEST_BAND = "Плохо"
LABEL_CHARS = 25


def _between(start: datetime, end: datetime | None = None):
    cond = F.col("order_time") >= ts_lit(start)
    if end is not None:
        cond = cond & (F.col("order_time") < ts_lit(end))
    return cond


def today_stats(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    start, end = day_bounds(as_of_datetime(as_of))
    today = t.food_orders.filter(_between(start, end)).select("order_id", "total_amount")
    return unique_orders(today, t).agg(
        F.count(F.lit(1)).alias("today_orders"),
        F.sum("total_amount").alias("today_revenue"),
        mean_as_double("total_amount").alias("today_avg_order"),
    )


def weekly_comparison(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    """This Sunday-start week and the one before, from one scan and one aggregate."""
    this_start = week_start(as_of_datetime(as_of))
    last_start = this_start - timedelta(days=7)
    next_start = this_start + timedelta(days=7)
    in_weeks = t.food_orders.filter(_between(last_start, next_start))
    orders = unique_orders(in_weeks.select("order_id", "order_time", "total_amount"), t)
    this_week = F.col("order_time") >= ts_lit(this_start)
    totals = orders.agg(
        F.count_if(this_week).alias("this_count"),
        F.sum(F.when(this_week, F.col("total_amount"))).alias("this_revenue"),
        F.count_if(~this_week).alias("last_count"),
        F.sum(F.when(~this_week, F.col("total_amount"))).alias("last_revenue"),
    )
    rows = F.array(
        F.struct(
            F.lit(THIS_WEEK).alias("period"),
            F.col("this_count").alias("order_count"),
            F.col("this_revenue").alias("revenue"),
        ),
        F.struct(
            F.lit(LAST_WEEK).alias("period"),
            F.col("last_count").alias("order_count"),
            F.col("last_revenue").alias("revenue"),
        ),
    )
    return totals.select(F.inline(rows))


def top_customers(t: Tables, as_of: str | datetime | None = None, k: int = 10) -> DataFrame:
    start = days_before(as_of_datetime(as_of), RECENT_DAYS)
    recent = t.food_orders.filter(_between(start)).select(
        "order_id", "customer_id", "total_amount"
    )
    per_customer = (
        unique_orders(recent, t)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
    )
    names = t.customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name")
    )
    return (
        per_customer.join(names, "customer_id")
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "customer_name", "order_count", "total_spent")
    )


def recent_orders(t: Tables, k: int = 10) -> DataFrame:
    """Newest orders whose customer and status exist; orphans go before the top k."""
    names = t.customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name")
    )
    columns = ["order_id", "customer_id", "status_id", "order_time", "total_amount"]
    known = (
        unique_orders(t.food_orders.select(*columns), t)
        .join(t.statuses, "status_id")
        .join(names, "customer_id")
    )
    return (
        known.orderBy(F.col("order_time").desc(), F.col("order_id").desc())
        .limit(k)
        .select("order_id", "customer_name", "status_name", "order_time", "total_amount")
    )


def system_health(t: Tables) -> DataFrame:
    value = "decimal(22,2)"
    orders = t.food_orders.agg(
        F.lit(METRIC_ORDERS).alias("metric"),
        F.count_distinct("order_id").cast(value).alias("value"),
    )
    couriers = t.couriers.agg(
        F.lit(METRIC_COURIERS).alias("metric"),
        F.count_if(F.col("is_active")).cast(value).alias("value"),
    )
    dishes = t.dishes.agg(
        F.lit(METRIC_DISHES).alias("metric"),
        F.count_if(F.col("is_available")).cast(value).alias("value"),
    )
    rating = t.restaurants.agg(
        F.lit(METRIC_RATING).alias("metric"),
        F.round(F.sum("rating") / F.count("rating"), 2).cast(value).alias("value"),
    )
    return orders.unionByName(couriers).unionByName(dishes).unionByName(rating)


def orders_statistics(t: Tables, orders: DataFrame | None = None,
                      deliveries: DataFrame | None = None) -> DataFrame:
    """Total orders, orders per known status, delivered delivery rows and the rate.

    The parts are tagged rows of one small union (at most one row per distinct
    status_id plus one) folded by a single global aggregate, so no part is joined
    to another.
    """
    orders = t.food_orders if orders is None else orders
    deliveries = t.deliveries if deliveries is None else deliveries
    per_status = unique_orders(orders.select("order_id", "status_id"), t).groupBy("status_id").agg(F.count("*").alias("n"))
    return summarise_orders(t, per_status, deliveries.agg(F.count("delivery_time").alias("n")))


def summarise_orders(t: Tables, per_status: DataFrame, delivered: DataFrame) -> DataFrame:
    """The order summary from the number ``n`` of orders per status_id and that of delivered ones."""
    per_status = (
        per_status.join(t.statuses, "status_id", "left")
        .groupBy("status_name")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("status").alias("kind"), "status_name", "n")
    )
    delivered = delivered.select(F.lit("delivered").alias("kind"), F.lit(None).cast("string").alias("status_name"), "n")
    return fold_order_statistics(per_status.unionByName(delivered))


def fold_order_statistics(parts: DataFrame) -> DataFrame:
    """Fold tagged (kind, status_name, n) rows into the one-row order summary."""
    known = (F.col("kind") == "status") & F.col("status_name").isNotNull()
    folded = parts.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "status", F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("total_orders"),
        F.map_from_entries(
            F.array_sort(
                F.collect_list(
                    F.when(known, F.struct("status_name", F.col("n").cast("bigint").alias("n")))
                )
            )
        ).alias("status_counts"),
        F.coalesce(F.sum(F.when(F.col("kind") == "delivered", F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("delivered_count"),
    )
    return folded.select(
        "total_orders",
        "status_counts",
        "delivered_count",
        F.when(F.col("total_orders") == 0, F.lit(0.0))
        .otherwise(F.col("delivered_count") / F.col("total_orders") * 100.0)
        .alias("delivery_rate"),
    )


def dish_quantities(items: DataFrame, t: Tables | None = None) -> DataFrame:
    """Total ordered quantity per dish, exact repeated lines once, NULL quantity as 1."""
    return (
        unique_lines(items, t)
        .groupBy("dish_id")
        .agg(F.sum(line_quantity()).cast("bigint").alias("total_quantity"))
    )


def top_dishes_from_quantities(t: Tables, quantities: DataFrame, k: int = 5) -> DataFrame:
    top = (
        t.dishes.select("dish_id", F.col("name").alias("dish_name"), "restaurant_id")
        .join(quantities, "dish_id", "left")
        .withColumn("total_quantity", F.coalesce("total_quantity", F.lit(0)).cast("bigint"))
        .orderBy(F.col("total_quantity").desc(), F.col("dish_id").asc())
        .limit(k)
    )
    restaurants = t.restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"))
    # `top` has at most k rows, so it is the side that is broadcast.
    return F.broadcast(top).join(restaurants, "restaurant_id", "left").select(
        "dish_id", "dish_name", "restaurant_id", "restaurant_name", "total_quantity"
    )


def top_dishes_by_quantity(t: Tables, k: int = 5) -> DataFrame:
    return top_dishes_from_quantities(t, dish_quantities(t.order_items, t), k).orderBy(
        F.col("total_quantity").desc(), "dish_id"
    )


def status_share(t: Tables) -> DataFrame:
    """orders_by_status with each count as a percentage (one decimal, half up).

    The window spans the whole result, which has at most one row per status.
    """
    counts = orders_by_status(t)
    total = F.sum("count").over(Window.partitionBy())
    share = F.round(F.col("count").cast("decimal(20,0)") * 100 / total, 1).cast("double")
    return counts.select("status_name", "count", share.alias("share"))


def rating_band(rating) -> F.Column:
    expr = None
    for bound, label in RATING_BANDS:
        cond = rating >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LOWEST_BAND)


def chart_label(name, chars: int = LABEL_CHARS) -> F.Column:
    return F.when(F.char_length(name) <= chars, name).otherwise(
        F.concat(F.substring(name, 1, chars), F.lit("..."))
    )


def rating_bands(t: Tables, k: int | None = 5) -> DataFrame:
    rated = t.restaurants.filter(F.col("rating").isNotNull()).orderBy(
        F.col("rating").desc(), F.col("restaurant_id").asc()
    )
    if k is not None:
        rated = rated.limit(k)
    return rated.select(
        "restaurant_id",
        chart_label(F.col("name")).alias("label"),
        "rating",
        rating_band(F.col("rating")).alias("band"),
    )


TODAY_STATS_SQL = """
SELECT count(*)::BIGINT AS today_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS today_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS today_avg_order
FROM (SELECT DISTINCT * FROM food_orders)
WHERE order_time >= TIMESTAMP '2026-06-30 00:00:00' AND order_time < TIMESTAMP '2026-07-01 00:00:00'
"""
WEEKLY_COMPARISON_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders)
SELECT 'Эта неделя' AS period, count(*)::BIGINT AS order_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM o WHERE order_time >= TIMESTAMP '2026-06-28' AND order_time < TIMESTAMP '2026-07-05'
UNION ALL
SELECT 'Прошлая неделя', count(*)::BIGINT, CAST(sum(total_amount) AS DECIMAL(22,2))
FROM o WHERE order_time >= TIMESTAMP '2026-06-21' AND order_time < TIMESTAMP '2026-06-28'
"""
TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       count(*)::BIGINT AS order_count, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_spent
FROM (SELECT DISTINCT * FROM food_orders) o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_time >= TIMESTAMP '2026-05-31 23:59:59'
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spent DESC NULLS LAST, c.customer_id
LIMIT 10
"""
RECENT_ORDERS_SQL = """
SELECT o.order_id, c.first_name || ' ' || c.last_name AS customer_name, s.status_name,
       o.order_time, o.total_amount
FROM (SELECT DISTINCT * FROM food_orders) o
JOIN customers c ON o.customer_id = c.customer_id
JOIN statuses s ON o.status_id = s.status_id
ORDER BY o.order_time DESC, o.order_id DESC
LIMIT 10
"""
SYSTEM_HEALTH_SQL = """
SELECT 'Всего заказов' AS metric,
       CAST(count(DISTINCT order_id) AS DECIMAL(22,2)) AS value FROM food_orders
UNION ALL
SELECT 'Активные курьеры', CAST(count(*) FILTER (WHERE is_active) AS DECIMAL(22,2)) FROM couriers
UNION ALL
SELECT 'Доступные блюда', CAST(count(*) FILTER (WHERE is_available) AS DECIMAL(22,2)) FROM dishes
UNION ALL
SELECT 'Средний рейтинг ресторанов',
       CAST(round(sum(rating) / count(rating), 2) AS DECIMAL(22,2)) FROM restaurants
"""
ORDERS_STATISTICS_SQL = """
WITH o AS (SELECT DISTINCT order_id, status_id FROM food_orders),
     s AS (SELECT st.status_name, count(*)::BIGINT AS n
           FROM o JOIN statuses st ON o.status_id = st.status_id GROUP BY st.status_name),
     t AS (SELECT count(*)::BIGINT AS total_orders FROM o),
     d AS (SELECT count(delivery_time)::BIGINT AS delivered_count FROM deliveries)
SELECT t.total_orders,
       (SELECT map_from_entries(list(struct_pack(k := status_name, v := n) ORDER BY status_name))
          FROM s) AS status_counts,
       d.delivered_count,
       CASE WHEN t.total_orders = 0 THEN 0.0
            ELSE d.delivered_count * 100.0 / t.total_orders END::DOUBLE AS delivery_rate
FROM t, d
"""
TOP_DISHES_BY_QUANTITY_SQL = """
SELECT d.dish_id, d.name AS dish_name, d.restaurant_id, r.name AS restaurant_name,
       coalesce(q.total_quantity, 0)::BIGINT AS total_quantity
FROM dishes d
LEFT JOIN (SELECT dish_id, sum(coalesce(quantity, 1)) AS total_quantity
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY dish_id) q ON q.dish_id = d.dish_id
LEFT JOIN restaurants r ON d.restaurant_id = r.restaurant_id
ORDER BY total_quantity DESC, d.dish_id
LIMIT 5
"""
STATUS_SHARE_SQL = """
WITH c AS (SELECT s.status_name, count(*)::BIGINT AS count
           FROM (SELECT DISTINCT * FROM food_orders) o JOIN statuses s ON o.status_id = s.status_id
           GROUP BY s.status_name)
SELECT status_name, count,
       CAST(round(CAST(count AS DECIMAL(38,10)) * 100 / (SELECT sum(count) FROM c), 1) AS DOUBLE)
           AS share
FROM c
"""
RATING_BANDS_SQL = """
SELECT restaurant_id,
       CASE WHEN length(name) <= 25 THEN name ELSE substring(name, 1, 25) || '...' END AS label,
       rating,
       CASE WHEN rating >= 4.5 THEN 'Отлично' WHEN rating >= 4.0 THEN 'Хорошо'
            WHEN rating >= 3.5 THEN 'Удовлетворительно' ELSE 'Плохо' END AS band
FROM restaurants WHERE rating IS NOT NULL
ORDER BY rating DESC, restaurant_id LIMIT 5
"""
