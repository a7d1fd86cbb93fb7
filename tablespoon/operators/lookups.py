"""Lookups behind the browsing screens and the order form.

Each lookup accepts a DataFrame of requested ids (or a Python list, turned into
one) and keeps the id in its output, so one job answers any number of requests
with a semi-join instead of one query per id.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.functions.expressions import (
    as_of_datetime,
    days_before,
    full_name,
    line_quantity,
    months_before,
    ts_lit,
)
from tablespoon.operators import analytical, dashboard
from tablespoon.operators.common import line_totals_per_order, unique_lines, unique_orders
from tablespoon.operators.detailed import dish_facts, order_rows
from tablespoon.sources.tables import Tables

NO_DESCRIPTION = "Нет описания"
MINUTES_SUFFIX = " мин"
NULL_TEXT = "None"


def _ids(t: Tables, ids: DataFrame | Iterable[int], name: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(name))
    return t.spark.createDataFrame([(int(i),) for i in ids], f"{name} bigint")


def dishes_by_restaurant(t: Tables, restaurant_ids: DataFrame | Iterable[int]) -> DataFrame:
    wanted = _ids(t, restaurant_ids, "restaurant_id")
    return t.dishes.join(wanted, "restaurant_id", "left_semi").select(
        "dish_id", "restaurant_id", "name", "description", "cooking_time", "is_available"
    )


def orders_with_details(t: Tables) -> DataFrame:
    return (
        order_rows(t)
        .orderBy(F.col("order_time").desc(), F.col("order_id").desc())
        .drop("total_amount")
    )


def order_details(t: Tables, order_ids: DataFrame | Iterable[int]) -> DataFrame:
    """Order header with the courier and time of the order's lowest-id delivery."""
    wanted = _ids(t, order_ids, "order_id")
    orders = unique_orders(t.food_orders, t).join(wanted, "order_id", "left_semi")
    # Ranked by a sort, which can spill; most orders have one delivery, so an aggregate would
    # hold nearly all of them.
    by_id = Window.partitionBy("order_id").orderBy(F.col("delivery_id").asc_nulls_last())
    first_delivery = (
        t.deliveries.join(wanted, "order_id", "left_semi")
        .withColumn("_place", F.row_number().over(by_id))
        .where("_place = 1")
        .select("order_id", "courier_id", "delivery_time")
    )
    customers = t.customers.select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "phone_number",
    )
    couriers = t.couriers.select(
        "courier_id",
        full_name("first_name", "last_name").alias("courier_name"),
        "car_number",
    )
    return (
        orders.join(first_delivery, "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(t.statuses, "status_id", "left")
        .join(couriers, "courier_id", "left")
        .select(
            "order_id",
            "customer_name",
            "phone_number",
            "status_name",
            "order_time",
            "courier_name",
            "car_number",
            "delivery_time",
        )
    )


def order_lines_lookup(t: Tables, order_ids: DataFrame | Iterable[int]) -> DataFrame:
    wanted = _ids(t, order_ids, "order_id")
    lines = unique_lines(t.order_items.join(wanted, "order_id", "left_semi"), t)
    return lines.join(dish_facts(t), "dish_id", "left").select(
        "order_id",
        "dish_id",
        "dish_name",
        "description",
        "cooking_time",
        line_quantity().alias("quantity"),
        "restaurant_name",
    )


def customer_orders(t: Tables, customer_ids: DataFrame | Iterable[int]) -> DataFrame:
    wanted = _ids(t, customer_ids, "customer_id")
    columns = t.food_orders.select("order_id", "customer_id", "status_id", "order_time")
    orders = unique_orders(columns.join(wanted, "customer_id", "left_semi"), t)
    totals = line_totals_per_order(t.order_items, t)
    return (
        orders.join(totals, "order_id", "left")
        .join(t.statuses, "status_id", "left")
        .select(
            "customer_id",
            "order_id",
            "order_time",
            "status_name",
            F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
            F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        )
        .orderBy("customer_id", F.col("order_time").desc(), F.col("order_id").desc())
    )


def _text(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(NULL_TEXT))


def display_labels(t: Tables) -> DataFrame:
    """Pick-list labels as the order form writes them; a NULL part reads 'None'."""
    customers = t.customers.select(
        F.lit("customer").alias("entity"),
        F.col("customer_id").alias("id"),
        F.concat(
            _text("first_name"), F.lit(" "), _text("last_name"),
            F.lit(" ("), _text("phone_number"), F.lit(")"),
        ).alias("label"),
    )
    couriers = t.couriers.select(
        F.lit("courier").alias("entity"),
        F.col("courier_id").alias("id"),
        F.concat(
            _text("first_name"), F.lit(" "), _text("last_name"),
            F.lit(" ("), _text("car_number"), F.lit(")"),
        ).alias("label"),
    )
    restaurants = t.restaurants.select(
        F.lit("restaurant").alias("entity"),
        F.col("restaurant_id").alias("id"),
        F.concat(_text("name"), F.lit(" - "), _text("location")).alias("label"),
    )
    description = F.when(
        F.col("description").isNull() | (F.col("description") == ""), F.lit(NO_DESCRIPTION)
    ).otherwise(F.col("description"))
    dishes = t.dishes.select(
        F.lit("dish").alias("entity"),
        F.col("dish_id").alias("id"),
        F.concat(
            _text("name"), F.lit(" - "), description, F.lit(" - "),
            _text("cooking_time"), F.lit(MINUTES_SUFFIX),
        ).alias("label"),
    )
    return customers.unionByName(couriers).unionByName(restaurants).unionByName(dishes)


PERIODS = ("all", "month", "week")
KINDS = ("orders", "customers", "deliveries")


def period_analysis(
    t: Tables,
    kind: str = "orders",
    period: str = "month",
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Order, customer or delivery analysis over all time, the last month or week.

    The period keeps orders with order_time >= as_of minus one calendar month or
    seven days (no upper bound, like the other windows); deliveries follow their
    orders. 'orders' gives the order summary, 'customers' the recency/frequency/
    spend table, 'deliveries' the courier performance table.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    moment = as_of_datetime(as_of)
    orders = t.food_orders
    deliveries = t.deliveries
    if period != "all":
        start = months_before(moment, 1) if period == "month" else days_before(moment, 7)
        orders = orders.filter(F.col("order_time") >= ts_lit(start))
        in_period = orders.select("order_id").distinct()
        deliveries = deliveries.join(in_period, "order_id", "left_semi")
    scoped = t.replace(food_orders=orders, deliveries=deliveries)
    if kind == "orders":
        return dashboard.orders_statistics(scoped)
    if kind == "customers":
        return analytical.customer_behavior(scoped, as_of=moment)
    return analytical.delivery_performance(scoped)


DISHES_BY_RESTAURANT_SQL = """
SELECT dish_id, restaurant_id, name, description, cooking_time, is_available FROM dishes
WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants)
"""
ORDERS_WITH_DETAILS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
     i AS (SELECT order_id, count(*) AS n, sum(coalesce(quantity, 1)) AS q
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, c.first_name || ' ' || c.last_name AS customer_name, s.status_name,
       o.order_time, coalesce(i.n, 0)::BIGINT AS items_count,
       coalesce(i.q, 0)::BIGINT AS total_quantity
FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
       LEFT JOIN statuses s ON o.status_id = s.status_id
       LEFT JOIN i ON o.order_id = i.order_id
ORDER BY o.order_time DESC, o.order_id DESC
"""
ORDER_DETAILS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
     d AS (SELECT * FROM deliveries
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id) = 1)
SELECT o.order_id, c.first_name || ' ' || c.last_name AS customer_name, c.phone_number,
       s.status_name, o.order_time, k.first_name || ' ' || k.last_name AS courier_name,
       k.car_number, d.delivery_time
FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
       LEFT JOIN statuses s ON o.status_id = s.status_id
       LEFT JOIN d ON d.order_id = o.order_id
       LEFT JOIN couriers k ON d.courier_id = k.courier_id
"""
ORDER_LINES_LOOKUP_SQL = """
SELECT i.order_id, i.dish_id, d.name AS dish_name, d.description, d.cooking_time,
       coalesce(i.quantity, 1) AS quantity, r.name AS restaurant_name
FROM (SELECT DISTINCT * FROM order_items) i
LEFT JOIN dishes d ON i.dish_id = d.dish_id
LEFT JOIN restaurants r ON d.restaurant_id = r.restaurant_id
WHERE i.order_id IN (SELECT order_id FROM food_orders)
"""
CUSTOMER_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
     i AS (SELECT order_id, count(*) AS n, sum(coalesce(quantity, 1)) AS q
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.customer_id, o.order_id, o.order_time, s.status_name,
       coalesce(i.n, 0)::BIGINT AS items_count, coalesce(i.q, 0)::BIGINT AS total_quantity
FROM o LEFT JOIN statuses s ON o.status_id = s.status_id
       LEFT JOIN i ON o.order_id = i.order_id
WHERE o.customer_id IN (SELECT customer_id FROM customers)
ORDER BY o.customer_id, o.order_time DESC, o.order_id DESC
"""
DISPLAY_LABELS_SQL = """
SELECT 'customer' AS entity, customer_id AS id,
       coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None') || ' ('
       || coalesce(phone_number, 'None') || ')' AS label FROM customers
UNION ALL
SELECT 'courier', courier_id,
       coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None') || ' ('
       || coalesce(car_number, 'None') || ')' FROM couriers
UNION ALL
SELECT 'restaurant', restaurant_id, coalesce(name, 'None') || ' - ' || coalesce(location, 'None')
FROM restaurants
UNION ALL
SELECT 'dish', dish_id,
       coalesce(name, 'None') || ' - '
       || CASE WHEN description IS NULL OR description = '' THEN 'Нет описания' ELSE description END
       || ' - ' || coalesce(cooking_time, 'None') || ' мин' FROM dishes
"""
