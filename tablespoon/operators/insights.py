"""Further restaurant and courier analytics built on the same tables.

* restaurant_monthly_revenue: what each restaurant's dishes earned per calendar
  month over the last twelve months, from order lines joined to their orders.
* courier_delay_percentiles: how late each courier usually is, as approximate
  median and 90th percentile of the delay in minutes, and the on-time share.
* restaurant_reviews: each restaurant's stored rating beside its customers' reviews.
* dishes_ordered_together: the dishes most often on the same order as each dish.
* customer_cohorts: how many customers of each first month came back later, and what they spent.
* courier_peak_load: the most deliveries that each courier had under way at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.functions.expressions import (
    as_of_datetime,
    delay_minutes,
    full_name,
    line_quantity,
    months_before,
    ts_lit,
)
from tablespoon.operators.analytical import TREND_MONTHS
from tablespoon.operators.common import unique_lines, unique_orders, without_copies
from tablespoon.sources.tables import Tables

# Relative rank error of the percentile sketch: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def restaurant_monthly_revenue(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Per (month, restaurant): orders, lines, quantity and line revenue.

    Lines and orders are both partitioned by order_id, so their join needs no extra
    exchange; lines are then aggregated per (month, restaurant) with partial
    aggregation, so a restaurant with a best-selling dish is not one hot task.
    An order counts at its first line for the restaurant, which takes no table of all orders.
    Lines whose order or dish is unknown play no part; exact repeats count once.
    """
    start = months_before(as_of_datetime(as_of), TREND_MONTHS)
    in_window = t.food_orders.filter(F.col("order_time") >= ts_lit(start))
    orders = in_window.select("order_id", "order_time")
    if not t.is_clean("food_orders"):
        orders = without_copies(orders, "order_id")
    lines = unique_lines(t.order_items, t)
    dishes = t.dishes.select("dish_id", "restaurant_id").filter(F.col("restaurant_id").isNotNull())
    restaurants = t.restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"))
    q = line_quantity()
    place = F.row_number().over(Window.partitionBy("order_id", "restaurant_id").orderBy("order_id"))
    return (
        lines.join(orders, "order_id")
        .join(dishes, "dish_id")
        .withColumn("_place", place)
        .groupBy(F.date_format("order_time", "yyyy-MM").alias("month"), "restaurant_id")
        .agg(
            F.count_if(F.col("_place") == 1).alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum(q).cast("bigint").alias("total_quantity"),
            F.sum(q * F.col("price_at_order")).alias("line_revenue"),
        )
        .join(restaurants, "restaurant_id", "left")
        .select(
            "month", "restaurant_id", "restaurant_name", "order_count", "line_count",
            "total_quantity", "line_revenue",
        )
        .orderBy("month", F.col("line_revenue").desc_nulls_last(), "restaurant_id")
    )


def courier_delay_percentiles(t: Tables) -> DataFrame:
    """Per courier with timed deliveries: count, approximate p50/p90 delay, on-time share."""
    delay = delay_minutes("estimated_time", "actual_time")
    timed = t.deliveries.filter(
        F.col("courier_id").isNotNull()
        & F.col("estimated_time").isNotNull()
        & F.col("actual_time").isNotNull()
    ).select("courier_id", delay.alias("delay"))
    stats = timed.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("timed_deliveries"),
        F.percentile_approx("delay", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"),
        (F.count_if(F.col("delay") <= 0) / F.count(F.lit(1))).alias("on_time_share"),
    )
    names = t.couriers.select(
        "courier_id", full_name("first_name", "last_name").alias("courier_name")
    )
    return stats.join(names, "courier_id", "left").select(
        "courier_id",
        "courier_name",
        "timed_deliveries",
        F.col("_p")[0].cast("int").alias("p50_delay_minutes"),
        F.col("_p")[1].cast("int").alias("p90_delay_minutes"),
        "on_time_share",
    )


def restaurant_reviews(t: Tables) -> DataFrame:
    """Per restaurant: number of reviews of orders with its dishes, and their mean rating.

    An order's review counts once for each restaurant on the order. Ratings outside 1-5
    are left out of the mean, but the review counts.
    """
    dishes = t.dishes.select("dish_id", "restaurant_id").filter(F.col("restaurant_id").isNotNull())
    # Partitioned by order, so removing repeats and joining the reviews share one shuffle.
    served = (
        t.order_items.select("order_id", "dish_id")
        .join(dishes, "dish_id")
        .select("order_id", "restaurant_id")
        .repartition("order_id")
        .distinct()
    )
    rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    reviewed = (
        served.join(t.reviews.select("order_id", "rating"), "order_id")
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("review_count"), F.avg(rating).alias("avg_review_rating"))
    )
    return t.restaurants.join(reviewed, "restaurant_id", "left").select(
        "restaurant_id",
        "name",
        "rating",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "avg_review_rating",
    )


def dishes_ordered_together(t: Tables, places: int = 5) -> DataFrame:
    """For each dish, the ``places`` other dishes that share most orders with it.

    Each pair on an order is formed once, lower dish first, and counted before the shuffle.
    Ties go to the lower companion.
    """
    lines = without_copies(t.order_items.select("order_id", "dish_id"), "order_id")
    pairs = (
        lines.withColumnRenamed("dish_id", "low")
        .join(lines.withColumnRenamed("dish_id", "high"), "order_id")
        .filter("low < high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("orders_together"))
    )
    both_ways = F.array(
        F.struct(F.col("low").alias("dish_id"), F.col("high").alias("other_dish_id")),
        F.struct(F.col("high").alias("dish_id"), F.col("low").alias("other_dish_id")),
    )
    best = Window.partitionBy("dish_id").orderBy(F.desc("orders_together"), "other_dish_id")
    return (
        pairs.select(F.inline(both_ways), "orders_together")
        .withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= places)
        .join(lines.groupBy("dish_id").agg(F.count("*").alias("orders")), "dish_id")
        .select(
            "dish_id",
            "place",
            "other_dish_id",
            "orders_together",
            (F.col("orders_together") / F.col("orders")).alias("share"),
        )
    )


def customer_cohorts(t: Tables) -> DataFrame:
    """Per month of a first order and months since: customers who ordered, their share, and revenue.

    Orders are added up per customer and month first, so the window that finds a customer's first
    month sees one row per month, however often the customer orders.
    """
    orders = unique_orders(t.food_orders.select("order_id", "customer_id", "order_time", "total_amount"), t)
    month = (F.year("order_time") * 12 + F.month("order_time") - 1).alias("month")
    monthly = (
        orders.where("customer_id is not null and order_time is not null")
        .groupBy("customer_id", month)
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohorts = monthly.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    # Everyone ordered in the first month, so that row counts the whole cohort.
    whole = F.max("customers").over(Window.partitionBy("first"))
    return cohorts.select(
        F.format_string("%04d-%02d", F.expr("first div 12").cast("int"), F.col("first") % 12 + 1).alias("first_month"),
        "months_later",
        "customers",
        (F.col("customers") / whole).alias("share"),
        "revenue",
    )


def courier_peak_load(t: Tables) -> DataFrame:
    """Per courier: deliveries, the most under way at once, when that first happened, and busy minutes.

    A delivery is under way from its order's time to its own actual time. Its start adds one to the
    courier's load and its end takes one away. Changes at the same moment are added up before
    the running total is taken, so an end and a start there don't overlap.
    """
    orders = unique_orders(t.food_orders.select("order_id", "order_time"), t)
    trips = (
        t.deliveries.where("courier_id is not null and actual_time is not null")
        .select("order_id", "courier_id", "actual_time")
        .join(orders, "order_id")
        .where("actual_time > order_time")
    )
    change = F.explode(
        F.array(
            F.struct(F.col("order_time").alias("moment"), F.lit(1).alias("step"), F.lit(1).alias("started")),
            F.struct(F.col("actual_time").alias("moment"), F.lit(-1).alias("step"), F.lit(0).alias("started")),
        )
    )
    moments = (
        trips.select("courier_id", change.alias("c"))
        .groupBy("courier_id", "c.moment")
        .agg(F.sum("c.step").alias("step"), F.sum("c.started").alias("started"))
    )
    in_order = Window.partitionBy("courier_id").orderBy("moment")
    loads = moments.select(
        "courier_id",
        "moment",
        "started",
        F.sum("step").over(in_order).alias("load"),
        F.timestamp_diff("MICROSECOND", F.col("moment"), F.lead("moment").over(in_order)).alias("lasts"),
    )
    peaks = loads.groupBy("courier_id").agg(
        F.sum("started").alias("delivery_count"),
        F.min(F.struct((-F.col("load")).alias("below"), "moment")).alias("peak"),
        F.sum(F.when(F.col("load") > 0, F.col("lasts"))).alias("busy"),
    )
    return t.couriers.select("courier_id").join(peaks, "courier_id", "left").select(
        "courier_id",
        F.coalesce("delivery_count", F.lit(0)).alias("delivery_count"),
        F.coalesce(-F.col("peak.below"), F.lit(0)).alias("peak_load"),
        F.col("peak.moment").alias("peak_start"),
        F.coalesce(F.expr("busy div 60000000"), F.lit(0)).alias("busy_minutes"),
    )


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE customer_id IS NOT NULL),
     f AS (SELECT customer_id, date_trunc('month', min(order_time)) AS first FROM o GROUP BY 1),
     n AS (SELECT first, count(*) AS customers FROM f GROUP BY 1)
SELECT strftime(f.first, '%Y-%m') AS first_month,
       date_diff('month', f.first, o.order_time)::INTEGER AS months_later,
       count(DISTINCT o.customer_id) AS customers,
       count(DISTINCT o.customer_id) / any_value(n.customers) AS share,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM o JOIN f ON o.customer_id = f.customer_id JOIN n ON f.first = n.first
GROUP BY 1, 2
"""
COURIER_PEAK_LOAD_SQL = """
WITH trips AS (SELECT d.delivery_id, d.courier_id, o.order_time AS a, d.actual_time AS b
               FROM deliveries d JOIN (SELECT DISTINCT order_id, order_time FROM food_orders) o ON d.order_id = o.order_id
               WHERE d.actual_time > o.order_time),
     loads AS (SELECT s.courier_id, s.a AS moment, count(DISTINCT x.delivery_id) AS load
               FROM trips s JOIN trips x ON s.courier_id = x.courier_id AND x.a <= s.a AND x.b > s.a GROUP BY 1, 2),
     peaks AS (SELECT courier_id, max(load) AS load, arg_min(moment, (-load, moment)) AS moment FROM loads GROUP BY 1),
     -- Time not yet covered by the courier's earlier deliveries.
     fresh AS (SELECT courier_id, a, b, max(b) OVER (PARTITION BY courier_id ORDER BY a, b, delivery_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM trips),
     busy AS (SELECT courier_id, count(*) AS n,
                     sum(greatest(0, date_diff('microsecond', greatest(a, coalesce(busy_until, a)), b))) AS us FROM fresh GROUP BY 1)
SELECT c.courier_id, coalesce(busy.n, 0) AS delivery_count, coalesce(peaks.load, 0) AS peak_load,
       peaks.moment AS peak_start, coalesce(busy.us // 60000000, 0)::BIGINT AS busy_minutes
FROM couriers c LEFT JOIN peaks ON c.courier_id = peaks.courier_id LEFT JOIN busy ON c.courier_id = busy.courier_id
"""
RESTAURANT_REVIEWS_SQL = """
WITH served AS (SELECT DISTINCT i.order_id, d.restaurant_id
                FROM order_items i JOIN dishes d ON i.dish_id = d.dish_id),
     v AS (SELECT s.restaurant_id, count(*) AS n, avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean
           FROM reviews JOIN served s ON reviews.order_id = s.order_id GROUP BY 1)
SELECT r.restaurant_id, r.name, r.rating, coalesce(v.n, 0)::BIGINT AS review_count,
       v.mean AS avg_review_rating
FROM restaurants r LEFT JOIN v ON r.restaurant_id = v.restaurant_id
"""
DISHES_ORDERED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, dish_id FROM order_items),
     n AS (SELECT dish_id, count(*) AS orders FROM l GROUP BY dish_id),
     p AS (SELECT a.dish_id, b.dish_id AS other_dish_id, count(*) AS orders_together
           FROM l a JOIN l b ON a.order_id = b.order_id AND a.dish_id <> b.dish_id GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY dish_id
                                        ORDER BY orders_together DESC, other_dish_id)::INTEGER AS place FROM p)
SELECT r.dish_id, r.place, r.other_dish_id, r.orders_together, r.orders_together / n.orders AS share
FROM r JOIN n ON r.dish_id = n.dish_id WHERE r.place <= 5
"""
RESTAURANT_MONTHLY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_time FROM food_orders
           WHERE order_time >= TIMESTAMP '2025-06-30 23:59:59'),
     l AS (SELECT *, coalesce(quantity, 1) AS q FROM (SELECT DISTINCT * FROM order_items))
SELECT strftime(o.order_time, '%Y-%m') AS month, d.restaurant_id, r.name AS restaurant_name,
       count(DISTINCT l.order_id)::BIGINT AS order_count, count(*)::BIGINT AS line_count,
       sum(l.q)::BIGINT AS total_quantity,
       CAST(sum(l.q * l.price_at_order) AS DECIMAL(31,2)) AS line_revenue
FROM l JOIN o ON l.order_id = o.order_id
       JOIN dishes d ON l.dish_id = d.dish_id AND d.restaurant_id IS NOT NULL
       LEFT JOIN restaurants r ON d.restaurant_id = r.restaurant_id
GROUP BY 1, 2, 3
ORDER BY 1, line_revenue DESC NULLS LAST, 2
"""
