"""Folding customer records that share a phone number into one.

Records match when their phone numbers have the same digits, however they are written; the
trunk prefix 8 of an 11-digit number counts as the country code 7. The lowest customer_id of a
group stays, and the orders, requests and baskets of the others move to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablespoon.sources.tables import Tables

# Tables whose rows name a customer: the key counted when rows move, and the count's column.
MOVED = {
    "food_orders": ("order_id", "orders_moved"),
    "order_requests": ("request_id", "requests_moved"),
    "cart_events": ("cart_id", "carts_moved"),
}

# The same outcome from the raw tables, for DuckDB.
MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH numbers AS (
    SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM customers
), matched AS (
    SELECT customer_id,
           CASE WHEN length(digits) = 11 AND digits LIKE '8%' THEN '7' || substr(digits, 2)
                ELSE nullif(digits, '') END AS phone
    FROM numbers
), kept AS (
    SELECT customer_id,
           CASE WHEN phone IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY phone) END AS kept_id
    FROM matched
)
SELECT k.customer_id, k.kept_id,
       CASE WHEN kept_id = k.customer_id THEN 0 ELSE coalesce(o.n, 0) END::BIGINT AS orders_moved,
       CASE WHEN kept_id = k.customer_id THEN 0 ELSE coalesce(r.n, 0) END::BIGINT AS requests_moved,
       CASE WHEN kept_id = k.customer_id THEN 0 ELSE coalesce(c.n, 0) END::BIGINT AS carts_moved
FROM kept k
LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) n FROM food_orders GROUP BY 1) o USING (customer_id)
LEFT JOIN (SELECT customer_id, count(DISTINCT request_id) n FROM order_requests GROUP BY 1) r USING (customer_id)
LEFT JOIN (SELECT customer_id, count(DISTINCT cart_id) n FROM cart_events GROUP BY 1) c USING (customer_id)
"""


def phone_key(phone: str = "phone_number") -> Column:
    """The digits by which phone numbers match; NULL when there are none."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    trunk = (F.length(digits) == 11) & F.startswith(digits, F.lit("8"))
    return F.when(trunk, F.concat(F.lit("7"), F.substring(digits, 2, 10))).when(digits != "", digits)


def removed_customers(customers: DataFrame) -> DataFrame:
    """The customer records that give way to another, with the ``kept_id`` that they give way to."""
    keyed = customers.withColumn("_phone", phone_key())
    groups = (
        keyed.where("_phone is not null")
        .groupBy("_phone")
        .agg(F.min("customer_id").alias("kept_id"), F.count("*").alias("_records"))
        .where("_records > 1")
        .drop("_records")
    )
    return keyed.join(groups, "_phone").where("customer_id > kept_id").drop("_phone")


def count_moves(t: Tables, removed: DataFrame) -> DataFrame:
    """One row per customer: the record that stays, and how much moves to it from this one."""
    moves = removed.select("customer_id", "kept_id")

    def moved(table: str) -> DataFrame:
        key, count = MOVED[table]
        rows = t[table].select("customer_id", key).join(moves, "customer_id", "left_semi").distinct()
        return rows.groupBy("customer_id").agg(F.count("*").alias(count))

    joined = reduce(lambda df, table: df.join(moved(table), "customer_id", "left"), MOVED, moves)
    return t.customers.select("customer_id").join(joined, "customer_id", "left").select(
        "customer_id",
        F.coalesce("kept_id", "customer_id").alias("kept_id"),
        *(F.coalesce(count, F.lit(0)).cast("bigint").alias(count) for _, count in MOVED.values()),
    )


def with_kept_customers(t: Tables, removed: DataFrame) -> Tables:
    """The tables without the removed customers; rows that named one name the one that stays."""
    moves = removed.select("customer_id", "kept_id")

    def move(df: DataFrame) -> DataFrame:
        kept = F.coalesce("kept_id", "customer_id")
        return df.join(moves, "customer_id", "left").withColumn("customer_id", kept).select(*df.columns)

    return t.replace(
        customers=t.customers.join(moves, "customer_id", "left_anti").select(*t.customers.columns),
        **{table: move(t[table]) for table in MOVED},
    )
