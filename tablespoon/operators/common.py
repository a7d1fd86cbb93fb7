"""De-duplication rules shared by the operators.

The raw export repeats some rows exactly. Orders: rows with the same order_id are
copies, so one row per order_id is kept; the shuffle this needs is hash-partitioned
by order_id and is reused by later joins on order_id. Order lines have no such key:
a second line for the same (order, dish) with another quantity is a real line, so
only rows equal in every column collapse.

Most rows have no copy, so hashing them all to find the few costs a task more memory than
sorting them, and a sort can spill. Lines are therefore sorted within their partition, where
copies become neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.functions.expressions import line_quantity
from tablespoon.sources.tables import Tables


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value, for tables whose rows with equal keys are copies.

    Copies are equal in every column, so the max of each column returns the row
    itself; unlike ``first`` it is deterministic when a lost partition is recomputed.
    The rows come out partitioned and sorted by ``key``.
    """
    copy = Window.partitionBy(key).orderBy(key)
    copies = copy.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        df.select(
            *[F.col(c) if c == key else F.max(c).over(copies).alias(c) for c in df.columns],
            F.row_number().over(copy).alias("_copy"),
        )
        .where("_copy = 1")
        .drop("_copy")
    )


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """Rows with exact copies collapsed, partitioned and sorted by ``key``.

    A later join on ``key`` needs no further shuffle or sort.
    """
    columns = [key, *(c for c in df.columns if c != key)]
    copies = Window.partitionBy(*columns).orderBy(key)
    return df.repartition(key).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def unique_orders(orders: DataFrame, t: Tables | None = None) -> DataFrame:
    """Orders once each; a no-op when the bundle's food_orders holds no copies."""
    if t is not None and t.is_clean("food_orders"):
        return orders
    return one_row_per_key(orders, "order_id")


def unique_requests(requests: DataFrame) -> DataFrame:
    """Order requests once each. A resend repeats its request exactly, so removing
    exact copies leaves one row per request_id, with a hash aggregate (the max of
    the items array would need a sort-based one)."""
    return requests.distinct()


def unique_lines(items: DataFrame, t: Tables | None = None) -> DataFrame:
    """Order lines with exact copies collapsed; a no-op for a clean order_items."""
    if t is not None and t.is_clean("order_items"):
        return items
    return without_copies(items, "order_id")


def line_totals_per_order(items: DataFrame, t: Tables | None = None) -> DataFrame:
    """items_count and total_quantity per order_id, exact repeated lines once.

    Lines with copies have to be sorted by order anyway. Their totals are then read off the
    sorted rows, so no task holds a hash table of its orders.
    """
    lines = unique_lines(items, t)
    if t is not None and t.is_clean("order_items"):
        return lines.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("items_count"),
            F.sum(line_quantity()).cast("bigint").alias("total_quantity"),
        )
    # The order that the copies were found in, so that no second sort is needed.
    line = Window.partitionBy("order_id").orderBy(*(c for c in lines.columns if c != "order_id"))
    order = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        lines.select(
            "order_id",
            F.count(F.lit(1)).over(order).alias("items_count"),
            F.sum(line_quantity()).over(order).cast("bigint").alias("total_quantity"),
            F.row_number().over(line).alias("_line"),
        )
        .where("_line = 1")
        .drop("_line")
    )


def first_rows(rows: DataFrame, keys: list[list[str]], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``_place`` of every row that loads when rows come in that order and one is
    refused if a loaded row has its value of any key. A key with a null clashes with nothing.

    A row that comes first for all its keys is sure to load, and rows that share a key with it
    are sure not to. Settling both and looking again at the rest gives the same result as
    loading one by one, in a few passes over ever fewer rows. ``keep`` stores each pass.
    """
    columns = list(dict.fromkeys(c for key in keys for c in key))
    left = keep(rows.select("_place", *columns))
    loaded = left.select("_place").limit(0)
    while not left.isEmpty():
        ranked, first = left, F.lit(True)
        for i, key in enumerate(keys):
            firsts = left.dropna(subset=key).groupBy(*key).agg(F.min("_place").alias(f"_first_{i}"))
            ranked = ranked.join(firsts, key, "left")
            first = first & F.coalesce(F.col("_place") == F.col(f"_first_{i}"), F.lit(True))
        fresh = keep(ranked.where(first).select("_place", *columns))
        loaded = loaded.unionAll(fresh.select("_place"))
        for key in (["_place"], *keys):
            left = left.join(fresh.select(*key), key, "left_anti")
        left = keep(left)
    return loaded
