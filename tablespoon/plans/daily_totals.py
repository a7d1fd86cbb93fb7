"""Order totals per day, kept beside the snapshot and refreshed after each nightly run.

Four small tables are kept: orders and revenue per day and status, ordered quantity per day and
dish, delivered orders per day, and per day a sketch of the customers who ordered. Sketches of any days
can be merged, so distinct customers of any span are counted without reading an order. A refresh recounts only the days on which the run added, changed or
removed an order, and takes all other days over. The dashboard's summary and its top dishes are
then read from these tables instead of the whole history.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.functions.expressions import date_lit, line_quantity
from tablespoon.operators.common import unique_lines, unique_orders
from tablespoon.operators.dashboard import summarise_orders, top_dishes_from_quantities
from tablespoon.plans.nightly import update_tables
from tablespoon.sources.snapshot import write_result
from tablespoon.sources.tables import Tables, table_exists, table_path

DAILY_TABLES = ("daily_orders", "daily_dishes", "daily_deliveries")
DAILY_CUSTOMERS = "daily_customers"
# A sketch of 2^14 registers errs by about 0.8%.
LOG_REGISTERS = 14


def _on(df: DataFrame, days: DataFrame | None, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` on the given ``days``, null being a day of its own."""
    if days is None:
        return df
    return df.join(days.select(F.col("day").alias("_day")), F.col("day").eqNullSafe(F.col("_day")), how)


def count_days(t: Tables, days: DataFrame | None = None) -> dict[str, DataFrame]:
    """The daily tables, counted from ``t`` for all days or only for ``days``.

    Orders and lines belong to the day of the order's time, deliveries to that of their own. Lines of unknown
    orders and orders without a time have a null day.
    """
    orders = unique_orders(t.food_orders, t).withColumn("day", F.to_date("order_time"))
    lines = unique_lines(t.order_items, t)
    placed = orders.select("order_id", "day")
    if days is None or not days.where("day is null").isEmpty():
        lines = _on(lines.join(placed, "order_id", "left"), days)
    else:
        lines = lines.join(_on(placed, days), "order_id")
    delivered = t.deliveries.where("delivery_time is not null").withColumn("day", F.to_date("delivery_time"))
    return {
        "daily_orders": _on(orders, days)
        .groupBy("day", "status_id")
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")),
        "daily_dishes": lines.groupBy("day", "dish_id").agg(F.sum(line_quantity()).cast("long").alias("total_quantity")),
        DAILY_CUSTOMERS: _on(orders, days)
        .groupBy("day")
        .agg(F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("customers")),
        "daily_deliveries": _on(delivered, days).groupBy("day").agg(F.count("*").alias("delivered_count")),
    }


def touched_days(before: Tables, after: Tables, run: str) -> DataFrame:
    """Days with an order or delivery that the nightly run in folder ``run`` added, changed or removed."""
    spark = before.spark
    edits = spark.read.parquet(table_path(run, "applied_changes"))
    deletions = spark.read.parquet(table_path(run, "deletion_outcomes")).where("ok")
    new = [spark.read.parquet(table_path(run, n)).where("ok").select("order_id") for n in ("request_outcomes", "basket_outcomes")]

    def named(table: str, key: str) -> DataFrame:
        rows = edits.select("table_name", "record_id").union(deletions.select("table_name", "record_id"))
        return rows.where(F.col("table_name") == table).select(F.col("record_id").alias(key))

    orders = reduce(DataFrame.union, new, named("food_orders", "order_id")).distinct()
    deliveries = named("deliveries", "delivery_id").distinct()
    order_days = reduce(DataFrame.union, (t.food_orders.select("order_id", F.to_date("order_time").alias("day")) for t in (before, after)))
    # An id that neither side knows may have been that of lines without an order, which have a null day.
    found = [orders.join(order_days, "order_id", "left").select("day")]
    for t in (before, after):
        times = t.deliveries.select("delivery_id", "order_id", F.to_date("delivery_time").alias("day"))
        found += [times.join(ids, ids.columns[0], "left_semi").select("day") for ids in (orders, deliveries)]
    return reduce(DataFrame.union, found).distinct()


def refresh_daily_totals(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Apply the nightly changes to ``source`` and bring its daily tables up to date in ``dest``/snapshot.

    If ``source`` has no daily tables yet, they are first counted from its orders. Returns the
    refreshed totals per day and status, with ``changed`` where a row is new or differs.
    """
    before, _, after = update_tables(spark, source, dest)
    names = (*DAILY_TABLES, DAILY_CUSTOMERS)
    if all(table_exists(spark, source, name) for name in names):
        kept = {name: spark.read.parquet(table_path(source, name)) for name in names}
    else:
        kept = {name: write_result(spark, df, f"{dest}/ingested", name) for name, df in count_days(before).items()}
    days = write_result(spark, touched_days(before, after, dest), dest, "touched_days")
    fresh = {
        name: write_result(spark, _on(kept[name], days, "left_anti").unionByName(df), f"{dest}/snapshot", name)
        for name, df in count_days(after, days).items()
    }
    old = kept["daily_orders"].alias("old")
    new = fresh["daily_orders"].alias("new")
    same_row = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("day", "status_id")]
    same_values = F.col("new.order_count").eqNullSafe(F.col("old.order_count")) & F.col("new.revenue").eqNullSafe(F.col("old.revenue"))
    return new.join(old, same_row, "left").select("new.*", (~same_values).alias("changed"))


def orders_statistics_from_totals(t: Tables, folder: str) -> DataFrame:
    """The dashboard's order summary, from the daily tables in ``folder``."""
    orders, deliveries = (t.spark.read.parquet(table_path(folder, n)) for n in ("daily_orders", "daily_deliveries"))
    return summarise_orders(
        t, orders.groupBy("status_id").agg(F.sum("order_count").alias("n")), deliveries.agg(F.sum("delivered_count").alias("n"))
    )


def top_dishes_from_totals(t: Tables, folder: str, k: int = 5) -> DataFrame:
    """The dishes with the largest ordered quantity, from the daily tables in ``folder``."""
    dishes = t.spark.read.parquet(table_path(folder, "daily_dishes"))
    quantities = dishes.groupBy("dish_id").agg(F.sum("total_quantity").alias("total_quantity"))
    return top_dishes_from_quantities(t, quantities, k).orderBy(F.desc("total_quantity"), "dish_id")


def customers_from_totals(t: Tables, folder: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """About how many distinct customers ordered from day ``first`` to day ``last``, both included.

    Merges one sketch per day. Without bounds, all days count, and orders without a time too.
    """
    days = t.spark.read.parquet(table_path(folder, DAILY_CUSTOMERS))
    if first is not None:
        days = days.where(F.col("day") >= date_lit(first))
    if last is not None:
        days = days.where(F.col("day") <= date_lit(last))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
