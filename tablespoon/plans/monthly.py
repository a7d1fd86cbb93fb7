"""Orders, their lines and deliveries stored by the month in which the order was placed.

An index beside each snapshot names the folders that hold every table. An update writes only its own
months and an index that points to the others where they are, so its cost follows the change
and not the history. Nothing is overwritten: older snapshots stay readable, and a run that
stopped halfway has changed none of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.operators import intake
from tablespoon.operators.common import unique_requests
from tablespoon.schema import CORE_TABLES, spec
from tablespoon.sources.concurrent import run_all
from tablespoon.sources.key_marks import KEY_MARKS, KEYED_TABLES, last_keys, stored_marks
from tablespoon.sources.snapshot import write_result, write_table
from tablespoon.sources.tables import Tables, empty_table, table_exists, table_path

MONTHLY_TABLES = ("food_orders", "order_items", "deliveries")
MONTH_INDEX = "month_index"
# Orders without a time, and lines and deliveries of unknown orders. Sorts after every month.
NO_MONTH = "none"
_INDEX_COLUMNS = "table_name string, month string, path string"


def _with_month(t: Tables, name: str) -> DataFrame:
    month = F.coalesce(F.date_format("order_time", "yyyy-MM"), F.lit(NO_MONTH)).alias("month")
    if name == "food_orders":
        return t.food_orders.select("*", month)
    months = t.food_orders.select("order_id", month).groupBy("order_id").agg(F.max("month").alias("month"))
    return t[name].join(months, "order_id", "left").na.fill(NO_MONTH, ["month"])


def _write_months(t: Tables, dest: str, months: Iterable[str] | None = None) -> list[tuple[str, str, str]]:
    """Write the monthly tables, or only their given ``months``; returns the index rows of what was written."""

    def write_one(name: str) -> list[tuple[str, str, str]]:
        rows = _with_month(t, name)
        if months is not None:
            rows = rows.where(F.col("month").isin(*months))
        path = table_path(dest, name)
        # Rebalancing gives each month few files and still splits a month too large for one task.
        rows.select(*spec(name).columns, "month").hint("rebalance", "month").write.partitionBy("month").parquet(path)
        # One row per month. A schema is given, as an empty table has no files to read it from.
        written = t.spark.read.schema("order_id long, month string").parquet(path).select("month").distinct()
        return [(name, r["month"], f"{path}/month={r['month']}") for r in written.collect()]

    return [row for rows in run_all([lambda n=n: write_one(n) for n in MONTHLY_TABLES]) for row in rows]


def _write_index(spark: SparkSession, dest: str, entries: list[tuple], marks: dict[str, int]) -> None:
    write_table(spark.createDataFrame(list(marks.items()), "table_name string, last_key long"), dest, KEY_MARKS)
    write_table(spark.createDataFrame(entries, _INDEX_COLUMNS), dest, MONTH_INDEX)


def _index(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    return [tuple(row) for row in spark.read.parquet(table_path(folder, MONTH_INDEX)).collect()]


def save_by_month(t: Tables, dest: str) -> None:
    """Write the core tables of ``t`` to the new folder ``dest``, the order tables by month."""
    others = [name for name in CORE_TABLES if name not in MONTHLY_TABLES]
    run_all([lambda n=n: write_table(t[n], dest, n) for n in others])
    entries = [(name, "", table_path(dest, name)) for name in others] + _write_months(t, dest)
    _write_index(t.spark, dest, entries, stored_marks(t.spark, t.folder) | last_keys(t, KEYED_TABLES))


def read_by_month(spark: SparkSession, folder: str, since: datetime | None = None) -> Tables:
    """The bundle in ``folder``; with ``since``, orders of earlier months are not read.

    A report over a time window gives the same result on such a bundle, as long as the window
    does not begin before ``since``.
    """
    paths = defaultdict(list)
    for name, month, path in _index(spark, folder):
        if not month or since is None or month >= since.strftime("%Y-%m"):
            paths[name].append(path)
    frames = {
        name: spark.read.schema(spec(name).schema).parquet(*paths[name]) if paths[name] else empty_table(spark, name)
        for name in CORE_TABLES
    }
    return Tables(spark, frames, folder)


def replace_months(t: Tables, source: str, dest: str, months: Iterable[str]) -> None:
    """Write ``months`` of the changed bundle ``t`` to ``dest``; all else stays as in ``source``.

    ``months`` must hold every month that a changed, added or removed order was or is in.
    """
    months = list(months)
    left = [e for e in _index(t.spark, source) if e[0] not in MONTHLY_TABLES or e[1] not in months]
    entries = left + _write_months(t, dest, months)
    _write_index(t.spark, dest, entries, stored_marks(t.spark, source) | last_keys(t, MONTHLY_TABLES[::2]))


def take_in_orders(spark: SparkSession, source: str, requests: DataFrame, dest: str) -> DataFrame:
    """Turn ``requests`` into orders of a new snapshot in ``dest`` without reading the order history.

    Only the new rows are written, into folders of their months. Requests that an earlier run
    on this line of snapshots has handled are skipped. Returns the outcome of each request.
    """
    t = read_by_month(spark, source)
    t = t.replace(**{name: empty_table(spark, name) for name in MONTHLY_TABLES})
    order_base, delivery_base = intake.key_bases(t)
    handled = None
    if table_exists(spark, source, intake.HANDLED):
        handled = spark.read.parquet(table_path(source, intake.HANDLED))
    outcome = intake.evaluate_order_requests(t, requests, order_base, handled)
    outcome = write_result(spark, outcome, dest, "outcome")
    unique = unique_requests(requests)
    new = intake.append_accepted(
        t, outcome, intake.request_heads(unique), intake.request_lines(unique), "request_id", order_base, delivery_base
    )
    entries = _index(spark, source) + _write_months(new, dest)
    _write_index(spark, dest, entries, stored_marks(spark, source) | last_keys(new, MONTHLY_TABLES[::2]))
    write_table(outcome if handled is None else handled.unionByName(outcome), dest, intake.HANDLED)
    return outcome


def months_written(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and month of a snapshot: its rows, and those that this snapshot's own run wrote."""
    parts = [
        spark.read.schema(spec(name).schema).parquet(path)
        .agg(F.count("*").alias("n"))
        .select(F.lit(name).alias("table_name"), F.lit(month).alias("month"), "n", F.lit(path.startswith(folder)).alias("own"))
        for name, month, path in _index(spark, folder)
        if name in MONTHLY_TABLES
    ]
    rows = run_all([part.first for part in parts])
    counted = spark.createDataFrame(rows, "table_name string, month string, n long, own boolean")
    return counted.groupBy("table_name", "month").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("own"), F.col("n"))), F.lit(0)).alias("rows_written")
    )
