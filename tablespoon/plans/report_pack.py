"""Named report packs computed at one fixed moment and written as tables and CSV."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablespoon.functions.expressions import as_of_datetime
from tablespoon.operators import analytical, dashboard, detailed, statistical
from tablespoon.operators.common import unique_lines, unique_orders
from tablespoon.operators.lookups import KINDS, PERIODS, period_analysis
from tablespoon.sources.concurrent import run_all
from tablespoon.sources.csv_export import write_csv
from tablespoon.sources.snapshot import write_result, write_table
from tablespoon.sources.tables import Tables

Report = Callable[[Tables, datetime], DataFrame]

STATISTICAL: dict[str, Report] = {
    "total_customers": lambda t, a: statistical.total_customers(t),
    "total_restaurants": lambda t, a: statistical.total_restaurants(t),
    "total_couriers": lambda t, a: statistical.total_couriers(t),
    "total_dishes": lambda t, a: statistical.total_dishes(t),
    "total_orders": lambda t, a: statistical.total_orders(t),
    "orders_by_status": lambda t, a: statistical.orders_by_status(t),
    "orders_last_30_days": statistical.orders_last_30_days,
    "popular_dishes": lambda t, a: statistical.popular_dishes(t),
    "restaurant_ratings": lambda t, a: statistical.restaurant_ratings(t),
    "revenue_last_30_days": statistical.revenue_last_30_days,
    "average_order_value": statistical.average_order_value,
    "customer_retention": statistical.customer_retention,
}
DETAILED: dict[str, Report] = {
    "customers_list": lambda t, a: detailed.customers_list(t),
    "orders_detailed": lambda t, a: detailed.orders_detailed(t),
    "deliveries_info": lambda t, a: detailed.deliveries_info(t),
    "order_items_detailed": lambda t, a: detailed.order_items_detailed(t),
    "restaurants_detailed": lambda t, a: detailed.restaurants_detailed(t),
    "couriers_detailed": lambda t, a: detailed.couriers_detailed(t),
}
ANALYTICAL: dict[str, Report] = {
    "sales_trend": analytical.sales_trend,
    "customer_behavior": analytical.customer_behavior,
    "dish_popularity": lambda t, a: analytical.dish_popularity(t),
    "delivery_performance": lambda t, a: analytical.delivery_performance(t),
    "time_analysis": lambda t, a: analytical.time_analysis(t),
}
DASHBOARD: dict[str, Report] = {
    "today_stats": dashboard.today_stats,
    "weekly_comparison": dashboard.weekly_comparison,
    "top_customers": dashboard.top_customers,
    "recent_orders": lambda t, a: dashboard.recent_orders(t),
    "system_health": lambda t, a: dashboard.system_health(t),
}
PACKS: dict[str, dict[str, Report]] = {
    "statistical": STATISTICAL,
    "detailed": DETAILED,
    "full": {**STATISTICAL, **DETAILED, **ANALYTICAL, **DASHBOARD},
}


def report_pack(t: Tables, pack: str = "full", as_of: str | datetime | None = None) -> dict[str, DataFrame]:
    """The pack's reports as lazy DataFrames, all for the same ``as_of``."""
    if pack not in PACKS:
        raise ValueError(f"pack must be one of {sorted(PACKS)}, not {pack!r}")
    moment = as_of_datetime(as_of)
    return {name: report(t, moment) for name, report in PACKS[pack].items()}


def deduplicate_once(t: Tables, folder: str) -> Tables:
    """Write orders and order lines once without their copies and mark them clean,
    so the pack's reports skip their own de-duplication shuffles. Clean ones are read where they are."""
    unique = {"food_orders": unique_orders, "order_items": unique_lines}
    written = {n: write_result(t.spark, once(t[n]), folder, n) for n, once in unique.items() if not t.is_clean(n)}
    return t.replace(**written).mark_clean(*unique)


def write_report(df: DataFrame, dest: str, name: str) -> DataFrame:
    """Write one report as a Parquet table and a CSV file, in its own order; returns it read back.

    The report is computed and sorted once and held on the executors' disks. Table and CSV are written
    from there, partition by partition, so neither needs another sort.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        table = write_table(held, f"{dest}/tables", name)
        write_csv(held, f"{dest}/csv/{name}")
    finally:
        held.unpersist()
    return df.sparkSession.read.parquet(table)


def write_report_pack(
    t: Tables, dest: str, pack: str = "full", as_of: str | datetime | None = None
) -> DataFrame:
    """Write each report as a Parquet table and a CSV file; returns rows per report."""
    spark = t.spark
    t = deduplicate_once(t, f"{dest}/conformed")
    reports = report_pack(t, pack, as_of)
    rows = run_all([lambda n=n, df=df: (n, write_report(df, dest, n).count()) for n, df in reports.items()])
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def write_analysis_pack(t: Tables, dest: str, as_of: str | datetime | None = None) -> DataFrame:
    """Write every kind of period analysis for every period, all at one moment.

    Returns per analysis and period its rows and what they add up to: deliveries for the
    delivery analysis, orders for the others.
    """
    moment = as_of_datetime(as_of)

    def write_one(kind: str, period: str) -> tuple[str, str, int, int]:
        report = write_report(period_analysis(t, kind, period, moment), dest, f"{kind}_{period}")
        counted = "total_deliveries" if kind == "deliveries" else "total_orders"
        rows, total = report.agg(F.count("*"), F.sum(counted)).first()
        return kind, period, rows, int(total or 0)

    rows = run_all([lambda k=k, p=p: write_one(k, p) for k in KINDS for p in PERIODS])
    return t.spark.createDataFrame(rows, "analysis string, period string, row_count bigint, total bigint")
