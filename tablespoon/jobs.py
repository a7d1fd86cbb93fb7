"""One entry point per job: each takes a session and the folder holding the raw
tables, and returns the job's result as a DataFrame.

Read-only jobs return a lazy DataFrame. Jobs that write (snapshots, CSV files,
streams) do their writing under a fresh folder below ``spark.checkpoint.dir``
before they return, and return the outcome table read back from what they wrote.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.operators import (
    analytical,
    changes,
    dashboard,
    deletes,
    detailed,
    duplicates,
    inserts,
    insights,
    intake,
    lookups,
    quality,
    seed,
    statistical,
)
from tablespoon.operators.common import unique_requests
from tablespoon.plans import constraints, daily_totals, database_changes, ingest, monthly, nightly
from tablespoon.plans import report_pack as reports
from tablespoon.schema import CORE_TABLES, EDITABLE_TABLES
from tablespoon.session import new_run_folder
from tablespoon.sources import csv_export
from tablespoon.sources.concurrent import run_all
from tablespoon.sources.snapshot import write_result, write_snapshot, write_table
from tablespoon.sources.tables import Tables, table_exists, table_path
from tablespoon.streaming import intake as stream_intake
from tablespoon.streaming import live, order_board, overdue
from tablespoon.streaming import sinks as sink_io


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


# Statistical reports.
def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.total_customers(_tables(spark, folder))


def total_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.total_restaurants(_tables(spark, folder))


def total_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.total_couriers(_tables(spark, folder))


def total_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.total_dishes(_tables(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.total_orders(_tables(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.orders_by_status(_tables(spark, folder))


def orders_last_30_days(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.orders_last_30_days(_tables(spark, folder))


def popular_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.popular_dishes(_tables(spark, folder))


def restaurant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.restaurant_ratings(_tables(spark, folder))


def revenue_last_30_days(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.revenue_last_30_days(_tables(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.average_order_value(_tables(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.customer_retention(_tables(spark, folder))


def approx_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return statistical.approx_customer_retention(_tables(spark, folder))


# Detailed reports.
def customers_list(spark: SparkSession, folder: str) -> DataFrame:
    return detailed.customers_list(_tables(spark, folder))


def orders_detailed(spark: SparkSession, folder: str) -> DataFrame:
    return detailed.orders_detailed(_tables(spark, folder))


def deliveries_info(spark: SparkSession, folder: str) -> DataFrame:
    return detailed.deliveries_info(_tables(spark, folder))


def order_items_detailed(spark: SparkSession, folder: str) -> DataFrame:
    return detailed.order_items_detailed(_tables(spark, folder))


def restaurants_detailed(spark: SparkSession, folder: str) -> DataFrame:
    return detailed.restaurants_detailed(_tables(spark, folder))


def couriers_detailed(spark: SparkSession, folder: str) -> DataFrame:
    return detailed.couriers_detailed(_tables(spark, folder))


# Analytical reports.
def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytical.sales_trend(_tables(spark, folder))


def customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return analytical.customer_behavior(_tables(spark, folder))


def dish_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return analytical.dish_popularity(_tables(spark, folder))


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytical.delivery_performance(_tables(spark, folder))


def time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return analytical.time_analysis(_tables(spark, folder))


# Dashboard reports and chart data.
def today_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.today_stats(_tables(spark, folder))


def weekly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.weekly_comparison(_tables(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_customers(_tables(spark, folder))


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.recent_orders(_tables(spark, folder))


def system_health(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.system_health(_tables(spark, folder))


def orders_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.orders_statistics(_tables(spark, folder))


def top_dishes_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_dishes_by_quantity(_tables(spark, folder))


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.status_share(_tables(spark, folder))


def rating_bands(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rating_bands(_tables(spark, folder))


# Lookups. The batch forms answer every id of the parent table at once.
def dishes_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.dishes_by_restaurant(t, t.restaurants.select("restaurant_id"))


def orders_with_details(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.orders_with_details(_tables(spark, folder))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.order_details(t, t.food_orders.select("order_id"))


def order_lines_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.order_lines_lookup(t, t.food_orders.select("order_id"))


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.customer_orders(t, t.customers.select("customer_id"))


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.display_labels(_tables(spark, folder))


def period_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Customer analysis over the last calendar month before the default as_of."""
    return lookups.period_analysis(_tables(spark, folder), kind="customers", period="month")


# Cleaning and data quality.
def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_customers(_tables(spark, folder))


def validate_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_restaurants(_tables(spark, folder))


def validate_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_dishes(_tables(spark, folder))


def validate_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_couriers(_tables(spark, folder))


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_orders(_tables(spark, folder))


def validate_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_order_requests(_tables(spark, folder))


def normalize_cooking_time(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_cooking_time(_tables(spark, folder))


def audit_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_unique_keys(_tables(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_foreign_keys(_tables(spark, folder))


def audit_schema(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_schema(_tables(spark, folder))


def audit_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_orders(_tables(spark, folder))


# Writes. Each run writes under its own new folder and returns its outcome read back.
def _run(spark: SparkSession, label: str) -> str:
    return new_run_folder(spark, label)


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of violations; the summary and the offending rows of each check are written."""
    t = _tables(spark, folder)
    out = _run(spark, "data_quality_audit")
    writes = [
        lambda rows=rows, name=name: write_table(rows, f"{out}/offending", name.replace("/", "__"))
        for name, rows in quality.offending_rows(t).items()
    ]
    summary = [lambda: write_table(quality.data_quality_audit(t), out, "summary")]
    run_all(summary + writes)
    return spark.read.parquet(table_path(out, "summary"))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the core tables down to rows that a relational schema accepts; the rest is quarantined."""
    out = _run(spark, "enforce_constraints")
    return write_result(spark, constraints.enforce_constraints(_tables(spark, folder), out), out, "load_counts")


def nightly_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the day's edits, deletions, requests and baskets, then write all reports."""
    out = _run(spark, "nightly_update")
    return write_result(spark, nightly.nightly_update(spark, folder, out), out, "row_counts")


def refresh_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per day and status after the nightly changes; only touched days are recounted."""
    out = _run(spark, "refresh_daily_totals")
    return write_result(spark, daily_totals.refresh_daily_totals(spark, folder, out), out, "refreshed")


def export_database_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes that bring the service's database up to the nightly changes."""
    out = _run(spark, "export_database_changes")
    return write_result(spark, database_changes.export_database_changes(spark, folder, out), out, "change_counts")


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fold customers with the same phone number into one; the removed records are kept aside."""
    t = _tables(spark, folder)
    out = _run(spark, "merge_duplicate_customers")
    removed = write_result(spark, duplicates.removed_customers(t.customers), out, "removed_customers")
    write_snapshot(duplicates.with_kept_customers(t, removed), f"{out}/snapshot", ("customers", *duplicates.MOVED))
    return write_result(spark, duplicates.count_moves(t, removed), out, "moves")


def monthly_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders by month, then take in the request feed; rows per month, and those the intake wrote."""
    t = _tables(spark, folder)
    out = _run(spark, "monthly_order_intake")
    monthly.save_by_month(t, f"{out}/before")
    monthly.take_in_orders(spark, f"{out}/before", t.order_requests, f"{out}/after")
    return monthly.months_written(spark, f"{out}/after")


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(spark, "ingest")
    counts = ingest.ingest_raw_tables(spark, folder, f"{out}/snapshot")
    return write_result(spark, counts, out, "ingest_counts")


def bootstrap_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(spark, "bootstrap")
    return write_result(spark, ingest.bootstrap_snapshot(spark, folder, out), out, "row_counts")


def seed_reference_data(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    out = _run(spark, "seed")
    outcome, new = seed.seed_reference_data(t)
    stored = write_result(spark, outcome, out, "rows_added")
    write_snapshot(new, f"{out}/snapshot", seed.SEEDED_TABLES)
    return stored


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(spark, "report_pack")
    counts = reports.write_report_pack(_tables(spark, folder), out, pack="full")
    return write_result(spark, counts, out, "report_counts")


def analysis_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Order, customer and delivery analysis for three periods, as tables and CSV files."""
    out = _run(spark, "analysis_pack")
    return write_result(spark, reports.write_analysis_pack(_tables(spark, folder), out), out, "analysis_counts")


def export_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(spark, "export_orders_csv")
    report = detailed.orders_detailed(_tables(spark, folder))
    path = csv_export.write_csv(report, f"{out}/orders_detailed")
    return csv_export.read_csv_text(spark, path, report.columns)


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every request. The snapshot keeps it beside the tables, so a run on that
    snapshot creates no second order for a request."""
    t = _tables(spark, folder)
    out = _run(spark, "order_intake")
    order_base, delivery_base = intake.key_bases(t)
    handled = None
    if table_exists(spark, folder, intake.HANDLED):
        handled = spark.read.parquet(table_path(folder, intake.HANDLED))
    outcome = write_result(
        spark,
        intake.evaluate_order_requests(t, t.order_requests, order_base, handled),
        out,
        "outcome",
    )
    requests = unique_requests(t.order_requests)
    new = intake.append_accepted(
        t, outcome, intake.request_heads(requests), intake.request_lines(requests),
        "request_id", order_base, delivery_base,
    )
    write_snapshot(new, f"{out}/snapshot", ("food_orders", "order_items", "deliveries"))
    outcomes = outcome if handled is None else handled.unionByName(outcome)
    return write_result(spark, outcomes, f"{out}/snapshot", intake.HANDLED)


def cart_checkout(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    out = _run(spark, "cart_checkout")
    order_base, delivery_base = intake.key_bases(t)
    evaluated = write_result(
        spark, intake.evaluate_carts(t, t.cart_events, order_base), out, "evaluated"
    )
    new = intake.append_accepted(
        t, evaluated, intake.cart_heads(t.cart_events), intake.cart_lines(t.cart_events),
        "cart_id", order_base, delivery_base,
    )
    write_snapshot(new, f"{out}/snapshot", ("food_orders", "order_items", "deliveries"))
    return evaluated.select(*intake.CART_OUTCOME_COLUMNS)


def assign_couriers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return intake.assign_couriers(t, t.order_requests)


def resolve_carts(spark: SparkSession, folder: str) -> DataFrame:
    return intake.resolve_carts(_tables(spark, folder).cart_events)


def insert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Add the records that the insert feed asks for; one outcome row per request.

    Every table's requests are checked against the tables as they were before the run.
    """
    t = _tables(spark, folder)
    out = _run(spark, "insert_records")

    def check(table: str) -> tuple[str, DataFrame]:
        rows = inserts.requested_rows(t.record_inserts, table)
        return table, write_result(spark, inserts.check_inserts(t, table, rows), f"{out}/checked", table)

    outcome = inserts.unknown_tables(t.record_inserts)
    new = t
    for table, checked in run_all([lambda n=n: check(n) for n in CORE_TABLES]):
        new = inserts.with_accepted(new, table, checked)
        outcome = outcome.unionByName(
            inserts.insert_outcome(table, checked).withColumn("table_name", F.lit(table))
        )
    write_snapshot(new, f"{out}/snapshot", CORE_TABLES)
    return write_result(spark, outcome.withColumnRenamed("row_ref", "request_id"), out, "outcome")


def merge_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    out = _run(spark, "merge_record_changes")
    winners, quarantine, _ = changes.merge_record_changes(t)
    stored = write_result(spark, winners, out, "applied_changes")
    new = t.replace(
        **{name: changes.apply_winners(t[name], name, stored) for name in EDITABLE_TABLES}
    )
    run_all(
        [lambda: write_table(quarantine, out, "quarantine")]
        + [lambda n=n: write_table(new[n], f"{out}/snapshot", n) for n in EDITABLE_TABLES]
    )
    return stored


def _delete_job(spark, folder, label, operator, table, changed):
    t = _tables(spark, folder)
    out = _run(spark, label)
    requests = deletes.delete_requests(t, table).select("record_id")
    outcome, new = operator(t, requests, lambda rows: write_result(spark, rows, out, "outcome"))
    write_snapshot(new, f"{out}/snapshot", changed)
    return outcome


def delete_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _delete_job(
        spark, folder, "delete_orders", deletes.delete_orders, "food_orders",
        ("food_orders", "order_items", "deliveries", "reviews"),
    )


def delete_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return _delete_job(spark, folder, "delete_dishes", deletes.delete_dishes, "dishes", ("dishes",))


def delete_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return _delete_job(
        spark, folder, "delete_restaurants", deletes.delete_restaurants, "restaurants",
        ("restaurants", "dishes"),
    )


def delete_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _delete_job(
        spark, folder, "delete_customers", deletes.delete_customers, "customers", ("customers",)
    )


def delete_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return _delete_job(
        spark, folder, "delete_couriers", deletes.delete_couriers, "couriers", ("couriers",)
    )


def apply_record_deletes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    out = _run(spark, "apply_record_deletes")
    steps = itertools.count()
    outcome, new = deletes.apply_record_deletes(
        t,
        deletes.delete_requests(t),
        lambda rows: write_result(spark, rows, f"{out}/decided", f"step_{next(steps)}"),
    )
    stored = write_result(spark, outcome, out, "outcome")
    write_snapshot(new, f"{out}/snapshot", CORE_TABLES)
    return stored


def dependency_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deletes.dependency_counts(t, deletes.delete_requests(t))


# Streams. The jobs drain what the folder holds now (availableNow) and return the
# final state; in production the same queries run with a 30-second trigger.
def _drain(queries) -> None:
    for q in queries:
        q.awaitTermination()


def live_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    sinks = live.LiveSinks(_run(spark, "live_status_counts"))
    orders = sink_io.stream_table(spark, folder, "food_orders")
    _drain([live.start_status_counts(t, orders, sinks, available_now=True)])
    return live.current_status_counts(spark, sinks)


def live_top_dishes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    sinks = live.LiveSinks(_run(spark, "live_top_dishes"))
    items = sink_io.stream_table(spark, folder, "order_items")
    _drain([live.start_top_dishes(t, items, sinks, available_now=True)])
    return live.current_top_dishes(spark, t, sinks)


def live_cart_contents(spark: SparkSession, folder: str) -> DataFrame:
    sinks = live.LiveSinks(_run(spark, "live_cart_contents"))
    events = sink_io.stream_table(spark, folder, "cart_events")
    _drain([live.start_cart_contents(events, sinks, available_now=True)])
    return live.current_cart_contents(spark, sinks)


def live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    sinks = live.LiveSinks(_run(spark, "live_dashboard"))
    _drain(live.run_live_dashboard(spark, t, folder, sinks, available_now=True))
    return live.current_order_statistics(spark, t, sinks)


def live_order_board(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's current status, from the order stream and the edit log."""
    out = _run(spark, "live_order_board")
    orders, edits = (sink_io.stream_table(spark, folder, name) for name in ("food_orders", "record_changes"))
    _drain([order_board.start_order_board(orders, edits, f"{out}/board", f"{out}/checkpoint", available_now=True)])
    return order_board.current_order_board(spark, _tables(spark, folder).statuses, f"{out}/board")


def live_overdue_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries past their estimated time, from the delivery, order and edit streams."""
    out = _run(spark, "live_overdue_deliveries")
    feeds = [sink_io.stream_table(spark, folder, name) for name in ("deliveries", "food_orders", "record_changes")]
    _drain(overdue.start_overdue_deliveries(*feeds, out, available_now=True))
    return overdue.current_overdue_deliveries(spark, out)


def stream_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    root = _run(spark, "stream_order_intake")
    requests = sink_io.stream_table(spark, folder, "order_requests")
    _drain([stream_intake.start_order_intake(t, requests, root, available_now=True)])
    return stream_intake.intake_outcomes(spark, root)


# Further restaurant and courier analytics.
def restaurant_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.restaurant_monthly_revenue(_tables(spark, folder))


def courier_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.courier_delay_percentiles(_tables(spark, folder))


def restaurant_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return insights.restaurant_reviews(_tables(spark, folder))


def dishes_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    return insights.dishes_ordered_together(_tables(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_cohorts(_tables(spark, folder))


def courier_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    return insights.courier_peak_load(_tables(spark, folder))
