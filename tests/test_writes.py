"""Laws of the write jobs, on hand-made bundles and on the small tables.

All names, phones and amounts are made up for the tests.
"""

import os
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablespoon import jobs
from tablespoon.operators import  quality, seed
from tablespoon.schema import CORE_TABLES, SPECS
from tablespoon.session import new_run_folder
from tablespoon.sources.snapshot import write_snapshot
from tablespoon.sources.tables import Tables
from .tables import bundle

T0 = datetime(2026, 6, 29, 10)


def item(dish, qty, price=None):
    return {"dish_id": dish, "quantity": qty, "price": None if price is None else Decimal(price)}


def intake_bundle(spark, requests):
    return bundle(
        spark,
        customers=[(1, "+7", "Анна", "Тест", None)],
        dishes=[(10, 1, "Суп", None, "10", True), (11, 1, "Хлеб", None, "5", True)],
        couriers=[(3, "+7", "Глеб", "Тест", "А1", None, None, True),
                  (2, "+8", "Дина", "Тест", "В2", None, None, True)],
        food_orders=[(50, 1, 5, T0, Decimal("1.00"))],
        deliveries=[(70, 50, 3, None, None, None, None)],
        order_requests=requests,
    )


def test_seed_is_idempotent(spark, tmp_path):
    t = bundle(spark, restaurants=[(4, "R", "a", None, None, None)], dishes=[(3, 4, "A", None, "1", True)])
    added, new = seed.seed_reference_data(t)
    counts = {r.table_name: r.rows_added for r in added.collect()}
    assert counts == {"statuses": 0, "restaurants": 1, "dishes": 10, "customers": 3, "couriers": 2}
    assert new.restaurants.agg(F.max("restaurant_id")).first()[0] == 5
    assert sorted(r.dish_id for r in new.dishes.collect()) == list(range(3, 14))
    stored = write_snapshot(new, str(tmp_path / "seeded"), seed.SEEDED_TABLES)
    again, _ = seed.seed_reference_data(stored)
    assert {r.rows_added for r in again.collect()} == {0}


def test_export_orders_csv_reads_back_as_the_report(spark, small_dir):
    text = jobs.export_orders_csv(spark, small_dir)
    report = jobs.orders_detailed(spark, small_dir)
    cast = text.select(
        F.col("order_id").cast("bigint"), "customer_name", "status_name",
        F.col("order_time").cast("timestamp_ntz"), F.col("total_amount").cast("decimal(12,2)"),
        F.col("items_count").cast("bigint"), F.col("total_quantity").cast("bigint"),
    )
    assert cast.exceptAll(report).count() == 0 and report.exceptAll(cast).count() == 0


def test_quality_summary_laws(spark, odd_dir):
    from tablespoon.operators import quality

    t = Tables.from_folder(spark, odd_dir)
    summary = quality.data_quality_audit(t)
    orphans = summary.filter("check = 'orphan'").agg(F.sum("violations")).first()[0]
    rows = quality.audit_foreign_keys(t).agg(F.sum("rows")).first()[0]
    assert orphans == rows
    per_key = {
        (r.table_name, r.column_name): r.violations
        for r in summary.filter("check = 'duplicate_key'").collect()
    }
    audit = quality.audit_unique_keys(t).groupBy("table_name", "key_columns").count().collect()
    assert per_key == {(r.table_name, r.key_columns): r["count"] for r in audit}
    assert summary.filter("violations <= 0").count() == 0


def test_reports_on_a_clean_snapshot_equal_reports_on_raw_tables(spark, odd_dir):
    from tablespoon.plans import report_pack

    raw = Tables.from_folder(spark, odd_dir)
    clean = report_pack.deduplicate_once(raw, new_run_folder(spark, "clean-test"))
    assert clean.is_clean("food_orders") and clean.is_clean("order_items")
    assert not clean.replace(food_orders=raw.food_orders).is_clean("food_orders")
    for name in report_pack.PACKS["full"]:
        a = report_pack.report_pack(raw)[name]
        b = report_pack.report_pack(clean)[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_bootstrap_and_audit_with_missing_tables(spark, tmp_path, small_dir):
    source = str(tmp_path / "two-tables")
    for name in ("statuses", "customers"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
            f"{source}/{name}.parquet"
        )
    counts = {r.table_name: r.row_count for r in jobs.bootstrap_snapshot(spark, source).collect()}
    customers = spark.read.parquet(os.path.join(small_dir, "customers.parquet")).distinct().count()
    assert counts == {
        "statuses": 6, "customers": customers, "restaurants": 1, "dishes": 10, "couriers": 2,
        "food_orders": 0, "order_items": 0, "deliveries": 0, "reviews": 0,
    }
    summary = jobs.data_quality_audit(spark, source)
    missing = {r.table_name for r in summary.filter("check = 'missing_table'").collect()}
    assert missing == {"restaurants", "dishes", "couriers", "food_orders", "order_items",
                       "deliveries", "reviews"}


def test_insert_records_checks_fields_references_and_unique_keys(spark):
    from tablespoon.operators import inserts

    t = bundle(
        spark,
        restaurants=[(4, "R", "a", None, None, None)],
        dishes=[(9, 4, "Суп", None, "10", True)],
    )
    rows = spark.createDataFrame(
        [(1, 4, "  Хлеб ", "5"), (2, 77, "Каша", "10"), (3, 4, "   ", "10"), (4, None, "Чай", "01:00")],
        "row_ref long, restaurant_id long, name string, cooking_time string",
    )
    outcome, new = inserts.insert_records(t, "dishes", rows)
    got = {r.row_ref: (r.ok, r.reasons, r.new_key) for r in outcome.collect()}
    assert got[1] == (True, [], 10)
    assert got[2] == (False, ["unknown restaurant_id"], None)
    assert got[3] == (False, ["missing name"], None)
    assert got[4] == (False, ["missing restaurant_id"], None)
    added = new.dishes.filter("dish_id = 10").first()
    assert (added.name, added.cooking_time) == ("Хлеб", "5")


def test_insert_feed_reports_every_request_once(spark, odd_dir):
    t = Tables.from_folder(spark, odd_dir)
    got = {r.request_id: r for r in jobs.insert_records(spark, odd_dir).collect()}
    asked = {r.request_id: r.table_name for r in t.record_inserts.collect()}
    assert {i: r.table_name for i, r in got.items()} == asked
    for r in got.values():
        assert r.ok == (not r.reasons) == (r.new_key is not None)
        assert r.ok or r.table_name in CORE_TABLES or r.reasons == ["unknown table"]
    for table in CORE_TABLES:
        keys = [r.new_key for r in got.values() if r.ok and r.table_name == table]
        if table != "order_items":
            highest = t[table].agg({SPECS[table].first_column: "max"}).first()[0]
            assert sorted(keys) == list(range(highest + 1, highest + 1 + len(keys)))
    assert sum(r.ok for r in got.values()) > len(got) / 4


def test_analysis_pack_counts_each_report(spark, odd_dir):
    from tablespoon.operators.lookups import period_analysis

    t = Tables.from_folder(spark, odd_dir)
    got = {(r.analysis, r.period): (r.row_count, r.total) for r in jobs.analysis_pack(spark, odd_dir).collect()}
    assert len(got) == 9
    for (kind, period), (rows, total) in got.items():
        column = "total_deliveries" if kind == "deliveries" else "total_orders"
        expected = [r[column] for r in period_analysis(t, kind, period).collect()]
        assert (rows, total) == (len(expected), sum(expected))
    for kind in ("orders", "customers", "deliveries"):
        assert got[kind, "week"][1] <= got[kind, "month"][1] <= got[kind, "all"][1]


def _period_tables(spark):
    """Made-up orders just inside and outside each period's start, and one long before."""
    as_of = "2026-06-30 23:59:59"
    times = {1: "2026-06-23 23:59:59", 2: "2026-06-23 23:59:58", 3: "2026-05-30 23:59:59", 4: "2026-05-30 23:59:58", 5: "2025-01-01 00:00:00"}
    orders = spark.createDataFrame(
        [(i, 10 + i, 5, at, 100.0 * i) for i, at in times.items()], "order_id long, customer_id long, status_id long, at string, a double"
    ).selectExpr("order_id", "customer_id", "status_id", "cast(at as timestamp_ntz) order_time", "cast(a as decimal(12,2)) total_amount")
    deliveries = spark.createDataFrame([(i, i, 1) for i in times], "delivery_id long, order_id long, courier_id long").selectExpr(
        "*", "timestamp_ntz'2026-06-01 12:00:00' delivery_time", "timestamp_ntz'2026-06-01 12:00:00' estimated_time",
        "timestamp_ntz'2026-06-01 12:10:00' actual_time", "'доставлен' status",
    )
    customers = spark.createDataFrame([(10 + i, "7", f"F{i}", "L", None) for i in times], "customer_id long, phone_number string, first_name string, last_name string, created_at timestamp_ntz")
    couriers = spark.createDataFrame([(1, "7", "C", "L", "A", "M", None, True)], SPECS["couriers"].schema)
    statuses = spark.createDataFrame([(5, "handed over")], "status_id long, status_name string")
    t = Tables(spark, {"food_orders": orders, "deliveries": deliveries, "customers": customers, "couriers": couriers, "statuses": statuses})
    return t, as_of


@pytest.mark.parametrize("period,inside", [("all", 5), ("month", 3), ("week", 1)])
def test_period_analysis_by_value(spark, period, inside):
    from tablespoon.operators import lookups

    t, as_of = _period_tables(spark)
    (summary,) = lookups.period_analysis(t, "orders", period, as_of).collect()
    assert summary.total_orders == inside
    spenders = {r.customer_id: r for r in lookups.period_analysis(t, "customers", period, as_of).collect()}
    ordered = {c: r for c, r in spenders.items() if r.total_orders}
    assert set(ordered) == {11, 12, 13, 14, 15} & set(range(11, 11 + inside))
    assert all(float(r.total_spent) == 100.0 * (c - 10) for c, r in ordered.items())
    (courier,) = lookups.period_analysis(t, "deliveries", period, as_of).collect()
    assert courier.total_deliveries == inside


def test_intake_on_its_own_snapshot_adds_nothing(spark, small_dir, tmp_path):
    import glob
    import os
    import shutil

    from tablespoon.session import checkpoint_root

    seen = set(glob.glob(f"{checkpoint_root(spark)}/order_intake-*"))
    first = sorted(map(str, jobs.order_intake(spark, small_dir).collect()))
    (run,) = set(glob.glob(f"{checkpoint_root(spark)}/order_intake-*")) - seen
    for path in glob.glob(f"{small_dir}/*.parquet"):
        if not os.path.exists(f"{run}/snapshot/{os.path.basename(path)}"):
            shutil.copy(path, f"{run}/snapshot")
    orders = spark.read.parquet(f"{run}/snapshot/food_orders.parquet").count()
    seen = set(glob.glob(f"{checkpoint_root(spark)}/order_intake-*"))
    assert sorted(map(str, jobs.order_intake(spark, f"{run}/snapshot").collect())) == first
    (again,) = set(glob.glob(f"{checkpoint_root(spark)}/order_intake-*")) - seen
    assert spark.read.parquet(f"{again}/snapshot/food_orders.parquet").count() == orders


def test_every_finding_has_its_rows(spark, small_dir):
    t = Tables.from_folder(spark, small_dir)
    rows = quality.offending_rows(t)
    for finding in quality.data_quality_audit(t).collect():
        if finding["check"] == "duplicate_key":
            name = f"duplicate_key/{finding.table_name}/{finding.column_name.replace(',', '_')}"
        elif finding["check"] == "orphan":
            name = f"orphan/{finding.table_name}/{finding.column_name}"
        else:
            name = f"schema/{finding.table_name}"
        assert not rows[name].isEmpty(), name


def test_all_references_dangle_without_the_parent_table(spark, small_dir):
    deliveries = Tables.from_folder(spark, small_dir).deliveries
    alone = Tables(spark, {"deliveries": deliveries})
    got = quality.audit_foreign_keys(alone).groupBy("column_name").agg({"rows": "sum"}).collect()
    assert {r[0]: r[1] for r in got} == {
        c: deliveries.where(f"{c} is not null").count() for c in ("order_id", "courier_id")
    }


def _insert_one_by_one(t, rows):
    """Accepted references when couriers are added one at a time."""
    taken = {(c, r[c]) for r in t.couriers.collect() for c in ("phone_number", "car_number")}
    accepted = set()
    for ref, phone, name, car in sorted(rows):
        values = {("phone_number", phone), ("car_number", car)}
        if phone and name and car and not values & taken:
            taken |= values
            accepted.add(ref)
    return accepted


def test_inserts_equal_adding_rows_one_by_one(spark):
    from tablespoon.operators import inserts

    t = bundle(spark, couriers=[(3, "+1", "Олег", "Тест", "К1", None, None, True)])
    rng = random.Random(2)
    rows = [
        (i, f"+{rng.randint(1, 60)}", rng.choice(["Ян", "Ян", ""]), f"К{rng.randint(1, 60)}") for i in range(1, 121)
    ]
    df = spark.createDataFrame(rows, "row_ref long, phone_number string, first_name string, car_number string")
    df = df.withColumn("last_name", F.lit("Тест"))
    outcome, new = inserts.insert_records(t, "couriers", df)
    got = {r.row_ref: r for r in outcome.collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.ok} == _insert_one_by_one(t, rows)
    assert all(r.reasons for r in got.values() if not r.ok)
    assert new.couriers.count() == 1 + sum(r.ok for r in got.values())
