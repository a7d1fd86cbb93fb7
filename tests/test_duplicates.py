"""Customers that share a phone number become one, and nothing of theirs is lost."""

import os

import pytest

from tablespoon import jobs
from tablespoon.operators import duplicates
from tablespoon.session import new_run_folder
from tablespoon.sources.snapshot import write_snapshot
from tablespoon.sources.tables import Tables

from .compare import assert_same_rows, duckdb_over
from .tables import bundle


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_moves_equal_reference_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(
        jobs.merge_duplicate_customers(spark, folder), duckdb_over(folder), duplicates.MERGE_DUPLICATE_CUSTOMERS_SQL
    )


def test_second_run_moves_nothing(spark):
    # Made-up numbers: three ways to write one, and two that match nothing.
    phones = ["8 (900) 111-22-33", "+79001112233", "79001112233", None, "-", None, "89001112"]
    customers = [(i, p, "A", "B", None) for i, p in enumerate(phones, 1)]
    orders = [(10, 2, 1, None, None), (10, 2, 1, None, None), (11, 3, 1, None, None), (12, None, 1, None, None), (13, 99, 1, None, None)]
    t = bundle(spark, customers=customers, food_orders=orders, cart_events=[(5, 1, 3, "add", 1, 1, None), (5, 2, 1, "add", 1, 1, None)])
    removed = duplicates.removed_customers(t.customers)
    moves = {r[0]: tuple(r[1:]) for r in duplicates.count_moves(t, removed).collect()}
    assert moves == {1: (1, 0, 0, 0), 2: (1, 1, 0, 0), 3: (1, 1, 0, 1)} | {i: (i, 0, 0, 0) for i in (4, 5, 6, 7)}
    folder = new_run_folder(spark, "duplicates-test")
    write_snapshot(duplicates.with_kept_customers(t, removed), folder, ("customers", *duplicates.MOVED))
    merged = Tables.from_folder(spark, folder)
    assert sorted(map(str, merged.food_orders.select("order_id", "customer_id").collect())) == sorted(
        f"Row(order_id={o}, customer_id={c})" for o, c in [(10, 1), (10, 1), (11, 1), (12, None), (13, 99)]
    )
    assert merged.cart_events.where("customer_id = 1").count() == 2
    assert merged.customers.count() == 5
    assert duplicates.removed_customers(merged.customers).isEmpty()
