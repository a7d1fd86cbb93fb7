"""Streams equal batch: inputs split over many files, copies repeated across
batches, late events, and a restart from the checkpoint halfway through."""

import os

from pyspark.sql import functions as F

from tablespoon.operators import dashboard, statistical
from tablespoon.session import new_run_folder
from tablespoon.sources.tables import Tables
from tablespoon.streaming import intake as stream_intake
from tablespoon.streaming import live, order_board, overdue, sinks
from tablespoon.streaming.sinks import latest_epoch, stream_table, write_epoch, write_state

from .compare import assert_same_rows, duckdb_over, rows_of_spark


def split_copy(spark, source_dir, name, dest, parts, seed=7):
    """Write a table as ``parts`` files in shuffled order, with a few rows repeated
    in a later file, so batches see copies of rows they already counted."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    repeats = df.sample(fraction=0.05, seed=seed)
    shuffled = df.unionByName(repeats).orderBy(F.rand(seed))
    shuffled.repartition(parts).write.parquet(f"{dest}/{name}.parquet")
    return dest


def test_status_counts_stream_equals_batch(spark, small_dir):
    root = new_run_folder(spark, "stream-test")
    split_copy(spark, small_dir, "food_orders", f"{root}/in", 4)
    t = Tables.from_folder(spark, small_dir)
    sinks = live.LiveSinks(f"{root}/work")
    orders = stream_table(spark, f"{root}/in", "food_orders", max_files_per_trigger=1)
    live.start_status_counts(t, orders, sinks, available_now=True).awaitTermination()
    got = sorted(rows_of_spark(live.current_status_counts(spark, sinks)))
    assert got == sorted(rows_of_spark(statistical.orders_by_status(t)))


def test_top_dishes_and_dashboard_stream_equal_batch(spark, odd_dir):
    root = new_run_folder(spark, "stream-test")
    for name in ("food_orders", "order_items", "deliveries"):
        split_copy(spark, odd_dir, name, f"{root}/in", 3)
    t = Tables.from_folder(spark, odd_dir)
    sinks = live.LiveSinks(f"{root}/work")
    for q in live.run_live_dashboard(spark, t, f"{root}/in", sinks, max_files_per_trigger=1):
        q.awaitTermination()
    top = rows_of_spark(live.current_top_dishes(spark, t, sinks))
    assert top == rows_of_spark(dashboard.top_dishes_by_quantity(t))
    stats = rows_of_spark(live.current_order_statistics(spark, t, sinks))
    # Repeated delivery rows in the split input are counted as rows, like the batch
    # job would count them on the same files, so compare against the split files.
    split = t.replace(deliveries=spark.read.parquet(f"{root}/in/deliveries.parquet"))
    assert stats == rows_of_spark(dashboard.orders_statistics(split))


def test_counts_survive_a_restart_without_double_counting(spark, odd_dir):
    root = new_run_folder(spark, "stream-test")
    t = Tables.from_folder(spark, odd_dir)
    orders = spark.read.parquet(os.path.join(odd_dir, "food_orders.parquet"))
    items = spark.read.parquet(os.path.join(odd_dir, "order_items.parquet"))
    first_o, second_o = orders.randomSplit([0.5, 0.5], seed=5)
    first_i, second_i = items.randomSplit([0.5, 0.5], seed=5)
    first_o.write.parquet(f"{root}/in/food_orders.parquet")
    first_i.write.parquet(f"{root}/in/order_items.parquet")
    sinks = live.LiveSinks(f"{root}/work")

    def drain():
        o = stream_table(spark, f"{root}/in", "food_orders", max_files_per_trigger=1)
        i = stream_table(spark, f"{root}/in", "order_items", max_files_per_trigger=1)
        live.start_status_counts(t, o, sinks, available_now=True).awaitTermination()
        live.start_top_dishes(t, i, sinks, available_now=True).awaitTermination()

    drain()
    # The rest arrives after the restart, with copies of rows already counted.
    second_o.unionByName(first_o.limit(40)).write.mode("append").parquet(f"{root}/in/food_orders.parquet")
    second_i.unionByName(first_i.limit(40)).write.mode("append").parquet(f"{root}/in/order_items.parquet")
    drain()
    got = sorted(rows_of_spark(live.current_status_counts(spark, sinks)))
    assert got == sorted(rows_of_spark(statistical.orders_by_status(t)))
    top = rows_of_spark(live.current_top_dishes(spark, t, sinks))
    assert top == rows_of_spark(dashboard.top_dishes_by_quantity(t))


def test_intake_stream_continues_above_a_grown_snapshot(spark, small_dir):
    root = new_run_folder(spark, "grown")
    starts, marks = f"{root}/starts", f"{root}/marks"
    assert stream_intake._bases(spark, starts, marks, 0, (50, 70)) == (50, 70)
    write_epoch(spark.createDataFrame([(52, 71)], "order_id long, delivery_id long"), marks, 0)
    assert stream_intake._bases(spark, starts, marks, 1, (500, 60)) == (500, 71)
    # A replay of the epoch issues the same ids, whatever the snapshot holds by then.
    assert stream_intake._bases(spark, starts, marks, 1, (900, 900)) == (500, 71)


def test_newest_state_is_the_newest_complete_one(spark):
    sink = f"{new_run_folder(spark, 'state')}/counts"
    assert latest_epoch(spark, sink) is None
    for epoch in range(3):
        write_state(spark.range(epoch + 1), sink, epoch)
    write_epoch(spark.range(9), sink, 3)  # written, but not yet named as complete
    assert latest_epoch(spark, sink).count() == 3


def test_order_board_takes_edits_in_any_order_and_restarts(spark, odd_dir):
    root = new_run_folder(spark, "stream-test")
    for name in ("food_orders", "record_changes"):
        split_copy(spark, odd_dir, name, f"{root}/in", 3)

    def drain():
        feeds = [stream_table(spark, f"{root}/in", n, max_files_per_trigger=1) for n in ("food_orders", "record_changes")]
        order_board.start_order_board(*feeds, f"{root}/board", f"{root}/checkpoint", available_now=True).awaitTermination()

    drain()
    # After a restart, one more order comes in.
    late = spark.createDataFrame([(10**9, 1, 1, None, None)], spark.read.parquet(f"{root}/in/food_orders.parquet").schema)
    late.write.mode("append").parquet(f"{root}/in/food_orders.parquet")
    drain()
    statuses = Tables.from_folder(spark, odd_dir).statuses
    board = order_board.current_order_board(spark, statuses, f"{root}/board")
    assert board.where("order_id = 1000000000").count() == 1
    assert_same_rows(board.where("order_id <> 1000000000"), duckdb_over(odd_dir), order_board.ORDER_BOARD_SQL)


def test_overdue_deliveries_take_edits_in_any_order_and_restart(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    root = new_run_folder(spark, "stream-test")
    names = ("deliveries", "food_orders", "record_changes")
    for name in names[1:]:
        split_copy(spark, odd_dir, name, f"{root}/in", 3)
    first, second = spark.read.parquet(os.path.join(odd_dir, "deliveries.parquet")).randomSplit([0.5, 0.5], seed=2)

    def drain():
        feeds = [stream_table(spark, f"{root}/in", n, max_files_per_trigger=1) for n in names]
        for query in overdue.start_overdue_deliveries(*feeds, f"{root}/work", available_now=True):
            query.awaitTermination()

    first.write.parquet(f"{root}/in/deliveries.parquet")
    drain()
    # The other half arrives after its edits, and after a restart.
    second.write.mode("append").parquet(f"{root}/in/deliveries.parquet")
    drain()
    late = overdue.current_overdue_deliveries(spark, f"{root}/work")
    assert not late.isEmpty()
    assert_same_rows(late, duckdb_over(odd_dir), overdue.OVERDUE_DELIVERIES_SQL)
