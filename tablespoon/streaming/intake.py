"""Continuous order intake on the order request feed.

Requests are de-duplicated by request_id in streaming state, so a resend in a
later micro-batch is dropped before it reaches the intake. Each micro-batch is
evaluated with the batch intake rules against the static customers, dishes and
couriers, and its outcome, orders, lines and deliveries are written to folders
named after the epoch. New ids continue above the largest id of the snapshot
and of all earlier epochs; an epoch replayed after a crash sees the same earlier
epochs and the same requests, so it rewrites exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablespoon.operators import intake
from tablespoon.sources.concurrent import run_all
from tablespoon.sources.tables import Tables
from tablespoon.streaming.sinks import epoch_path, read_epochs, start, write_epoch

OUTPUT_TABLES = ("outcome", "food_orders", "order_items", "deliveries")


_IDS = "order_id long, delivery_id long"


def _bases(
    spark: SparkSession, starts: str, marks: str, epoch: int, floor: tuple[int, int]
) -> tuple[int, int]:
    """Largest order and delivery ids before this epoch's own.

    They are the larger of the snapshot's and of those that the previous epoch ended
    with, so ids also stay new when the stream restarts on a grown snapshot. The
    result is stored before anything else of the epoch: a replay finds it and issues
    the same ids. One earlier marker is read, however long the stream has run.
    """
    replayed = read_epochs(spark, epoch_path(starts, epoch))
    row = replayed.first() if replayed is not None else None
    if row is not None:
        return int(row["order_id"]), int(row["delivery_id"])
    if epoch:
        last = spark.read.parquet(epoch_path(marks, epoch - 1)).first()
        floor = max(floor[0], int(last["order_id"])), max(floor[1], int(last["delivery_id"]))
    write_epoch(spark.createDataFrame([floor], _IDS), starts, epoch)
    return floor


def start_order_intake(
    t: Tables, requests: DataFrame, root: str, available_now: bool = False
) -> StreamingQuery:
    """Run order intake on a request stream; outputs go under ``root``/out."""
    spark = t.spark
    order_floor, delivery_floor = intake.key_bases(t)

    def sink(name: str) -> str:
        return f"{root}/out/{name}"

    def process(batch: DataFrame, epoch: int) -> None:
        order_base, delivery_base = _bases(
            spark, sink("id_starts"), sink("id_marks"), epoch, (order_floor, delivery_floor)
        )
        # The batch is read twice (evaluating, then building rows); keep it in memory.
        batch = batch.persist()
        outcome_df = intake.evaluate_order_requests(t, batch, order_base)
        write_epoch(outcome_df, sink("outcome"), epoch)
        outcome = spark.read.parquet(epoch_path(sink("outcome"), epoch))
        empty = t.replace(
            food_orders=t.food_orders.limit(0),
            order_items=t.order_items.limit(0),
            deliveries=t.deliveries.limit(0),
        )
        new = intake.append_accepted(
            empty, outcome, intake.request_heads(batch), intake.request_lines(batch),
            "request_id", order_base, delivery_base,
        )
        run_all(
            [
                lambda n=n: write_epoch(new[n], sink(n), epoch)
                for n in ("food_orders", "order_items", "deliveries")
            ]
        )
        created = outcome.filter("ok").agg(F.count(F.lit(1)).alias("n")).first()["n"]
        marks = spark.createDataFrame(
            [(order_base + created, delivery_base + created)], _IDS
        )
        write_epoch(marks, sink("id_marks"), epoch)
        batch.unpersist()

    deduplicated = requests.dropDuplicates(["request_id"])
    writer = deduplicated.writeStream.outputMode("append").foreachBatch(process)
    return start(writer, f"{root}/checkpoints/order_intake", available_now)


def intake_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """All outcome rows written so far, one per request_id."""
    rows = read_epochs(spark, f"{root}/out/outcome")
    if rows is None:
        return spark.createDataFrame(
            [],
            "request_id bigint, ok boolean, reason string, order_id bigint, line_count int, "
            "courier_id bigint, total_amount decimal(12,2)",
        )
    return rows.drop("epoch")


def created_rows(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    rows = read_epochs(spark, f"{root}/out/{name}")
    return None if rows is None else rows.drop("epoch")
