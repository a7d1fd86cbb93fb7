"""Live dashboard metrics maintained from order, line, delivery and cart streams.

Each metric is a stateful streaming aggregate with a checkpoint, refreshed every
30 seconds (or drained once with ``available_now``):

* status counts: orders de-duplicated by order_id in state, counted per status;
* dish quantities: order lines de-duplicated on all columns, summed per dish,
  with the top five dishes written as a side output every refresh;
* delivered deliveries: a running count of delivery rows with a delivery time;
* cart contents: per (cart, dish) the add or remove with the highest seq, kept
  with ``max_by`` so late and repeated events change nothing.

Aggregate state is bounded by the number of statuses, dishes and basket lines;
the de-duplication state holds one key per order or distinct line, so the
sessions use the RocksDB state store, which keeps state on local disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablespoon.functions.expressions import line_quantity
from tablespoon.operators import dashboard
from tablespoon.operators.intake import CART_OPS, normalized_op
from tablespoon.sources.tables import Tables
from tablespoon.streaming.sinks import (
    compact_log,
    current_from_log,
    latest_epoch,
    start,
    stream_table,
    write_epoch,
    write_state,
)


def status_counts_stream(orders: DataFrame) -> DataFrame:
    """Orders per status_id (NULL and unknown ids included), each order once."""
    return (
        orders.select("order_id", "status_id")
        .dropDuplicates(["order_id"])
        .groupBy("status_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def dish_quantities_stream(items: DataFrame) -> DataFrame:
    return (
        items.dropDuplicates()
        .groupBy("dish_id")
        .agg(F.sum(line_quantity()).cast("bigint").alias("total_quantity"))
    )


def delivered_count_stream(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.col("delivery_time").isNotNull()).groupBy().agg(
        F.count(F.lit(1)).alias("delivered_count")
    )


def cart_state_stream(events: DataFrame) -> DataFrame:
    op = normalized_op()
    return (
        events.filter(F.col("dish_id").isNotNull() & op.isin(*CART_OPS))
        .groupBy("cart_id", "dish_id")
        .agg(
            F.max_by(op == "add", F.col("seq")).alias("added"),
            F.max_by("quantity", "seq").alias("quantity"),
        )
    )


@dataclass
class LiveSinks:
    """Where a dashboard run keeps its checkpoints and outputs."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def start_status_counts(
    t: Tables, orders: DataFrame, sinks: LiveSinks, available_now: bool = False
) -> StreamingQuery:
    statuses = t.statuses

    def write(batch: DataFrame, epoch: int) -> None:
        named = batch.join(statuses, "status_id", "left")
        write_state(named, sinks.sink("status_counts"), epoch)
        write_epoch(dashboard.rating_bands(t), sinks.sink("rating_bands"), epoch)

    writer = status_counts_stream(orders).writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, sinks.checkpoint("status_counts"), available_now)


def start_top_dishes(
    t: Tables, items: DataFrame, sinks: LiveSinks, k: int = 5, available_now: bool = False
) -> StreamingQuery:
    def write(batch: DataFrame, epoch: int) -> None:
        write_state(
            dashboard.top_dishes_from_quantities(t, batch, k), sinks.sink("top_dishes"), epoch
        )

    writer = dish_quantities_stream(items).writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, sinks.checkpoint("top_dishes"), available_now)


def start_delivered_count(
    deliveries: DataFrame, sinks: LiveSinks, available_now: bool = False
) -> StreamingQuery:
    def write(batch: DataFrame, epoch: int) -> None:
        write_state(batch, sinks.sink("delivered_count"), epoch)

    writer = delivered_count_stream(deliveries).writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, sinks.checkpoint("delivered_count"), available_now)


def start_cart_contents(
    events: DataFrame, sinks: LiveSinks, available_now: bool = False
) -> StreamingQuery:
    """Update mode: each refresh writes only the (cart, dish) entries that changed."""

    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, sinks.sink("cart_contents"), epoch)

    writer = cart_state_stream(events).writeStream.outputMode("update").foreachBatch(write)
    return start(writer, sinks.checkpoint("cart_contents"), available_now)


def current_status_counts(spark: SparkSession, sinks: LiveSinks) -> DataFrame:
    rows = latest_epoch(spark, sinks.sink("status_counts"))
    if rows is None:
        return spark.createDataFrame([], "status_name string, count bigint")
    return rows.filter(F.col("status_name").isNotNull()).groupBy("status_name").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def current_top_dishes(spark: SparkSession, t: Tables, sinks: LiveSinks, k: int = 5) -> DataFrame:
    rows = latest_epoch(spark, sinks.sink("top_dishes"))
    if rows is None:
        empty = spark.createDataFrame([], "dish_id bigint, total_quantity bigint")
        return dashboard.top_dishes_from_quantities(t, empty, k)
    return rows.orderBy(F.col("total_quantity").desc(), "dish_id")


CART_KEYS = ["cart_id", "dish_id"]


def current_cart_contents(spark: SparkSession, sinks: LiveSinks) -> DataFrame:
    current = current_from_log(spark, sinks.sink("cart_contents"), CART_KEYS)
    if current is None:
        return spark.createDataFrame([], "cart_id bigint, dish_id bigint, quantity int")
    return current.filter(F.col("added")).select("cart_id", "dish_id", "quantity")


def compact_cart_contents(spark: SparkSession, sinks: LiveSinks) -> int | None:
    """Fold the basket log written so far; run it now and then beside the stream."""
    return compact_log(spark, sinks.sink("cart_contents"), CART_KEYS)


def current_order_statistics(spark: SparkSession, t: Tables, sinks: LiveSinks) -> DataFrame:
    """The order summary from the newest status counts and delivered count."""
    per_status = latest_epoch(spark, sinks.sink("status_counts"))
    if per_status is None:
        per_status = spark.createDataFrame(
            [], "status_id bigint, count bigint, status_name string"
        )
    delivered = latest_epoch(spark, sinks.sink("delivered_count"))
    if delivered is None:
        delivered = spark.createDataFrame([(0,)], "delivered_count bigint")
    parts = per_status.groupBy("status_name").agg(F.sum("count").alias("n")).select(
        F.lit("status").alias("kind"), "status_name", "n"
    ).unionByName(
        delivered.select(
            F.lit("delivered").alias("kind"),
            F.lit(None).cast("string").alias("status_name"),
            F.col("delivered_count").alias("n"),
        )
    )
    return dashboard.fold_order_statistics(parts)


def run_live_dashboard(
    spark: SparkSession,
    t: Tables,
    stream_folder: str,
    sinks: LiveSinks,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the three dashboard streams over the tables' files in ``stream_folder``."""
    orders = stream_table(spark, stream_folder, "food_orders", max_files_per_trigger)
    items = stream_table(spark, stream_folder, "order_items", max_files_per_trigger)
    deliveries = stream_table(spark, stream_folder, "deliveries", max_files_per_trigger)
    return [
        start_status_counts(t, orders, sinks, available_now),
        start_top_dishes(t, items, sinks, available_now=available_now),
        start_delivered_count(deliveries, sinks, available_now),
    ]
