"""Every order's current status, kept current from orders, status edits and deletions.

Both feeds become one stream of facts about order ids, folded per order: its own row, the
latest valid edit of its status, and whether it was deleted. Each fold is a maximum, so facts may
come late, twice, in any order and in any batches. The state holds one row per order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablespoon.operators.changes import parse_value
from tablespoon.schema import BIGINT
from tablespoon.streaming.sinks import current_from_log, start, write_log

# The same board from complete tables, for DuckDB.
ORDER_BOARD_SQL = r"""
WITH edits AS (
    SELECT record_id AS order_id,
           arg_max({'status_id': TRY_CAST(new_value AS BIGINT), 'changed_at': changed_at},
                   {'changed_at': changed_at, 'change_id': change_id}) AS edit
    FROM record_changes
    WHERE table_name = 'food_orders' AND op = 'set' AND column_name = 'status_id'
      AND (new_value IS NULL
           OR regexp_full_match(new_value, '[+-]?[0-9]+') AND TRY_CAST(new_value AS BIGINT) IS NOT NULL)
    GROUP BY record_id
), board AS (
    SELECT o.order_id,
           CASE WHEN e.order_id IS NULL THEN o.status_id ELSE e.edit.status_id END AS status_id,
           CASE WHEN e.order_id IS NULL THEN o.order_time ELSE e.edit.changed_at END AS changed_at
    FROM (SELECT DISTINCT order_id, status_id, order_time FROM food_orders) o
    LEFT JOIN edits e USING (order_id)
    WHERE o.order_id NOT IN (
        SELECT record_id FROM record_changes WHERE table_name = 'food_orders' AND op = 'delete')
)
SELECT b.order_id, b.status_id, s.status_name, b.changed_at
FROM board b LEFT JOIN statuses s USING (status_id)
"""


def order_facts(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """One stream of order rows, valid status edits and deletions, by order id."""
    value, parses = parse_value(F.col("new_value"), BIGINT)
    edits = (F.col("op") == "set") & (F.col("column_name") == "status_id") & (F.col("new_value").isNull() | parses)
    placed = orders.select("order_id", F.struct("order_time", "status_id").alias("placed"))
    changed = (
        changes.where(F.col("table_name") == "food_orders")
        .where(edits | (F.col("op") == "delete"))
        .select(
            F.col("record_id").alias("order_id"),
            F.when(F.col("op") == "set", F.struct("changed_at", "change_id", value.alias("status_id"))).alias("edit"),
            (F.col("op") == "delete").alias("deleted"),
        )
    )
    return placed.unionByName(changed, allowMissingColumns=True)


def start_order_board(
    orders: DataFrame, changes: DataFrame, sink: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Write the orders that each batch touched to ``sink``; restarts go on from ``checkpoint``."""
    folded = (
        order_facts(orders, changes)
        .groupBy("order_id")
        .agg(F.max("placed").alias("placed"), F.max("edit").alias("edit"), F.coalesce(F.max("deleted"), F.lit(False)).alias("deleted"))
    )
    writer = folded.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: write_log(batch, sink, epoch, ["order_id"]))
    return start(writer, checkpoint, available_now)


def current_order_board(spark: SparkSession, statuses: DataFrame, sink: str) -> DataFrame:
    """Per order that is known and not deleted: its status and when that was set."""
    rows = current_from_log(spark, sink, ["order_id"])
    if rows is None:
        return spark.createDataFrame([], "order_id bigint, status_id bigint, status_name string, changed_at timestamp_ntz")
    edited = F.col("edit").isNotNull()
    return (
        rows.where(F.col("placed").isNotNull() & ~F.col("deleted"))
        .select(
            "order_id",
            F.when(edited, F.col("edit.status_id")).otherwise(F.col("placed.status_id")).alias("status_id"),
            F.when(edited, F.col("edit.changed_at")).otherwise(F.col("placed.order_time")).alias("changed_at"),
        )
        .join(statuses, "status_id", "left")
        .select("order_id", "status_id", "status_name", "changed_at")
    )
