"""Deliveries past their estimated time and not handed over, kept current from three streams.

Deliveries and their edits are folded per delivery, orders per order as on the order board. Every
fold is a maximum, so rows may come late, twice, in any order and in any batches. A delivery
becomes overdue as time passes, without any event, so the list is drawn from the two folded logs
for the moment at which it is read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablespoon.functions.expressions import DELIVERED_STATUS, as_of_datetime, delay_minutes, strip_ws, ts_lit
from tablespoon.operators.changes import parse_value
from tablespoon.schema import SPECS
from tablespoon.streaming.order_board import start_order_board
from tablespoon.streaming.sinks import current_from_log, start, write_log

CANCELLED_STATUS = "отменён"
OPEN_ORDER_STATUSES = (1, 2, 3, 4)
_FIELDS = SPECS["deliveries"].schema.fields[1:]

# The same list from complete tables, for DuckDB.
OVERDUE_DELIVERIES_SQL = r"""
WITH edits AS (
    SELECT table_name, record_id, column_name, arg_max({'v': new_value}, {'at': changed_at, 'id': change_id}).v AS v
    FROM record_changes
    WHERE op = 'set' AND (
        table_name = 'food_orders' AND column_name = 'status_id'
        OR table_name = 'deliveries' AND column_name IN
           ('order_id', 'courier_id', 'delivery_time', 'estimated_time', 'actual_time', 'status'))
      AND (new_value IS NULL OR column_name = 'status'
           OR column_name LIKE '%_id' AND regexp_full_match(new_value, '[+-]?[0-9]+')
              AND TRY_CAST(new_value AS BIGINT) IS NOT NULL
           OR column_name LIKE '%_time' AND regexp_full_match(new_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND TRY_CAST(new_value AS TIMESTAMP) IS NOT NULL)
    GROUP BY ALL
), current_deliveries AS (
    SELECT delivery_id,
           CASE WHEN o.record_id IS NULL THEN d.order_id ELSE o.v::BIGINT END AS order_id,
           CASE WHEN c.record_id IS NULL THEN d.courier_id ELSE c.v::BIGINT END AS courier_id,
           CASE WHEN t.record_id IS NULL THEN d.delivery_time ELSE t.v::TIMESTAMP END AS delivery_time,
           CASE WHEN e.record_id IS NULL THEN d.estimated_time ELSE e.v::TIMESTAMP END AS estimated_time,
           CASE WHEN a.record_id IS NULL THEN d.actual_time ELSE a.v::TIMESTAMP END AS actual_time,
           CASE WHEN s.record_id IS NULL THEN d.status ELSE s.v END AS status
    FROM deliveries d
    LEFT JOIN edits o ON o.table_name = 'deliveries' AND o.column_name = 'order_id' AND o.record_id = delivery_id
    LEFT JOIN edits c ON c.table_name = 'deliveries' AND c.column_name = 'courier_id' AND c.record_id = delivery_id
    LEFT JOIN edits t ON t.table_name = 'deliveries' AND t.column_name = 'delivery_time' AND t.record_id = delivery_id
    LEFT JOIN edits e ON e.table_name = 'deliveries' AND e.column_name = 'estimated_time' AND e.record_id = delivery_id
    LEFT JOIN edits a ON a.table_name = 'deliveries' AND a.column_name = 'actual_time' AND a.record_id = delivery_id
    LEFT JOIN edits s ON s.table_name = 'deliveries' AND s.column_name = 'status' AND s.record_id = delivery_id
), current_orders AS (
    SELECT DISTINCT f.order_id, CASE WHEN e.record_id IS NULL THEN f.status_id ELSE e.v::BIGINT END AS status_id
    FROM food_orders f
    LEFT JOIN edits e ON e.table_name = 'food_orders' AND e.record_id = f.order_id
    WHERE f.order_id NOT IN (SELECT record_id FROM record_changes WHERE table_name = 'food_orders' AND op = 'delete')
)
SELECT delivery_id, order_id, courier_id, status_id, estimated_time,
       floor(epoch(TIMESTAMP '2026-06-30 23:59:59' - estimated_time) / 60)::BIGINT AS minutes_late
FROM current_deliveries JOIN current_orders USING (order_id)
WHERE estimated_time < TIMESTAMP '2026-06-30 23:59:59' AND delivery_time IS NULL AND actual_time IS NULL
  AND coalesce(lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') NOT IN ('доставлен', 'отменён')
  AND status_id BETWEEN 1 AND 4
"""


def delivery_facts(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """One stream of delivery rows and valid edits of their fields, by delivery id."""
    known = deliveries.select("delivery_id", F.struct(*(f.name for f in _FIELDS)).alias("delivery"))
    edits = []
    for field in _FIELDS:
        value, parses = parse_value(F.col("new_value"), field.dataType)
        valid = (F.col("column_name") == field.name) & (F.col("new_value").isNull() | parses)
        edits.append(F.when(valid, F.struct("changed_at", "change_id", value.alias("value"))).alias(f"new_{field.name}"))
    changed = changes.where("table_name = 'deliveries' and op = 'set'").select(F.col("record_id").alias("delivery_id"), *edits)
    return known.unionByName(changed, allowMissingColumns=True)


def start_overdue_deliveries(
    deliveries: DataFrame, orders: DataFrame, changes: DataFrame, root: str, available_now: bool = False
) -> list[StreamingQuery]:
    """Start the two folds behind the list; restarts go on from their checkpoints below ``root``."""
    facts = delivery_facts(deliveries, changes)
    folded = facts.groupBy("delivery_id").agg(*(F.max(c).alias(c) for c in facts.columns if c != "delivery_id"))
    sink = f"{root}/deliveries"
    writer = folded.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: write_log(batch, sink, epoch, ["delivery_id"])
    )
    return [
        start(writer, f"{root}/checkpoints/deliveries", available_now),
        start_order_board(orders, changes, f"{root}/orders", f"{root}/checkpoints/orders", available_now),
    ]


def current_overdue_deliveries(spark: SparkSession, root: str, as_of: str | datetime | None = None) -> DataFrame:
    """Overdue deliveries of open orders at ``as_of``, with the minutes that each is late."""
    deliveries = current_from_log(spark, f"{root}/deliveries", ["delivery_id"])
    orders = current_from_log(spark, f"{root}/orders", ["order_id"])
    if deliveries is None or orders is None:
        return spark.createDataFrame(
            [],
            "delivery_id bigint, order_id bigint, courier_id bigint, status_id bigint,"
            " estimated_time timestamp_ntz, minutes_late bigint",
        )
    moment = ts_lit(as_of_datetime(as_of))

    def newest(name: str) -> Column:
        edit = F.col(f"new_{name}")
        return F.when(edit.isNotNull(), edit["value"]).otherwise(F.col("delivery")[name]).alias(name)

    waiting = (
        deliveries.where("delivery is not null")
        .select("delivery_id", *(newest(f.name) for f in _FIELDS))
        .where("delivery_time is null and actual_time is null")
        .where(F.col("estimated_time") < moment)
        .where(~F.coalesce(F.lower(strip_ws("status")).isin(DELIVERED_STATUS, CANCELLED_STATUS), F.lit(False)))
    )
    status = F.when(F.col("edit").isNotNull(), F.col("edit.status_id")).otherwise(F.col("placed.status_id"))
    open_orders = (
        orders.where("placed is not null and not deleted")
        .select("order_id", status.alias("status_id"))
        .where(F.col("status_id").isin(*OPEN_ORDER_STATUSES))
    )
    return waiting.join(open_orders, "order_id").select(
        "delivery_id", "order_id", "courier_id", "status_id", "estimated_time",
        delay_minutes("estimated_time", moment).alias("minutes_late"),
    )
