"""Declared schemas and constraints of the food-delivery data model.

Nine core tables hold the service's state; three feeds (order requests, cart
events and the record edit log) carry changes into it. Parquet enforces none of
the keys below, so they are metadata that the audit and write jobs check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
RATING = T.DecimalType(3, 2)
AMOUNT = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """Schema plus the constraints a table declares."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def first_column(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {
    "statuses": TableSpec(
        "statuses",
        _struct(("status_id", BIGINT), ("status_name", STRING)),
        key=("status_id",),
        unique=(("status_name",),),
        required=("status_id", "status_name"),
        max_length={"status_name": 50},
    ),
    "customers": TableSpec(
        "customers",
        _struct(
            ("customer_id", BIGINT),
            ("phone_number", STRING),
            ("first_name", STRING),
            ("last_name", STRING),
            ("created_at", TS),
        ),
        key=("customer_id",),
        unique=(("phone_number",),),
        required=("customer_id", "phone_number", "first_name", "last_name"),
        max_length={"phone_number": 20, "first_name": 100, "last_name": 100},
    ),
    "restaurants": TableSpec(
        "restaurants",
        _struct(
            ("restaurant_id", BIGINT),
            ("name", STRING),
            ("location", STRING),
            ("rating", RATING),
            ("phone_number", STRING),
            ("email", STRING),
        ),
        key=("restaurant_id",),
        required=("restaurant_id", "name", "location"),
        max_length={"name": 255, "location": 500},
    ),
    "dishes": TableSpec(
        "dishes",
        _struct(
            ("dish_id", BIGINT),
            ("restaurant_id", BIGINT),
            ("name", STRING),
            ("description", STRING),
            ("cooking_time", STRING),
            ("is_available", BOOL),
        ),
        key=("dish_id",),
        required=("dish_id", "restaurant_id", "name", "cooking_time"),
        max_length={"name": 255, "cooking_time": 20},
    ),
    "couriers": TableSpec(
        "couriers",
        _struct(
            ("courier_id", BIGINT),
            ("phone_number", STRING),
            ("first_name", STRING),
            ("last_name", STRING),
            ("car_number", STRING),
            ("car_model", STRING),
            ("rating", RATING),
            ("is_active", BOOL),
        ),
        key=("courier_id",),
        unique=(("phone_number",), ("car_number",)),
        required=("courier_id", "phone_number", "first_name", "last_name", "car_number"),
        max_length={"phone_number": 20, "first_name": 100, "last_name": 100, "car_number": 20},
    ),
    "food_orders": TableSpec(
        "food_orders",
        _struct(
            ("order_id", BIGINT),
            ("customer_id", BIGINT),
            ("status_id", BIGINT),
            ("order_time", TS),
            ("total_amount", AMOUNT),
        ),
        key=("order_id",),
        required=("order_id", "customer_id", "status_id", "order_time"),
    ),
    "order_items": TableSpec(
        "order_items",
        _struct(
            ("order_id", BIGINT),
            ("dish_id", BIGINT),
            ("quantity", INT),
            ("price_at_order", PRICE),
        ),
        key=("order_id", "dish_id"),
        required=("order_id", "dish_id", "quantity"),
    ),
    "deliveries": TableSpec(
        "deliveries",
        _struct(
            ("delivery_id", BIGINT),
            ("order_id", BIGINT),
            ("courier_id", BIGINT),
            ("delivery_time", TS),
            ("estimated_time", TS),
            ("actual_time", TS),
            ("status", STRING),
        ),
        key=("delivery_id",),
        required=("delivery_id", "order_id", "courier_id"),
    ),
    "reviews": TableSpec(
        "reviews",
        _struct(
            ("review_id", BIGINT),
            ("order_id", BIGINT),
            ("rating", INT),
            ("description", STRING),
        ),
        key=("review_id",),
        required=("review_id", "order_id", "rating"),
    ),
    "order_requests": TableSpec(
        "order_requests",
        _struct(
            ("request_id", BIGINT),
            ("customer_id", BIGINT),
            ("courier_id", BIGINT),
            (
                "items",
                T.ArrayType(
                    _struct(("dish_id", BIGINT), ("quantity", INT), ("price", PRICE)), True
                ),
            ),
            ("requested_at", TS),
        ),
        key=("request_id",),
    ),
    "cart_events": TableSpec(
        "cart_events",
        _struct(
            ("cart_id", BIGINT),
            ("seq", BIGINT),
            ("customer_id", BIGINT),
            ("op", STRING),
            ("dish_id", BIGINT),
            ("quantity", INT),
            ("event_time", TS),
        ),
        key=("cart_id", "seq"),
    ),
    "record_changes": TableSpec(
        "record_changes",
        _struct(
            ("change_id", BIGINT),
            ("table_name", STRING),
            ("record_id", BIGINT),
            ("op", STRING),
            ("column_name", STRING),
            ("new_value", STRING),
            ("changed_at", TS),
        ),
        key=("change_id",),
    ),
    # One row per record to add; its values stand in columns named like the target's.
    "record_inserts": TableSpec(
        "record_inserts",
        _struct(
            ("request_id", BIGINT),
            ("table_name", STRING),
            ("status_id", BIGINT),
            ("restaurant_id", BIGINT),
            ("customer_id", BIGINT),
            ("order_id", BIGINT),
            ("dish_id", BIGINT),
            ("courier_id", BIGINT),
            ("status_name", STRING),
            ("phone_number", STRING),
            ("first_name", STRING),
            ("last_name", STRING),
            ("name", STRING),
            ("location", STRING),
            ("email", STRING),
            ("description", STRING),
            ("cooking_time", STRING),
            ("car_number", STRING),
            ("car_model", STRING),
            ("status", STRING),
            ("created_at", TS),
            ("order_time", TS),
            ("delivery_time", TS),
            ("estimated_time", TS),
            ("actual_time", TS),
            ("rating", RATING),
            ("review_rating", INT),
            ("total_amount", AMOUNT),
            ("price_at_order", PRICE),
            ("quantity", INT),
            ("is_available", BOOL),
            ("is_active", BOOL),
        ),
        key=("request_id",),
    ),
}

CORE_TABLES: tuple[str, ...] = (
    "statuses",
    "customers",
    "restaurants",
    "dishes",
    "couriers",
    "food_orders",
    "order_items",
    "deliveries",
    "reviews",
)
FEED_TABLES: tuple[str, ...] = ("order_requests", "cart_events", "record_changes")
ALL_TABLES: tuple[str, ...] = CORE_TABLES + FEED_TABLES

# The eight foreign keys of the core schema: (child table, child column, parent table).
# Each points at the parent's first column.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("dishes", "restaurant_id", "restaurants"),
    ("food_orders", "customer_id", "customers"),
    ("food_orders", "status_id", "statuses"),
    ("order_items", "order_id", "food_orders"),
    ("order_items", "dish_id", "dishes"),
    ("deliveries", "order_id", "food_orders"),
    ("deliveries", "courier_id", "couriers"),
    ("reviews", "order_id", "food_orders"),
)

# Tables the edit log may change, in the order they are processed.
EDITABLE_TABLES: tuple[str, ...] = (
    "customers",
    "restaurants",
    "dishes",
    "couriers",
    "food_orders",
    "deliveries",
)

# The declared default of order_items.quantity.
DEFAULT_QUANTITY = 1


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known tables: {', '.join(ALL_TABLES)}") from None
