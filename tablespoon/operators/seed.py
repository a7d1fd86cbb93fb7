"""The service's fixed seed bundle and its idempotent load.

Rules per table: statuses gets each seed status whose id is absent; restaurants
gets the seed restaurant unless a restaurant already has exactly its name; dishes
gets the seed menu only while that restaurant has no dishes; customers and
couriers get their seed rows only when the table is empty. Loading the bundle a
second time therefore adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablespoon.functions.keys import assign_dense_keys
from tablespoon.schema import SPECS
from tablespoon.sources.key_marks import last_keys
from tablespoon.sources.tables import Tables

# Demo order statuses (invented names): new, cooking, packed, on the way, handed over, called off.
SEED_STATUSES = [
    (1, "Новый заказ"),
    (2, "На кухне"),
    (3, "Упакован"),
    (4, "Едет к клиенту"),
    (5, "Вручён"),
    (6, "Не состоялся"),
]

# Demo restaurant, its menu, and demo customers and couriers (invented values).
SEED_RESTAURANT = ("Демо-кухня «Первый заказ»", "г. Образцово, ул. Примерная, д. 1", "4.70",
                   "+70000000001", "demo-kitchen@example.test")
SEED_DISHES = [
    ("Борщ демонстрационный", "Свекольный суп со сметаной", "25", True),
    ("Пельмени домашние", "Говядина и свинина, 15 штук", "20", True),
    ("Салат овощной", "Огурцы, томаты, зелень", "10", True),
    ("Блины с творогом", "Три блина со сладким творогом", "15", True),
    ("Котлета с пюре", "Куриная котлета и картофельное пюре", "30", True),
    ("Плов", "Рис, баранина, морковь", "45", True),
    ("Солянка", "Мясная сборная солянка", "35", True),
    ("Вареники с вишней", "Десять вареников", "20", True),
    ("Компот", "Ягодный компот, 0,5 л", "5", True),
    ("Сырники", "Четыре сырника со сметаной", "15", True),
]
SEED_CUSTOMERS = [
    ("+70000000011", "Анна", "Образцова"),
    ("+70000000012", "Борис", "Примеров"),
    ("+70000000013", "Вера", "Демонстрова"),
]
SEED_COURIERS = [
    ("+70000000021", "Глеб", "Доставкин", "А001АА00", "Demo Hatch", "4.80", True),
    ("+70000000022", "Дина", "Быстрова", "В002ВВ00", "Demo Van", "4.60", True),
]
SEED_TIME = datetime(2025, 1, 1, 0, 0, 0)

SEEDED_TABLES = ("statuses", "restaurants", "dishes", "customers", "couriers")


def _frame(t: Tables, name: str, rows: list[tuple], columns: list[str]) -> DataFrame:
    """Seed rows given as text, cast to the table's declared types (helper columns to long)."""
    df = t.spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    schema = SPECS[name].schema
    return df.select(
        *[
            F.col(c).cast(schema[c].dataType if c in schema.fieldNames() else "long").alias(c)
            for c in columns
        ]
    )


def _text(value) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = SPECS[name].schema
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def seed_reference_data(t: Tables) -> tuple[DataFrame, Tables]:
    """Load the seed bundle; returns rows added per table and the new bundle."""
    spark = t.spark
    seed_ids = [i for i, _ in SEED_STATUSES]
    # At most six ids come back: the seed ids that are already present.
    present = {
        r.status_id
        for r in t.statuses.filter(F.col("status_id").isin(seed_ids))
        .select("status_id")
        .distinct()
        .collect()
    }
    missing = [(str(i), n) for i, n in SEED_STATUSES if i not in present]
    new_statuses = _frame(t, "statuses", missing, ["status_id", "status_name"])
    counts = {"statuses": len(missing)}

    name = SEED_RESTAURANT[0]
    existing = t.restaurants.filter(F.col("name") == name).agg(F.min("restaurant_id")).first()[0]
    if existing is None:
        restaurant_id = last_keys(t, ["restaurants"])["restaurants"] + 1
        new_restaurants = _frame(
            t,
            "restaurants",
            [(str(restaurant_id),) + SEED_RESTAURANT],
            ["restaurant_id", "name", "location", "rating", "phone_number", "email"],
        )
    else:
        restaurant_id = int(existing)
        new_restaurants = spark.createDataFrame([], SPECS["restaurants"].schema)
    counts["restaurants"] = 0 if existing is not None else 1

    has_menu = t.dishes.filter(F.col("restaurant_id") == restaurant_id).limit(1).count() > 0
    counts["dishes"] = 0 if has_menu else len(SEED_DISHES)
    if has_menu:
        new_dishes = spark.createDataFrame([], SPECS["dishes"].schema)
    else:
        rows = [
            (str(i), str(restaurant_id), n, d, c, str(a).lower())
            for i, (n, d, c, a) in enumerate(SEED_DISHES)
        ]
        menu = _frame(
            t, "dishes", rows,
            ["_seq", "restaurant_id", "name", "description", "cooking_time", "is_available"],
        )
        new_dishes = assign_dense_keys(
            menu, ["_seq"], last_keys(t, ["dishes"])["dishes"], "dish_id"
        ).drop("_seq")

    def if_empty(table: str, rows: list[tuple], columns: list[str], key: str) -> DataFrame:
        if t[table].limit(1).count() > 0:
            counts[table] = 0
            return spark.createDataFrame([], SPECS[table].schema)
        counts[table] = len(rows)
        text_rows = [(str(i),) + tuple(_text(v) for v in r) for i, r in enumerate(rows)]
        base = _frame(t, table, text_rows, ["_seq"] + columns)
        return assign_dense_keys(base, ["_seq"], 0, key).drop("_seq")

    new_customers = if_empty(
        "customers", SEED_CUSTOMERS, ["phone_number", "first_name", "last_name"], "customer_id"
    ).withColumn("created_at", F.lit(SEED_TIME.isoformat(sep=" ")).cast("timestamp_ntz"))
    new_couriers = if_empty(
        "couriers",
        SEED_COURIERS,
        ["phone_number", "first_name", "last_name", "car_number", "car_model", "rating", "is_active"],
        "courier_id",
    )
    added = {
        "statuses": new_statuses,
        "restaurants": new_restaurants,
        "dishes": new_dishes,
        "customers": new_customers,
        "couriers": new_couriers,
    }
    added = {k: _conform(v, k) for k, v in added.items()}
    outcome = spark.createDataFrame(
        [(k, counts[k]) for k in SEEDED_TABLES], "table_name string, rows_added bigint"
    )
    new = t.replace(**{k: _conform(t[k], k).unionByName(v) for k, v in added.items()})
    return outcome, new
