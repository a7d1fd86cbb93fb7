"""Adding rows to any core table with generated keys.

New rows are checked as a batch before anything is written: field rules (the
edit form's required fields, lengths and ranges), references (every foreign key
must name an existing stored parent), and unique keys (against stored rows). Rows that pass and share
a unique value are settled in the order of their requests: the first is added, as if rows came one by one.
Accepted rows get dense keys above the table's largest key ever; rejected rows are
reported with their reasons and written nowhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablespoon.functions.expressions import cooking_minutes, strip_ws
from tablespoon.functions.keys import assign_dense_keys
from tablespoon.operators.common import first_rows
from tablespoon.schema import CORE_TABLES, FOREIGN_KEYS, SPECS
from tablespoon.sources.key_marks import last_keys
from tablespoon.sources.tables import Tables

# Columns that the edit form strips of surrounding white space before saving.
STRIPPED = {
    "customers": ("phone_number", "first_name", "last_name"),
    "restaurants": ("name", "location"),
    "dishes": ("name", "description"),
    "couriers": ("phone_number", "first_name", "last_name", "car_number"),
}


def _field_checks(table: str) -> list[tuple[str, Column]]:
    spec = SPECS[table]
    checks = []
    for c in spec.required:
        if (c,) == spec.key:  # generated
            continue
        col = F.col(c)
        missing = col.isNull()
        if isinstance(spec.schema[c].dataType, T.StringType):
            missing = missing | (col == "")
        elif c.endswith("_id"):
            missing = missing | (col == 0)
        checks.append((f"missing {c}", missing))
    for c, n in spec.max_length.items():
        checks.append((f"{c} longer than {n}", F.char_length(c) > n))
    if table in ("restaurants", "couriers"):
        checks.append(("rating outside 0-5", (F.col("rating") < 0) | (F.col("rating") > 5)))
    if table == "order_items":
        checks.append(("quantity outside 1-10", (F.col("quantity") < 1) | (F.col("quantity") > 10)))
    if table == "reviews":
        checks.append(("rating outside 1-5", (F.col("rating") < 1) | (F.col("rating") > 5)))
    return checks


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def check_inserts(
    t: Tables, table: str, rows: DataFrame, keep: Callable[[DataFrame], DataFrame] = _checkpointed
) -> DataFrame:
    """``rows`` (a ``row_ref`` column plus any of the table's other columns) as they would be
    stored, with ``ok``, ``reasons`` and, for accepted rows, their new key.

    Only single-column keys are generated; order lines (keyed by order and dish) must
    give both ids. Rows are taken in the order of ``row_ref``, which is unique. ``keep`` stores the
    passes that settle rows asking for the same unique value.
    """
    spec = SPECS[table]
    key = spec.first_column
    generated = len(spec.key) == 1
    cols = [f.name for f in spec.schema.fields if not (generated and f.name == key)]
    shaped = rows.select(
        "row_ref",
        *[
            (
                strip_ws(c) if c in STRIPPED.get(table, ()) else F.col(c)
            ).cast(spec.schema[c].dataType).alias(c)
            if c in rows.columns
            else F.lit(None).cast(spec.schema[c].dataType).alias(c)
            for c in cols
        ],
    )
    if table == "dishes":
        shaped = shaped.withColumn("cooking_time", cooking_minutes("cooking_time").cast("string"))
    if table == "order_items":
        shaped = shaped.withColumn("quantity", F.coalesce("quantity", F.lit(1)))
    checks = _field_checks(table)
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        parents = (
            t[parent].select(F.col(SPECS[parent].first_column).alias(column))
            .join(shaped.select(column).distinct(), column, "left_semi")
            .distinct()
        )
        flag = f"_has_{column}"
        shaped = shaped.join(parents.withColumn(flag, F.lit(True)), column, "left")
        checks.append((f"unknown {column}", F.col(column).isNotNull() & F.col(flag).isNull()))
    unique_sets = [list(names) for names in (*spec.unique, *(() if generated else (spec.key,)))]
    for names in unique_sets:
        flag = "_taken_" + "_".join(names)
        stored = (
            t[table].select(*names)
            .join(shaped.select(*names).distinct(), names, "left_semi")
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        shaped = shaped.join(stored, names, "left")
        checks.append((f"duplicate {','.join(names)}", F.col(flag).isNotNull()))
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    evaluated = shaped.withColumn("reasons", reasons)
    if unique_sets:
        evaluated = _settle_clashes(evaluated.select("row_ref", *cols, "reasons"), unique_sets, keep)
    evaluated = evaluated.withColumn("ok", F.size("reasons") == 0)
    if generated:
        base = last_keys(t, [table])[table]
        keys = assign_dense_keys(evaluated.filter("ok").select("row_ref"), ["row_ref"], base, key)
        evaluated = evaluated.join(keys, "row_ref", "left")
    return evaluated.select("row_ref", "ok", "reasons", *spec.columns)


def _settle_clashes(
    rows: DataFrame, unique_sets: list[list[str]], keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``rows`` with a reason added where an earlier accepted row has the same unique value."""
    rows = keep(rows)
    valid = rows.where(F.size("reasons") == 0).withColumn("_place", F.col("row_ref"))
    accepted = rows.join(first_rows(valid, unique_sets, keep).withColumnRenamed("_place", "row_ref"), "row_ref", "left_semi")
    found = []
    for i, names in enumerate(unique_sets):
        holders = accepted.dropna(subset=names).select(*names, F.col("row_ref").alias(f"_holder_{i}"))
        rows = rows.join(holders, names, "left")
        found.append(F.when(F.col(f"_holder_{i}") < F.col("row_ref"), F.lit(f"duplicate {','.join(names)}")))
    reasons = F.array_union("reasons", F.array_compact(F.array(*found)))
    return rows.withColumn("reasons", reasons)


def with_accepted(t: Tables, table: str, checked: DataFrame) -> Tables:
    """The bundle with the accepted rows of ``check_inserts`` appended to ``table``."""
    new_rows = checked.filter("ok").select(*SPECS[table].columns)
    return t.replace(**{table: t[table].unionByName(new_rows)})


def insert_outcome(table: str, checked: DataFrame) -> DataFrame:
    """Per row_ref: ok, reasons and the new key (an order line's order_id)."""
    return checked.select(
        "row_ref", "ok", "reasons", F.when(F.col("ok"), F.col(SPECS[table].first_column)).alias("new_key")
    )


def insert_records(t: Tables, table: str, rows: DataFrame) -> tuple[DataFrame, Tables]:
    """Insert ``rows`` into ``table``: the outcome per row_ref, and the grown bundle."""
    checked = check_inserts(t, table, rows)
    return insert_outcome(table, checked), with_accepted(t, table, checked)


def requested_rows(requests: DataFrame, table: str) -> DataFrame:
    """The feed's rows for one table, resends once, in the form ``check_inserts`` takes."""
    rows = requests.filter(F.col("table_name") == table)
    if table == "reviews":
        rows = rows.withColumn("rating", F.col("review_rating"))
    return rows.distinct().withColumnRenamed("request_id", "row_ref")


def unknown_tables(requests: DataFrame) -> DataFrame:
    """Outcome of requests whose table is none of the core tables; names match exactly."""
    return (
        requests.filter(~F.col("table_name").isin(*CORE_TABLES))
        .select("table_name", F.col("request_id").alias("row_ref"))
        .distinct()
        .select(
            "table_name",
            "row_ref",
            F.lit(False).alias("ok"),
            F.array(F.lit("unknown table")).alias("reasons"),
            F.lit(None).cast("bigint").alias("new_key"),
        )
    )
