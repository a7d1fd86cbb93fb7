"""Loading the core tables under the rules of a relational schema.

A row is refused for the first rule it breaks: its own fields, a reference to a row that
was not loaded, or a key value that a loaded row already has. What is left can be loaded
into a database that enforces these rules; what was refused is kept with its cause.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.operators.common import first_rows
from tablespoon.operators.quality import breaks_field_rules
from tablespoon.plans.ingest import conform
from tablespoon.schema import CORE_TABLES, FOREIGN_KEYS, SPECS
from tablespoon.sources.concurrent import run_all
from tablespoon.sources.snapshot import write_result, write_table
from tablespoon.sources.tables import Tables, empty_table

CAUSES = ("bad_fields", "bad_references", "repeated_keys")

# Each group refers only to tables of the groups before it.
LOAD_ORDER = (
    ("statuses", "customers", "restaurants", "couriers"),
    ("dishes", "food_orders"),
    ("order_items", "deliveries", "reviews"),
)


def with_cause(rows: DataFrame, name: str, loaded: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``cause``, the first reason why a row of table ``name`` can't load, or null.

    ``loaded`` holds the loaded rows of the tables that ``name`` refers to.
    """
    spec = SPECS[name]
    dangles = F.lit(False)
    for child, column, parent in FOREIGN_KEYS:
        if child == name:
            known = loaded[parent].select(F.col(SPECS[parent].first_column).alias(column), F.lit(True).alias(f"_has_{column}"))
            rows = rows.join(known, column, "left")
            dangles = dangles | F.col(f"_has_{column}").isNull()
    rows = rows.select(
        *spec.columns, F.when(breaks_field_rules(name), "bad_fields").when(dangles, "bad_references").alias("cause")
    )
    # Rows are distinct, so a hash of all columns settles the order among equal first columns.
    mark = F.xxhash64(*spec.columns)
    if spec.unique:
        rows = keep(rows.withColumn("_place", F.struct(spec.first_column, mark.alias("mark"))))
        firsts = first_rows(rows.where("cause is null"), [list(k) for k in (spec.key, *spec.unique)], keep)
        rows = rows.join(firsts.withColumn("_loads", F.lit(True)), "_place", "left")
        repeated = F.col("_loads").isNull()
    else:
        # Ranked by one sort, with the rows that can load before the others. A key with a null clashes with nothing.
        in_turn = Window.partitionBy(*spec.key).orderBy(F.col("cause").isNotNull(), mark)
        rows = rows.withColumn("_place", F.row_number().over(in_turn))
        repeated = (F.col("_place") > 1) & reduce(Column.__and__, (F.col(c).isNotNull() for c in spec.key))
    return rows.select(*spec.columns, F.coalesce("cause", F.when(repeated, "repeated_keys")).alias("cause"))


def enforce_constraints(t: Tables, dest: str) -> DataFrame:
    """Write the rows that load to ``dest``/snapshot and all others to ``dest``/quarantine.

    A null quantity of an order line becomes 1 and exact copies become one row first. Rows load in
    the order of their first column. An absent table counts as empty. Returns per table the rows
    read, those loaded, and those refused per cause.
    """
    loaded: dict[str, DataFrame] = {}
    steps = itertools.count()

    def keep(rows: DataFrame) -> DataFrame:
        return write_result(t.spark, rows, f"{dest}/steps", f"step_{next(steps)}")

    def load(name: str) -> tuple:
        rows = conform(t[name] if t.has(name) else empty_table(t.spark, name), name)
        checked = write_result(t.spark, with_cause(rows, name, loaded, keep), f"{dest}/checked", name)
        refused = checked.where("cause is not null").withColumn("table_name", F.lit(name))
        write_table(refused, f"{dest}/quarantine", name)
        accepted = write_result(t.spark, checked.where("cause is null").drop("cause"), f"{dest}/snapshot", name)
        counts = checked.agg(F.count("*"), F.count_if(F.col("cause").isNull()), *(F.count_if(F.col("cause") == c) for c in CAUSES))
        return name, accepted, tuple(counts.first())

    counted = {}
    for group in LOAD_ORDER:
        for name, accepted, counts in run_all([lambda n=n: load(n) for n in group]):
            loaded[name] = accepted
            counted[name] = counts
    return t.spark.createDataFrame(
        [(name, *counted[name]) for name in CORE_TABLES],
        "table_name string, rows_read bigint, rows_loaded bigint, " + ", ".join(f"{c} bigint" for c in CAUSES),
    )
