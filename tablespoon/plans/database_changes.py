"""What a relational database must insert, update and delete to match a newer snapshot.

Tables are compared by key in one join each. The changes are written as numbered sets, to be
applied in that order: parents are inserted before their children, and deleted after them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.plans.nightly import update_tables
from tablespoon.schema import CORE_TABLES, SPECS
from tablespoon.sources.concurrent import run_all
from tablespoon.sources.snapshot import write_result
from tablespoon.sources.tables import Tables


def set_name(kind: str, table: str) -> str:
    """Name of a written set, which starts with its place in the order of application."""
    # The core tables are listed with every parent before its children.
    place, n = CORE_TABLES.index(table), len(CORE_TABLES)
    order = {"insert": place, "update": n + place, "delete": 3 * n - 1 - place}[kind]
    return f"{order + 1:02d}_{kind}_{table}"


def _changed_values(table: str) -> Column:
    """A map of the changed columns to their new values as text."""
    pairs = [
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(F.lit(c), F.col(f"new.{c}").cast("string")))
        for c in SPECS[table].columns[1:]
    ]
    return F.map_from_entries(F.array_compact(F.array(*pairs)))


def compare_by_key(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ, by the table's first column: ``old`` and ``new`` (one is NULL where the
    other table alone has the key)."""
    key, *others = SPECS[table].columns
    sides = [df.select(key, F.struct(*others).alias(side)) for side, df in (("old", old), ("new", new))]
    return sides[0].join(sides[1], key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


def compare_whole_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows with ``surplus``, how often more (or, below zero, less) they stand in ``new``."""
    sides = old.withColumn("surplus", F.lit(-1)).unionByName(new.withColumn("surplus", F.lit(1)))
    return sides.groupBy(*old.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def _change_sets(table: str, before: Tables, after: Tables, dest: str) -> dict[str, DataFrame]:
    spark = before.spark
    if table == "order_items":
        rows = write_result(spark, compare_whole_rows(before[table], after[table]), f"{dest}/differences", table)
        each = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("surplus"))))
        columns = SPECS[table].columns
        return {"insert": each.where("surplus > 0").select(*columns), "delete": each.where("surplus < 0").select(*columns)}
    rows = write_result(spark, compare_by_key(table, before[table], after[table]), f"{dest}/differences", table)
    key = SPECS[table].first_column
    return {
        "insert": rows.where("old is null").select(key, "new.*"),
        "update": rows.where("old is not null and new is not null").select(key, _changed_values(table).alias("new_values")),
        "delete": rows.where("new is null").select(key),
    }


def write_database_changes(before: Tables, after: Tables, dest: str) -> DataFrame:
    """Write every set of changes below ``dest``/changes and return their counts per table.

    Inserts hold whole rows, updates the key and a map of the changed columns, deletes the key.
    ``order_items`` has no key of its own, so its deletes hold whole rows and it has no updates.
    """

    def export(table: str) -> DataFrame:
        sets = {
            kind: write_result(before.spark, rows, f"{dest}/changes", set_name(kind, table))
            for kind, rows in _change_sets(table, before, after, dest).items()
        }
        counts = [
            rows.select(
                F.lit(kind).alias("kind"),
                (F.size("new_values") if kind == "update" else F.lit(0)).alias("changed"),
            )
            for kind, rows in sets.items()
        ]
        return reduce(DataFrame.unionByName, counts).agg(
            F.lit(table).alias("table_name"),
            *(F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("insert", "update", "delete")),
            F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("values_changed"),
        )

    return reduce(DataFrame.unionByName, run_all([lambda n=n: export(n) for n in CORE_TABLES]))


def export_database_changes(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Apply the nightly changes to ``source`` and write what they mean for its database."""
    before, _, after = update_tables(spark, source, f"{dest}/update")
    return write_database_changes(before, after, dest)
