"""Writing table bundles as Parquet snapshots.

A job never writes over the folder it read: it writes a complete new snapshot
to a fresh folder, so readers of the old snapshot are undisturbed and a failed
run leaves nothing half-changed behind.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablespoon.sources.concurrent import run_all
from tablespoon.sources.key_marks import KEY_MARKS, KEYED_TABLES, last_keys, stored_marks
from tablespoon.sources.tables import Tables, read_table, table_path


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(t: Tables, folder: str, names: Iterable[str]) -> Tables:
    """Write the named tables of ``t`` and their key marks under ``folder`` (side by side)
    and return the bundle read back."""
    names = list(names)
    run_all([lambda name=name: write_table(t[name], folder, name) for name in names])
    write_key_marks(t, folder, names)
    return Tables.from_folder(t.spark, folder)


def write_key_marks(t: Tables, folder: str, names: Iterable[str]) -> None:
    """Carry the key marks of the bundle's own folder over to ``folder``, raised to the keys of
    the named tables that were written there."""
    keyed = [name for name in names if name in KEYED_TABLES]
    written = t.replace(**{name: read_table(t.spark, folder, name) for name in keyed})
    marks = stored_marks(t.spark, t.folder) | last_keys(written, keyed)
    write_table(t.spark.createDataFrame(list(marks.items()), "table_name string, last_key bigint"), folder, KEY_MARKS)


def write_result(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a job's outcome table and return it read back from the files."""
    path = write_table(df, folder, name)
    return spark.read.parquet(path)
