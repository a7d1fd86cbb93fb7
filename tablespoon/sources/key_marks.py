"""The largest key that each table has ever held, kept beside a snapshot's tables.

New keys start above it. The id of a deleted record therefore never comes back, and a deletion
that arrives again finds nothing to delete.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.schema import CORE_TABLES, SPECS
from tablespoon.sources.tables import Tables, read_table, table_exists, table_path

KEY_MARKS = "key_marks"
KEYED_TABLES = tuple(name for name in CORE_TABLES if len(SPECS[name].key) == 1)


def stored_marks(spark: SparkSession, folder: str | None) -> dict[str, int]:
    """The marks in a snapshot folder, by table; none for a raw export."""
    if folder is None or not table_exists(spark, folder, KEY_MARKS):
        return {}
    return dict(spark.read.parquet(table_path(folder, KEY_MARKS)).collect())


def last_keys(t: Tables, names: Iterable[str]) -> dict[str, int]:
    """The largest key that each of the tables holds or, as far as its folder knows, has held."""
    names = list(names)
    marks = stored_marks(t.spark, t.folder)
    tables = [(n, t[n]) for n in names]
    # Without a mark, the stored table still has the rows that the bundle may have deleted.
    tables += [
        (n, read_table(t.spark, t.folder, n))
        for n in names
        if n not in marks and t.folder and table_exists(t.spark, t.folder, n)
    ]
    largest = [
        df.agg(F.max(SPECS[n].first_column).alias("last_key")).select(F.lit(n).alias("table_name"), "last_key")
        for n, df in tables
    ]
    last = {n: marks.get(n, 0) for n in names}
    for name, key in reduce(DataFrame.unionAll, largest).collect() if largest else ():
        last[name] = max(last[name], key or 0)
    return last
