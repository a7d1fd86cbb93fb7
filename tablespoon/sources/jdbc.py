"""Reading and writing the service's relational database over JDBC.

Reads split each table into key ranges so that every executor pulls its own
slice in parallel: the key's minimum and maximum come from one small query, and
Spark issues ``numPartitions`` range queries between them. Writes append rows in
batches from every partition. The JDBC driver of the database (MySQL, SQLite,
PostgreSQL, ...) must be on the cluster's classpath; credentials are passed in by
the caller and never defaulted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.schema import CORE_TABLES, spec
from tablespoon.sources.tables import Tables

# Rows per range query when the caller does not fix the number of partitions.
ROWS_PER_PARTITION = 1_000_000


def key_range_options(low: int | None, high: int | None, partitions: int) -> dict[str, str]:
    """Partitioning options for a key between ``low`` and ``high`` (None for an empty table)."""
    if low is None or high is None:
        return {}
    parts = max(1, min(partitions, high - low + 1))
    return {
        "lowerBound": str(low),
        "upperBound": str(high + 1),
        "numPartitions": str(parts),
    }


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str],
    partitions: int | None = None,
    db_table: str | None = None,
) -> DataFrame:
    """One table read in parallel by ranges of its first column, cast to its declared schema."""
    table_spec = spec(name)
    key = table_spec.first_column
    source = db_table or name
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, **properties)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {source}")
        .load()
        .first()
    )
    low, high, rows = bounds[0], bounds[1], int(bounds[2] or 0)
    wanted = partitions or max(1, rows // ROWS_PER_PARTITION + 1)
    reader = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=source, **properties)
        .option("fetchsize", "10000")
    )
    ranges = key_range_options(
        None if low is None else int(low), None if high is None else int(high), wanted
    )
    if ranges:
        reader = reader.option("partitionColumn", key).options(**ranges)
    df = reader.load()
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in table_spec.schema.fields
        ]
    )


def read_database_snapshot(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    names: Iterable[str] = CORE_TABLES,
    partitions: int | None = None,
) -> Tables:
    """The core tables read from the database, as a bundle."""
    return Tables(
        spark, {n: read_table_jdbc(spark, url, n, properties, partitions) for n in names}
    )


def write_database_tables(
    t: Tables,
    url: str,
    properties: Mapping[str, str],
    appended: Mapping[str, DataFrame],
    batch_size: int = 10_000,
) -> None:
    """Append new rows (for example the orders, lines and deliveries of an intake run)."""
    for name, rows in appended.items():
        (
            rows.select(*spec(name).columns)
            .write.format("jdbc")
            .options(url=url, dbtable=name, **properties)
            .option("batchsize", str(batch_size))
            .option("isolationLevel", "READ_COMMITTED")
            .mode("append")
            .save()
        )
