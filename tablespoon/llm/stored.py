"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablespoon.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later stages, and tasks rerun after an executor is lost,
    start from the written files instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
