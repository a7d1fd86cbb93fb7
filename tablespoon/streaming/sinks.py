"""Streaming sources and exactly-once file sinks.

Sources read a table's files as a stream with its declared schema. Sinks are
``foreachBatch`` functions that write each micro-batch to a folder named after
its epoch, overwriting that folder only: a batch that is replayed after a crash
(same epoch, same input offsets from the checkpoint) replaces its own earlier
attempt, so the sink holds every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablespoon.schema import spec

REFRESH = "30 seconds"
# Batches after which an update-mode log is folded, so that reading it stays short.
COMPACT_EVERY = 100


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table's Parquet files as a stream, new files picked up as they land.

    The path is written as a glob so that it may be one file or a folder of parts.
    """
    reader = spark.readStream.schema(spec(name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")


def epoch_path(sink: str, epoch: int) -> str:
    return f"{sink}/epoch={epoch}"


def write_epoch(df: DataFrame, sink: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(sink, epoch))


def start(
    writer: DataStreamWriter, checkpoint: str, available_now: bool, name: str | None = None
) -> StreamingQuery:
    """Start with a checkpoint; either drain what is there now or refresh every 30 s."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=REFRESH)
    return writer.start()


def read_epochs(spark: SparkSession, sink: str) -> DataFrame | None:
    try:
        return spark.read.parquet(sink)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _newest_folder(sink: str) -> str:
    return f"{sink}_newest"


def write_state(df: DataFrame, sink: str, epoch: int) -> None:
    """Write an epoch that holds the whole state, then name it as the newest complete one.

    Two one-row markers take turns, so the earlier one stays readable while the other is
    written.
    """
    write_epoch(df, sink, epoch)
    marker = df.sparkSession.createDataFrame([(epoch,)], "newest long")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{_newest_folder(sink)}/turn={epoch % 2}")


def latest_epoch(spark: SparkSession, sink: str) -> DataFrame | None:
    """The rows of the newest complete epoch of a sink written by ``write_state``.

    Reads two markers and that epoch's folder, however long the stream has run.
    """
    markers = read_epochs(spark, _newest_folder(sink))
    if markers is None:
        return None
    newest = markers.agg(F.max("newest")).first()[0]
    return spark.read.parquet(epoch_path(sink, newest))


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold an update-mode log: for every key, the row of its newest epoch."""
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return (
        rows.withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 1)
        .drop("_rank", "epoch")
    )


def _bases_folder(sink: str) -> str:
    return f"{sink}_compacted"


def compact_log(spark: SparkSession, sink: str, keys: Sequence[str]) -> int | None:
    """Fold an update-mode log into a base holding the newest row of every key.

    The base for epochs up to N is written to its own folder; the epoch folders
    stay where they are. Readers then take the newest base plus the epochs after
    it, so reading stays proportional to the number of keys, not to the length of
    the stream. Returns N, or None when there is nothing to fold.
    """
    current = _log_rows(spark, sink)
    if current is None:
        return None
    upto = current.agg(F.max("epoch")).first()[0]
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    folded = (
        current.filter(F.col("epoch") <= upto)
        .withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
    folded.write.mode("overwrite").parquet(f"{_bases_folder(sink)}/upto={upto}")
    return upto


def write_log(df: DataFrame, sink: str, epoch: int, keys: Sequence[str]) -> None:
    """Write an epoch of an update-mode log, and fold the log every ``COMPACT_EVERY`` epochs."""
    write_epoch(df, sink, epoch)
    if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_log(df.sparkSession, sink, keys)


def _log_rows(spark: SparkSession, sink: str) -> DataFrame | None:
    """Rows of the newest base (if any) and of every epoch after it, with their epoch."""
    epochs = read_epochs(spark, sink)
    if epochs is None:
        return None
    bases = read_epochs(spark, _bases_folder(sink))
    if bases is None:
        return epochs
    upto = bases.agg(F.max("upto")).first()[0]
    base = bases.filter(F.col("upto") == upto).drop("upto")
    return base.unionByName(epochs.filter(F.col("epoch") > upto))


def current_from_log(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of every key of an update-mode log, using its compacted base."""
    rows = _log_rows(spark, sink)
    return None if rows is None else latest_per_key(rows, keys)
