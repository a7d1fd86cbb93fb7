"""Shards by rendezvous hashing: a record's key and the shards alone decide its place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.llm.columns import free_name
from tablespoon.llm.stored import stored

_SLOT_GROUP = 20_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, with the highest weighted score for a 64-bit ``key``.

    A shard's score depends only on the key and itself. Another shard therefore takes
    rows only into itself, and a removed one gives up only its own. Each shard's share
    of the keys is its share of the weights.
    """

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("wait"), F.lit(shard).alias("shard"))

    # The smallest -ln(u) / w is the largest -w / ln(u).
    return F.array_min(F.array(*(score(i, w) for i, w in enumerate(weights) if w > 0)))["shard"]


def record_key() -> Column:
    """A key that stays the same however often and in whatever order rows are read.

    Rows without an id are keyed by their text, or they would all meet in one shard.
    """
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text", F.lit(1)))


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in a shard and a slot of it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``law`` ("key"), ``shard``, ``slot`` (0, 1, 2, ... within the shard) and
    ``grown_shard``, the row's shard if one more of average weight were added. Null text
    counts as empty. Equal rows share a shard and take slots of their own.

    Slots follow a hash that also tells equal rows apart: rows are counted in small hash ranges, and
    a row's slot is the number of rows in earlier ranges of its shard plus its rank in its own.
    """
    text = F.coalesce("text", F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            rendezvous_shard(record_key(), weights).alias("shard"),
            rendezvous_shard(record_key(), grown).alias("grown_shard"),
            F.xxhash64("doc_id", "text", F.monotonically_increasing_id()).alias("mark"),
        ),
        "shards",
    )
    ranges = placed.count() // _SLOT_GROUP + 1
    placed = placed.withColumn("range", F.pmod("mark", F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "range")
        .agg(F.count("*").alias("rows"))
        .select("shard", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    rank = F.row_number().over(Window.partitionBy("shard", "range").orderBy("mark", "doc_id", "text_crc32"))
    return (
        placed.withColumn("rank", rank - 1)
        .join(starts, ["shard", "range"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("rank")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def with_shard(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) with their ``shard``; no row moves for it.

    If ``docs`` has a column of that name, it stays, and the new one is called ``shard_``.
    """
    return docs.withColumn(free_name(docs, "shard"), rendezvous_shard(record_key(), weights))
