"""Removal of passages of three or more lines that already stand elsewhere in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored

_LINES = 3


def _windows(lines: Column) -> Column:
    """Two independent hashes of each run of three consecutive lines, by its position."""

    def window(i: Column) -> Column:
        run = [F.get(lines, i + k) for k in range(_LINES)]
        return F.struct(
            i.alias("at"), F.xxhash64(*run).alias("a"), F.xxhash64(F.lit(1), *run).alias("b")
        )

    return F.transform(F.sequence(F.lit(0), F.size(lines) - _LINES), window)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every later occurrence of a window of three lines from ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. The first occurrence is the one in the smallest
    ``doc_id`` (null last), then the earliest in its text. A line goes if any repeated
    window covers it, so overlapping windows remove a longer passage as one. Lines are
    compared with surrounding white space removed; windows without any other character and texts of
    fewer than three lines are left alone.

    Returns ``doc_id``, ``text`` (what is left; null stays null), ``n_lines`` and
    ``n_removed``. Rows equal in both columns count as one document, and all of them keep
    what it keeps.
    """
    lines = F.split("text", "\n", -1)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r\v\f\xa0")))
    windows = stored(
        texts.where(F.size(lines) >= _LINES)
        .select("doc_id", "mark", trimmed.alias("lines"))
        .select("doc_id", "mark", F.explode(_windows(F.col("lines"))).alias("w"))
        .where(F.col("w.a") != F.xxhash64(*[F.lit("")] * _LINES))
        .select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "mark", F.col("w.at").alias("at"), "w.a", "w.b"),
        "windows",
    )
    # Numbers only, so the aggregate needs no sort: the smallest document, then in it the
    # smallest text mark and position.
    repeated = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("doc").alias("first_doc")).where("n > 1")
    again = windows.join(repeated, ["a", "b"])
    first = (
        again.where("doc = first_doc")
        .groupBy("a", "b", "first_doc")
        .agg(F.min(F.struct("mark", "at")).alias("first"))
    )
    later = again.where("doc <> first_doc").select("doc", "mark", "at").unionAll(
        again.where("doc = first_doc")
        .join(first, ["a", "b"])
        .where(F.struct("mark", "at") != F.col("first"))
        .select("doc", "mark", "at")
    )
    covered = (
        later.select("mark", F.explode(F.sequence("at", F.col("at") + _LINES - 1)).alias("line"))
        .distinct()
        .groupBy("mark")
        .agg(F.collect_set("line").alias("covered"))
    )
    flags = F.map_from_arrays("covered", F.transform("covered", lambda _: F.lit(True)))
    kept = F.filter(lines, lambda _, i: ~F.coalesce(F.element_at(F.col("flags"), i), F.lit(False)))
    return (
        texts.join(covered.withColumn("flags", flags), "mark", "left")
        .select(
            "doc_id",
            F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
        )
        .withColumns({c: F.greatest(c, F.lit(0).cast("long")) for c in ("n_lines", "n_removed")})
    )
