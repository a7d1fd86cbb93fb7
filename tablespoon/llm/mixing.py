"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document an expected number of copies that
adds up to it. Long documents, which are rarer and teach more distant relations, are expected more often.
A document first gets the whole copies of its expected number; the fraction that is left is its chance of
one more. These copies go to documents in the order of random odds over inclusion odds, until the
source's words are met. Only where the next document is too long for what is missing is it passed over.

Each document's random number is a hash of the document and the seed, so reruns agree.
The order is cut without sorting a source: word sums over 4,096 slices of the order tell
in which slice the cut lies, and only that slice's documents are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 4096


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3
) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of
    all sizes by them. A target stops at ``most_copies`` times its source's size; what is
    over is shared again by weight among the rest.

    All sources not stopped have the same target per weight. That level is the largest of
    those found by stopping the first 0, 1, 2, ... sources in order of their limit per weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * most_copies
    stops_before = Window.orderBy(limit / F.col("weight"), "weight", "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()

    def rest(of: Column) -> Column:
        return F.sum(of).over(everything)

    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
        .withColumn(
            "level",
            (rest(F.col("source_size")) - F.coalesce(F.sum(limit).over(stops_before), F.lit(0)))
            / (rest(F.col("weight")) - F.coalesce(F.sum("weight").over(stops_before), F.lit(0.0))),
        )
        .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "level")
    )


def expected_copies(bands: DataFrame, most_copies: int, length_power: float) -> DataFrame:
    """Add ``expected`` copies of a document to rows of ``source``, ``band``, ``band_size`` and ``target``.

    A band holds the documents of a source with 2^band words or up to twice as many. Expected copies
    grow with that number to the ``length_power``, stop at ``most_copies``, and times the sizes give the target.
    As for the targets, the factor is the largest of those found by stopping the first 0, 1, 2, ... bands.
    """
    longest_first = Window.partitionBy("source").orderBy(F.desc("band"))
    longer = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    others = longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = longest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.pow(F.lit(2.0), F.col("band") * length_power)
    words_left = F.col("target") - F.coalesce(F.sum("band_size").over(longer), F.lit(0)) * most_copies
    return (
        bands.withColumn("factor", F.try_divide(words_left, F.sum(F.col("band_size") * weight).over(others)))
        .withColumn("factor", F.coalesce(F.max("factor").over(everything), F.lit(0.0)))
        .withColumn("expected", F.least(F.lit(float(most_copies)), F.col("factor") * weight))
        .drop("factor")
    )


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``size``, the number of words, ``band``, its whole binary logarithm, and ``draw``, a uniform
    number between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), 11)
    return docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "draw": (bits + 0.5) / float(1 << 53),
        }
    ).withColumn("band", F.length(F.bin("size")) - 1)


def _place() -> Column:
    """Random odds over inclusion odds, mapped from 0..infinity to 0..1."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("share")) / F.col("share")
    return F.when(F.col("share") > 0, odds / (1 + odds)).otherwise(1.0)


def _last_that_fit(placed: DataFrame, overshoot: float) -> DataFrame:
    """Per source, the last place in the order up to which sizes add up to ``left``, and their sum.

    The document on the cut is included if at most the share ``overshoot`` of it is too much.
    A source whose documents all fit has no row.
    """
    sliced = placed.withColumn("slice", F.floor(F.col("place") * _SLICES))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut_slices = (
        sliced.groupBy("source", "slice", "left")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("before <= left and before + words > left")
        .select("source", "slice", "before")
    )
    # A range, so that repeated rows, which share a place, count together.
    in_slice = Window.partitionBy("source", "slice").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    same = F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.slice") == F.col("p.slice"))
    return (
        sliced.alias("s")
        .join(cut_slices.alias("p"), same)
        .select("s.source", "size", "left", "place", "before", "s.slice")
        .withColumn("until", F.col("before") + F.sum("size").over(in_slice))
        .groupBy("source", "slice", "before")
        .agg(F.max(F.when(F.col("until") - F.col("size") * overshoot <= F.col("left"), F.struct("place", "until"))).alias("last"))
        .select(
            "source",
            F.coalesce("last.place", F.col("slice") / _SLICES - 1e-12).alias("cut"),
            F.coalesce("last.until", "before").alias("words"),
        )
    )


def _same(*columns: str) -> Column:
    """Rows of ``s`` and ``p`` with equal values in ``columns``, NULL equalling NULL."""
    return reduce(Column.__and__, (F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}")) for c in columns))


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, length_power: float = 0.25
) -> DataFrame:
    """Per source and band of lengths: target, whole copies, chance of one more, and where the order is cut.

    The order is followed up to ``cut``, the first document too long for the words that are
    still missing (``gap``). One long document would leave a small source far from its target,
    so the order is then followed on, up to ``late_cut``, for documents no longer than the gap.

    ``sizes`` has ``source``, ``size``, ``band`` and ``draw``. It is read several times.
    """
    bands = stored(sizes.groupBy("source", "band").agg(F.sum("size").alias("band_size")), "bands")
    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")), weights, most_copies)
    bands = bands.alias("s").join(targets.alias("p"), _same("source")).select("s.*", "source_size", "target")
    whole_words = F.sum(F.col("whole") * F.col("band_size")).over(Window.partitionBy("source"))
    sources = (
        expected_copies(bands, most_copies, length_power)
        .withColumn("whole", F.floor(F.col("expected") + 1e-9))
        .withColumn("share", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
        .withColumn("left", F.col("target") - whole_words)
    )
    sources = stored(sources, "sources")

    def placed(plan: DataFrame) -> DataFrame:
        return (
            sizes.alias("s")
            .join(plan.where("share > 0").alias("p"), _same("source", "band"))
            .select("p.*", "size", _place().alias("place"))
        )

    first = _last_that_fit(placed(sources), overshoot=0)
    sources = stored(
        sources.alias("s")
        .join(first.alias("p"), _same("source"), "left")
        .select("s.*", F.coalesce("cut", F.lit(-1.0)).alias("cut"), F.coalesce(F.col("left") - F.col("words"), F.lit(0.0)).alias("gap")),
        "first_cuts",
    )
    rest = placed(sources).where("place > cut and size <= gap").withColumn("left", F.col("gap"))
    late = _last_that_fit(rest, overshoot=0.5).withColumnRenamed("cut", "late_cut")
    plan = (
        sources.alias("s")
        .join(late.alias("p"), _same("source"), "left")
        .select(
            "s.source", "s.band", "source_size", "target", "expected", "whole", "share", "cut", "gap",
            F.coalesce("late_cut", F.lit(1.0)).alias("late_cut"),
        )
    )
    # Stored, its size is known when documents are joined to it: few sources are broadcast,
    # and no document moves.
    return stored(plan, "plan")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``expected`` and drawn ``copies`` to documents that ``sized`` returned."""
    drawn = (_place() <= F.col("cut")) | ((F.col("size") <= F.col("gap")) & (_place() <= F.col("late_cut")))
    copies = F.col("whole") + F.when((F.col("share") > 0) & drawn, 1).otherwise(0)
    return (
        docs.alias("s")
        .join(plan.alias("p"), _same("source", "band"))
        .select("s.*", "source_size", "target", "expected", copies.cast("int").alias("copies"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 0,
    length_power: float = 0.25,
) -> DataFrame:
    """Per row of ``docs``, how often the mix takes it and the figures behind that.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``size``
    (words; 0 for null text), ``source_size``, ``target``, ``taken`` (size times copies),
    ``source``, ``copies`` and ``expected``, the copies to be expected over all seeds. Equal rows are drawn alike. If no document has a word, all
    targets are 0 and nothing is taken.
    """
    sizes = stored(sized(docs.select("doc_id", "source", "text"), seed).drop("text"), "sizes")
    return with_copies(sizes, mixing_plan(sizes, weights, most_copies, length_power)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies", "expected",
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 0,
    length_power: float = 0.25,
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    drawn = sized(docs.select("doc_id", "source", "text"), seed)
    plan = mixing_plan(stored(drawn.select("source", "size", "band", "draw"), "sizes"), weights, most_copies, length_power)
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    return (
        with_copies(sized(whole, seed), plan)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
