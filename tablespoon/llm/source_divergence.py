"""How far the sources of each language differ in the words they use.

Every (language, source) group gets a share for each of its language's terms, from the term's
count there. Two groups differ in a term by (p - q)^2 / (p + q), in whole numbers, and the sum
over all terms is their divergence.

Most groups lack most terms, so their counts repeat in long runs. A group's counts are therefore
kept as a segment tree over term ids in which equal subtrees are one node. Two trees are priced
by walking them together, each pair of nodes once. Terms are dealt into segments of about a
thousand. A segment's trees are built and walked in one task, and the sums of all segments
are added up, so that no task depends on the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE = 1_000_000_000
_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_SEGMENT = 1024
_TILE = 64
_CHUNK_BYTES = 1 << 22


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term and group; the empty term stands for the group itself."""

    def counted(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), _BETWEEN_TERMS)
        row = pc.list_parent_indices(words).to_numpy()
        word = pc.list_flatten(words).dictionary_encode()
        width = len(word.dictionary)
        pairs, n = np.unique(row * width + word.indices.to_numpy(), return_counts=True)
        lang, source = (rows[c].dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
        _, first, group = np.unique(lang * len(rows) + source, return_index=True, return_inverse=True)
        keys, inverse = np.unique(group[pairs // width] * width + pairs % width, return_inverse=True)
        home = pa.array(first[keys // width])
        return pa.RecordBatch.from_arrays(
            [
                rows["lang"].take(home),
                rows["source"].take(home),
                word.dictionary.take(pa.array(keys % width)),
                pa.array(np.bincount(inverse, weights=n).astype(np.int64)),
                pa.array(np.bincount(inverse)),
            ],
            ["lang", "source", "term", "n", "docs"],
        )

    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            room = (ends[first - 1] if first else 0) + _CHUNK_BYTES
            last = max(int(np.searchsorted(ends, room, side="right")), first + 1)
            yield counted(batch.slice(first, last - first))
            first = last


def shares(counts: np.ndarray, totals: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Each count's share of its group's ``totals``, smoothed over the language's ``terms``."""
    if len(counts) and counts.max() >= 1 << 33:  # a billion times as much leaves 64 bits
        counts = counts.astype(object)
    return (1 + SHARE * (counts + 2) // np.maximum(totals + 2 * terms, 1)).astype(np.int64)


def price_trees(counts: np.ndarray, totals: np.ndarray, terms: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Divergence of the groups ``one[i]`` and ``other[i]`` over the terms of a segment.

    ``counts`` has a row for each group and a column for each term; ``totals`` are the groups'
    counts over all ``terms`` of the language.
    """
    depth = max(counts.shape[1] - 1, 0).bit_length()
    padded = np.full((len(counts), 1 << depth), -1, dtype=np.int64)
    padded[:, : counts.shape[1]] = counts
    # From the leaves up, equal counts and then equal pairs of children become one node.
    leaves, nodes = np.unique(padded, return_inverse=True)
    nodes = nodes.reshape(padded.shape)
    children = []
    for _ in range(depth):
        width = int(nodes.max()) + 1
        pairs, parents = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
        children.append((pairs // width, pairs % width))
        nodes = parents.reshape(len(counts), -1)
    # From the roots down, each pair of nodes that two groups have in the same place is met once.
    a, b, pair = nodes[one, 0], nodes[other, 0], np.arange(len(one))
    steps = []
    for left, right in reversed(children):
        width = max(int(left.max()), int(right.max())) + 1
        below = np.concatenate([left[a] * width + left[b], right[a] * width + right[b]])
        keys, where = np.unique(np.tile(pair, 2) * width**2 + below, return_inverse=True)
        steps.append(where.reshape(2, -1))
        pair, a, b = keys // width**2, keys // width % width, keys % width
    p = shares(leaves[a], totals[one[pair]], terms)
    q = shares(leaves[b], totals[other[pair]], terms)
    prices = np.where(leaves[a] >= 0, (p - q) ** 2 // (p + q), 0)
    for left, right in reversed(steps):
        prices = prices[left] + prices[right]
    return prices


def _price_segment(rows: pa.Table) -> pa.Table:
    """Divergence of each pair of sources from two tiles, over one segment of terms."""
    places = rows["places"].combine_chunks().fill_null([])
    counts = np.zeros((len(rows), rows["width"][0].as_py()), dtype=np.int64)
    held = places.flatten()
    counts[pc.list_parent_indices(places).to_numpy(), held.field("at").to_numpy()] = held.field("n").to_numpy()
    tile = rows["tile"].to_numpy()
    one, other = np.triu_indices(len(rows), 1)
    wanted = (tile[one] != tile[other]) | (rows["low"][0].as_py() == rows["high"][0].as_py())
    one, other = one[wanted], other[wanted]
    prices = price_trees(counts, rows["total"].to_numpy(), rows["terms"][0].as_py(), one, other)
    source = rows["source"].combine_chunks()
    both = pa.array(np.concatenate([one, other])), pa.array(np.concatenate([other, one]))
    return pa.table(
        {
            "lang": pa.repeat(rows["lang"][0], 2 * len(one)).cast(pa.string()),
            "source": source.take(both[0]),
            "item": source.take(both[1]),
            "value": pa.array(np.tile(prices, 2)),
        }
    )


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + {SHARE}BD * ({count} + 2) div ({total} + 2 * terms)")


def audit_sources(docs: DataFrame) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty strings. Terms are runs
    of letters and other characters beyond ASCII, A-Z in lower case; a language keeps
    those in at least ten of its documents. Equal rows are documents of their own.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part "pair",
    ``item`` is each other source of the language and ``value`` the divergence, 0 where the
    language keeps no term. In part "term", it is one of the ten terms in which the source
    exceeds its language most. Ranks start at 1 with the largest value; ties go to the smaller item.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(
        texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "term_counts",
    )
    kept = (
        counts.where("term <> ''")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= LEAST_DOCUMENTS)
    )
    languages = counts.select("lang", "source").distinct().groupBy("lang").agg(F.count("*").alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    languages = stored(languages.join(sizes, "lang", "left").na.fill(0), "languages")
    segment = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / _SEGMENT)).alias("segment")
    place = Window.partitionBy("lang", "segment").orderBy(F.desc("lang_n"), "term")
    terms = stored(
        kept.join(languages, "lang")
        .select("lang", "term", "lang_n", segment)
        .withColumn("at", F.row_number().over(place) - 1),
        "terms",
    )
    used = stored(counts.join(terms, ["lang", "term"]).drop("docs"), "used_terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0).join(languages, "lang")
    )

    tiles = F.ceil(F.col("sources") / _TILE)
    segments = terms.groupBy("lang", "segment").agg(F.count("*").cast("int").alias("width"))
    held = used.groupBy("lang", "segment", "source").agg(F.collect_list(F.struct("at", "n")).alias("places"))
    pairs = (
        groups.join(segments, "lang", "left")
        .na.fill(0)
        .withColumn("tile", F.pmod(F.xxhash64("source"), tiles))
        .join(held, ["lang", "segment", "source"], "left")
        .withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
        .withColumns({"low": F.least("tile", "beside"), "high": F.greatest("tile", "beside")})
        .groupBy("lang", "segment", "low", "high")
        .applyInArrow(_price_segment, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )
    marks = (
        used.join(groups, ["lang", "source"])
        .withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
        .where("p > q")
        .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"), F.lit("term").alias("part"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(marks.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
