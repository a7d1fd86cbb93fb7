"""Groups of texts whose word n-gram sets are nearly equal.

Texts link when the Jaccard similarity of their shingle sets reaches a threshold;
a group is what links connect. The join runs in four steps:

1. Equal sets collapse to their smallest document id, however many copies there are.
2. Sets that could link are brought together. Each set has a number of keys, each the
   combined hash of its four smallest shingles in one random order; sets of similarity
   s share a key with probability s^4. As many keys are made as leave a linking pair
   without a common key with probability 1e-7. Within a key, sets whose lengths or
   coarse shingle histograms are too far apart to link are told apart again. Where a key is
   shared by very many sets, those sets meet on their rarest shingles instead: two sets that
   link have at least one of these in common.
3. Each such family is joined on a prefix tree (``prefix_tree_links``), once.
4. Links become groups by connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.columns import free_name
from tablespoon.llm.components import connected_components
from tablespoon.llm.prefix_tree import prefix_tree_links
from tablespoon.llm.shingles import distinct_shingles, mix, row_chunks
from tablespoon.llm.stored import stored

_SMALLEST = 4
_SHORT_SET = 20
_BINS = 64
_BLOCK = 128
_GROUP_ROWS = 8192
_COUNTERS = 1 << 16
_MISS = 1e-7


def key_count(percent: int) -> int:
    """Keys per set that leave a pair at the threshold unmatched with probability 1e-7."""
    return math.ceil(math.log(_MISS) / math.log(1 - (percent / 100) ** _SMALLEST))


def _group_keys(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    keys = []
    for order in orders:
        ranked = shingles * order
        if len(ranked) > _SMALLEST:
            ranked = np.partition(ranked, _SMALLEST - 1)[:_SMALLEST]
        keys.append(mix(ranked).sum(dtype=np.uint64) ^ order)
        if len(shingles) <= _SHORT_SET:
            keys.append(mix(ranked.min(keepdims=True) + order)[0])
    return np.array(keys, dtype=np.uint64)


def _histogram(shingles: np.ndarray) -> bytes:
    return np.minimum(np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=_BINS), 255).astype(np.uint8).tobytes()


def _sketches(width: int, n_keys: int):
    orders = mix(np.arange(n_keys, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_chunks(batch.column("text")):
                flat, sizes = distinct_shingles(data, offsets, width)
                sets = np.split(flat, np.cumsum(sizes)[:-1])
                keys = [_group_keys(s, orders) if len(s) else s for s in sets]
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sets)),
                        batch.column("text_key").slice(first, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.array([int(mix(~s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(ends, np.concatenate(keys).view(np.int64)),
                        pa.array([_histogram(s) for s in sets], pa.binary()),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "keys", "bins"],
                )

    return run


def _families(percent: int):
    """From rows sorted by key, edges from each set to the head of its family there.

    A group too long to be held in memory is left as one family, its edges marked ``crowded``.
    """

    def close(sizes, bins, one, many):
        """Whether sets may link: both lengths and histograms within the allowed difference."""
        total = sizes[one] + sizes[many]
        allowed = total * (100 - percent) // (100 + percent)
        apart = np.abs(bins[many] - bins[one]).sum(axis=1)
        return np.maximum(apart, np.abs(sizes[many] - sizes[one])) <= allowed

    def heads(sizes, bins):
        head = np.full(len(sizes), -1)
        left = np.arange(len(sizes))
        while len(left):
            start, left = left[0], left[1:]
            head[start] = start
            reached = [start]
            while reached and len(left):
                near = close(sizes, bins, reached.pop(), left)
                head[left[near]] = start
                reached.extend(left[near])
                left = left[~near]
        return head

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(table: pa.Table) -> pa.RecordBatch:
            key = table["key"].to_numpy()
            doc = table["doc_id"].to_numpy()
            sizes = table["n_shingles"].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            ends = np.append(starts[1:], len(key))
            many = ends - starts > 1
            out = []
            for begin, end in zip(starts[many], ends[many]):
                packed = b"".join(table["bins"].slice(begin, end - begin).to_pylist())
                bins = np.frombuffer(packed, np.uint8).reshape(-1, _BINS).astype(np.int16)
                head = heads(sizes[begin:end], bins)
                moved = np.flatnonzero(head != np.arange(end - begin))
                out.append(np.stack([doc[begin:end][moved], doc[begin:end][head[moved]]]))
            pairs = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
            return edges(pairs[0], pairs[1], False)

        def edges(a: np.ndarray, b: np.ndarray, crowded: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowded))], ["a", "b", "crowded"])

        waiting, crowd = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting else table
            key = waiting["key"].to_numpy()
            if crowd:
                more = int(np.searchsorted(key, crowd[0], side="right"))
                doc = waiting["doc_id"].to_numpy()[:more]
                yield edges(doc, np.full(more, crowd[1]), True)
                waiting, key = waiting.slice(more), key[more:]
                if not len(key):
                    continue
                crowd = None
            cut = int(np.argmax(key == key[-1]))
            if cut:
                yield joined(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
            if len(waiting) > _GROUP_ROWS:
                doc = waiting["doc_id"].to_numpy()
                crowd = key[-1], doc[0]
                yield edges(doc, np.full(len(doc), doc[0]), True)
                waiting = None
        if waiting:
            yield joined(waiting)

    return run


def _met(keyed: DataFrame, percent: int) -> DataFrame:
    """Edges (``a``, ``b``, ``crowded``) within the families of each key."""
    rows = keyed.select("key", "doc_id", "n_shingles", "bins").repartition("key").sortWithinPartitions("key", "doc_id")
    return rows.mapInArrow(_families(percent), "a long, b long, crowded boolean")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(_COUNTERS)).astype(np.int64)


def _by_rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows for ``_met`` whose keys are the rarest shingles of each text.

    A set of n shingles that links shares at least percent * n / 100 of them. So, in any one
    order of all shingles, two linking sets have a common one among the first that are left
    over by that share, and one more. Rare shingles come first to keep the groups small.
    Their frequencies are counted by hash; a collision changes the order, not the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in row_chunks(batch.column("text")):
                counts += np.bincount(_counter(distinct_shingles(data, offsets, width)[0]), minlength=_COUNTERS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["counter", "n"])

    counted = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(_COUNTERS, dtype=np.int64)
    uses[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_chunks(batch.column("text")):
                flat, sizes = distinct_shingles(data, offsets, width)
                sets = np.split(flat, np.cumsum(sizes)[:-1])
                keys = [s[np.lexsort((s, uses[_counter(s)]))][: len(s) + 1 + -percent * len(s) // 100] if len(s) else s for s in sets]
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(ends, np.concatenate(keys).view(np.int64)),
                        pa.array([_histogram(s) for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "keys", "bins"],
                )

    rows = texts.mapInArrow(rarest, "doc_id long, n_shingles long, keys array<long>, bins binary")
    return rows.withColumn("key", F.explode("keys"))


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_chunks(batch.column("text")):
                flat, sizes = distinct_shingles(data, offsets, width)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sizes)),
                        pa.ListArray.from_arrays(ends, flat.view(np.int64)),
                    ],
                    ["doc_id", "shingles"],
                )

    return run


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Join each family's sets on prefix trees; large families in pairs of blocks."""
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    last = F.floor((F.col("members") - 1) / _BLOCK)
    placed = (
        families.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), last + 1))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select(
            F.col("node").alias("doc_id"),
            "component",
            "own",
            F.least("own", "other").alias("row"),
            F.greatest("own", "other").alias("column"),
        )
    )
    return (
        placed.join(sets, "doc_id")
        .groupBy("component", "row", "column")
        .applyInArrow(prefix_tree_links(percent), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``text_key``, a hash of the text.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Two
    texts link when 100 * intersection >= percent * union of their distinct shingles.
    ``component_id`` is the smallest id connected by links, the row's own included.

    Null and blank texts have no shingles and link with nothing. A row without an id
    gets the smallest id of its group if it has equal texts in it, else null. Repeated
    rows stay, each with the same result.
    """
    schema = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, keys array<long>, bins binary"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    sketches = stored(docs.mapInArrow(_sketches(width, key_count(percent)), schema), "sketches")
    distinct = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "keys", "bins")))
    )
    near = stored(_met(distinct.withColumn("key", F.explode("keys")), percent), "near")
    crowded = near.where("crowded").select(F.col("a").alias("doc_id")).distinct()
    if not crowded.isEmpty():
        texts = stored(docs.join(crowded, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"]), "crowded")
        near = near.where("not crowded").unionAll(_met(_by_rarest_shingles(texts, width, percent), percent))
    families = stored(connected_components(near, "a", "b"), "families")
    texts = docs.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = texts.mapInArrow(_shingle_sets(width), "doc_id long, shingles array<long>")
    groups = connected_components(_links(sets, families, percent), "a", "b")
    named = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"))
        .join(groups, "node", "left")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("least"))
    )
    return sketches.join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key",
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates, columns unchanged.

    The document with the smallest id stays, once if its row is repeated. Rows without an id stay
    if no document with an id has an equal text.
    """
    heads = near_duplicate_groups(docs, width, percent).where("component_id is null or doc_id = component_id")
    heads = heads.select(F.col("doc_id").alias("head"), "text_key").distinct()
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(heads["head"]) & (keyed[key] == heads["text_key"])
    return keyed.join(heads, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
