"""Benchmark passages that stand in a corpus, verbatim or reworded.

Retrieval comes first, by latent semantic analysis. Passages are TF-IDF vectors over hashed
words, with word counts taken from the whole corpus. A randomised singular value
decomposition of the benchmark's passages gives the latent space, and every passage of
every document is compared with the benchmark there. What is near enough is then aligned
word by word: a leak has nearly all of an item's words in order, or most of them together with its
answer, the item's last words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.shingles import row_chunks, word_hashes

_BITS = 14
_FEATURES = 1 << _BITS
_RANK = 256
_HALF = 32  # words; a passage is two halves, and each half but the last begins one
_NEAR = 0.2
_VERBATIM, _REWORDED = 0.85, 0.6
_STEP = 128  # half passages projected at a time
_COMPARED = 4096  # passages compared with the benchmark at a time
_PARTS = 4  # tasks that multiply one block's passages
_ITEMS = 200  # benchmark items compared in one pass over the corpus

_NOT_WORD = np.ones(256, dtype=bool)
_NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _BITS)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_FEATURES, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in row_chunks(batch.column("text")):
            words, _ = word_hashes(data, offsets, _NOT_WORD)
            counts += np.bincount(_features(words), minlength=_FEATURES)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["feature", "n"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each hashed word by its inverse frequency over all texts of ``docs``.

    The logarithm is squared, so frequent words say little about a passage. They never weigh
    nothing: a leak copied often enough makes its own words frequent.
    """
    rows = docs.select("text").mapInArrow(_word_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(_FEATURES)
    counts[rows["feature"].to_numpy()] += rows["n"].to_numpy()
    return (np.maximum(np.log(counts.sum() / counts), 1) ** 2 / 10).astype(np.float32)


def _passages(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each half passage, its row, and whether the next half is in the same row."""
    halves = -(-counts // _HALF)
    row = np.repeat(np.arange(len(counts)), halves)
    within = np.arange(len(row)) - np.repeat(np.cumsum(halves) - halves, halves)
    starts = np.repeat(np.cumsum(counts) - counts, halves) + within * _HALF
    return starts, row, np.append(row[1:] == row[:-1], False)[: len(row)]


def _item_matrix(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length, one for each passage of the given texts."""
    rows = [np.zeros((0, _FEATURES), dtype=np.float32)]
    for batch in batches:
        for _, data, offsets in row_chunks(batch.column("text")):
            words, counts = word_hashes(data, offsets, _NOT_WORD)
            rows.append(passage_vectors(words, counts, weights)[0])
    return np.concatenate(rows)


def passage_vectors(words: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of disjoint passages of 64 words, each word counted once; their row and length before scaling."""
    starts, row, joined = _passages(words, counts)
    first = np.flatnonzero((np.arange(len(row)) - np.searchsorted(row, row)) % 2 == 0)
    vectors = np.zeros((len(first), _FEATURES), dtype=np.float32)
    ends = np.append(starts[first[1:]], len(words)) if len(first) else first
    for i, (start, end) in enumerate(zip(starts[first], ends)):
        vectors[i, _features(words[start:end])] = 1
    vectors *= weights
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-9)[:, None], row[first], lengths


def latent_space(texts: DataFrame, weights: np.ndarray, rank: int = _RANK) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF passages A of ``texts``, by column.

    Randomised: a random matrix R is drawn, Y = A R found task by task, and A projected on
    the orthonormal columns of Y. Only sums of fixed size leave a task: Y'Y, then Y'A.
    """
    texts = texts.select("text").coalesce(_PARTS)
    draw = np.random.default_rng(0).normal(size=(_FEATURES, rank)).astype(np.float32)

    def summed(product, width: int) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrix = _item_matrix(batches, weights)
            if len(matrix):
                part = product(matrix, matrix @ draw).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])

        total = np.zeros((rank, width))
        for part in texts.mapInArrow(run, "part binary").toArrow()["part"]:
            total += np.frombuffer(part.as_py(), np.float32).reshape(rank, width)
        return total

    gram = summed(lambda a, y: y.T @ y, rank)
    values, vectors = np.linalg.eigh(gram)
    kept = values > values.max(initial=0) * 1e-6
    if not kept.any():
        return np.zeros((_FEATURES, 1), dtype=np.float32)
    onto = (vectors[:, kept] / np.sqrt(values[kept])).T @ summed(lambda a, y: y.T @ a, _FEATURES)
    _, strength, right = np.linalg.svd(onto, full_matrices=False)
    return np.ascontiguousarray(right[strength > strength[0] * 1e-3].T.astype(np.float32))


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _aligned(item: np.ndarray, text: np.ndarray, start: int, end: int) -> tuple[float, bool]:
    """Share of the item's words in order near text[start:end], and whether its answer is there.

    The item is laid where most of its words fall on their like, with some room for
    words put in between. The answer is the last fifth of the item, three words at least.
    """
    near = text[max(0, start - len(item)) : end + len(item)]
    at, of = np.nonzero(near[:, None] == item[None, :])
    if not len(at):
        return 0.0, False
    offsets, votes = np.unique(at - of, return_counts=True)
    best, room = int(offsets[votes.argmax()]), len(item) // 4 + 3
    near = near[max(0, best - room) : best + len(item) + room].tolist()
    words = item.tolist()
    answer = words[-max(3, len(words) // 5) :]
    told = any(near[i : i + len(answer)] == answer for i in range(len(near) - len(answer) + 1))
    return common_subsequence(words, near) / len(words), told


@dataclass
class LeakFinder:
    """What a task needs to look for one block of benchmark items."""

    weights: np.ndarray
    words_in_space: np.ndarray  # each hashed word's weighted vector
    known: np.ndarray  # whether that vector is more than rounding
    latent: np.ndarray  # each benchmark passage in the latent space
    passage_item: np.ndarray
    passage_length: np.ndarray  # of its vector before scaling
    items: list[np.ndarray]  # word hashes
    ids: list[int]

    def _near(self, sums: np.ndarray, length: np.ndarray, likely: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(passage, benchmark passage, product) of what is near enough to align."""
        for first in range(0, len(likely), _COMPARED):
            some = likely[first : first + _COMPARED]
            shared = sums[some] @ self.latent.T
            for i, j in zip(*np.nonzero(shared >= _NEAR * np.minimum(length[some, None], self.passage_length))):
                yield some[i], j, shared[i, j]

    def leaks(self, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], tuple[float, float, bool]]:
        """By (row, item): similarity, share of words in order, whether the answer is there."""
        starts, row, joined = _passages(words, counts)
        if not len(starts):
            return {}
        # Each word counts once in a half, so that a stuttered word doesn't fill a passage.
        half = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
        pairs = np.sort(half << _BITS | _features(words))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        half, features = pairs >> _BITS, pairs & (_FEATURES - 1)
        energy = np.bincount(half, self.weights[features] ** 2, minlength=len(starts))
        # Words of no item add nothing in the latent space.
        known = self.known[features]
        half, features = half[known], features[known]
        at = np.append(np.flatnonzero(np.append(True, half[1:] != half[:-1])[: len(half)]), len(half))
        sums = np.zeros((len(starts), self.words_in_space.shape[1]), dtype=np.float32)
        for i in range(0, len(at) - 1, _STEP):
            part = at[i : i + _STEP + 1]
            vectors = self.words_in_space[features[part[0] : part[-1]]]
            sums[half[part[:-1]]] = np.add.reduceat(vectors, part[:-1] - part[0], axis=0)
        second = np.flatnonzero(joined) + 1
        sums[second - 1] += sums[second]
        energy[second - 1] += energy[second]
        # What a passage shares with an item is measured by the shorter vector of the two, so that neither a
        # short item in other text nor one of frequent words is missed. No item can share more than the
        # latent space itself.
        length = np.sqrt(np.maximum(energy, 1e-9))
        least = np.minimum(length, self.passage_length.min(initial=np.inf))
        likely = np.flatnonzero(np.linalg.norm(sums, axis=1) >= _NEAR * least)
        found: dict[tuple[int, int], tuple[float, float, bool]] = {}
        row_starts = np.cumsum(counts) - counts
        for place, j, shared in self._near(sums, length, likely):
            item = int(self.passage_item[j])
            key = (int(row[place]), item)
            if key in found and found[key][1] >= _VERBATIM:
                continue
            begin = row_starts[key[0]]
            text = words[begin : begin + counts[key[0]]]
            start = starts[place] - begin
            share, answer = _aligned(self.items[item], text, start, start + 2 * _HALF)
            if share >= _VERBATIM or (share >= _REWORDED and answer):
                found[key] = max(found.get(key, (0.0, 0.0, False)), (float(shared / length[place]), share, answer), key=lambda f: f[1:])
        return found


def leak_finder(items: DataFrame, weights: np.ndarray) -> LeakFinder:
    """Prepare the items (``item_id``, ``text``) of one block; items without words are left out."""
    space = latent_space(items, weights)
    rows = items.select("item_id", "text").toArrow().combine_chunks()
    words, ids, vectors, owners, lengths = [], [], [], [], [np.zeros(0, np.float32)]
    if len(rows):
        for first, data, offsets in row_chunks(rows["text"].combine_chunks()):
            hashes, counts = word_hashes(data, offsets, _NOT_WORD)
            passages, row, length = passage_vectors(hashes, counts, weights)
            lengths.append(length)
            vectors.append(passages @ space)
            owners.append(row + first)
            words += np.split(hashes, np.cumsum(counts)[:-1])
            ids += rows["item_id"].slice(first, len(counts)).to_pylist()
    latent = np.concatenate([np.zeros((0, space.shape[1]), np.float32), *vectors])
    in_space = space * weights[:, None]
    known = np.abs(in_space).max(axis=1) > 1e-4
    owner = np.concatenate([np.zeros(0, np.int64), *owners])
    return LeakFinder(weights, in_space, known, latent, owner, np.concatenate(lengths), words, ids)


def _search(finder: LeakFinder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_chunks(batch.column("text")):
                found = finder.leaks(*word_hashes(data, offsets, _NOT_WORD))
                rows = pa.array([first + row for row, _ in found], pa.int64())
                similarity, share, answer = zip(*found.values()) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array([finder.ids[item] for _, item in found], pa.int64()),
                        pa.array(similarity, pa.float64()),
                        pa.array(share, pa.float64()),
                        pa.array(answer, pa.bool_()),
                    ],
                    ["doc_id", "text_key", "item_id", "similarity", "words_in_order", "has_answer"],
                )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document of ``docs`` and a ``benchmark`` item that stands in it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Returns
    ``doc_id``, ``text_key`` (a hash of the text), ``item_id``, ``similarity`` in the latent space,
    ``words_in_order`` (a share of the item's words) and ``has_answer``. Null and empty texts
    match nothing; equal rows give equal pairs. Case and punctuation don't count.

    The benchmark is compared in blocks of about 200 items, each in a pass over the corpus, so a task's
    memory doesn't grow with the benchmark.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    weights = word_weights(docs)
    blocks = -(-benchmark.count() // _ITEMS) or 1
    schema = "doc_id long, text_key long, item_id long, similarity double, words_in_order double, has_answer boolean"
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    passes = [docs.mapInArrow(_search(leak_finder(benchmark.where(block == i), weights)), schema) for i in range(blocks)]
    return reduce(DataFrame.unionAll, passes)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has no benchmark item in it, columns unchanged."""
    leaked = find_leaks(docs, benchmark).select("text_key").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["text_key"], "left_anti")
