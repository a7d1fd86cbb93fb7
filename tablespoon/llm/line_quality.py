"""Document quality from a linear-chain conditional random field over lines.

The field labels every line of a text good or bad. What speaks for a label are the shape of
the line and that of its neighbours; what speaks for a pair of labels in a row is learnt
too, so a doubtful line follows those around it. A document's score is the mean of its
lines' marginal probabilities of being good, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.shingles import row_chunks, word_hashes

_KINDS = np.zeros(256, dtype=np.int64)  # 0: other letters, all of UTF-8's longer sequences among them
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".,;:'\"-?()", b"!#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _KINDS[list(_bytes)] = _kind
_N_KINDS = 6
_N_OWN = 12


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and the number of lines of each text.

    Every text has at least one line. A line's features are its own, followed by those of
    the line before and the line after in the same text (zeros at either end).
    """
    # Each text gets a closing line break, so lines are what ends in one.
    n_texts = len(offsets) - 1
    closed = np.insert(data, offsets[1:], 10)
    ends = np.flatnonzero(closed == 10)
    text_ends = offsets[1:] + np.arange(n_texts)
    counts = np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts
    size = np.maximum(lengths, 1)

    bounds = np.concatenate((starts, [len(closed)]))
    line_of = np.repeat(np.arange(len(starts)), np.diff(bounds))
    kinds = np.bincount(line_of * _N_KINDS + _KINDS[closed], minlength=len(starts) * _N_KINDS)
    kinds = kinds.reshape(-1, _N_KINDS)
    kinds[:, 0] -= 1  # the line break itself

    words, per_line = word_hashes(closed, bounds)
    word_line = np.repeat(np.arange(len(starts)), per_line)
    order = np.lexsort((words, word_line))
    ranked, ranked_line = words[order], word_line[order]
    again = (ranked[1:] == ranked[:-1]) & (ranked_line[1:] == ranked_line[:-1])
    repeats = np.bincount(ranked_line[1:][again], minlength=len(starts))
    in_a_row = (words[1:] == words[:-1]) & (word_line[1:] == word_line[:-1])
    stutters = np.bincount(word_line[1:][in_a_row], minlength=len(starts))
    n_words = np.maximum(per_line, 1)

    own = np.empty((len(starts), _N_OWN))
    own[:, 0] = 1
    own[:, 1] = np.log1p(lengths) / 5
    own[:, 2:8] = kinds / size[:, None]
    own[:, 8] = np.minimum(kinds[:, 5] / n_words, 3)
    own[:, 9] = repeats / n_words
    own[:, 10] = stutters / n_words
    own[:, 11] = np.minimum(lengths / n_words, 30) / 10
    first = np.zeros(len(starts), dtype=bool)
    first[np.cumsum(counts) - counts] = True
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(np.roll(first, -1)[:, None], 0, np.roll(own, -1, axis=0))
    return np.concatenate([own, before, after], axis=1), lengths, counts


@dataclass
class LineField:
    """``weights`` score a line as good; ``steps[a, b]`` scores label b after label a."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of each pair of labels with the line before.

        Forward and backward passes run over all texts at once, line by line; texts that have
        ended drop out.
        """
        scores = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(self.steps - self.steps.max())
        starts = np.cumsum(counts) - counts
        by_length = np.argsort(-counts, kind="stable")
        alive = np.searchsorted(-counts[by_length], -np.arange(counts.max(initial=0)), side="left")
        forward, backward = local.copy(), np.ones_like(local)
        first = starts[by_length]
        forward[first] /= forward[first].sum(axis=1, keepdims=True)
        for at, n in enumerate(alive[1:], 1):
            now = first[:n] + at
            value = (forward[now - 1] @ step) * local[now]
            forward[now] = value / value.sum(axis=1, keepdims=True)
        for at in range(len(alive) - 1, 0, -1):
            now = first[: alive[at]] + at
            value = (backward[now] * local[now]) @ step.T
            backward[now - 1] = value / value.sum(axis=1, keepdims=True)
        both = forward * backward
        later = np.ones(len(features), dtype=bool)
        later[starts] = False
        now = np.flatnonzero(later)
        pairs = forward[now - 1][:, :, None] * step * (local[now] * backward[now])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs


def fit_line_field(
    features: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 300, decay: float = 1e-3
) -> LineField:
    """Fit by maximum likelihood, each line labelled as its document (``good``, per text).

    Good and bad documents weigh the same in total, and so does each document among its
    like, however many lines it has. Adam steps on the exact gradient.
    """
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(counts):
        return field
    labels = np.repeat(good, counts)
    of_kind = np.maximum(np.bincount(good.astype(int), minlength=2), 1)
    share = np.repeat(0.5 / (counts * of_kind[good.astype(int)]), counts)
    later = np.ones(len(labels), dtype=bool)
    later[np.cumsum(counts) - counts] = False
    seen = np.zeros((later.sum(), 2, 2))
    seen[np.arange(len(seen)), labels[later].astype(int), labels[later].astype(int)] = 1
    values = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):
        chance, pairs = field.marginals(features, counts)
        slope = np.concatenate(
            [features.T @ ((labels - chance) * share), ((seen - pairs) * share[later][:, None, None]).sum(axis=0).ravel()]
        ) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        field = LineField(values[:-4], values[-4:].reshape(2, 2))
    return field


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _features_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in row_chunks(batch.column("text")):
            features, _, counts = line_features(data, offsets)
            ends = np.concatenate(([0], np.cumsum(counts) * features.shape[1])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(first, len(counts)), pa.ListArray.from_arrays(ends, features.ravel().astype(np.float32))],
                ["quality", "features"],
            )


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 2000) -> LineField:
    """Fit the field on labelled documents outside the held-out fifth.

    At most ``most`` labels take part, those first by a hash of the id, so the driver holds the
    line features of a bounded number of documents. Rows without an id or label are left
    out. Without any labelled document every score is 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most)
    )
    rows = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "quality")
        .mapInArrow(_features_of_texts, "quality int, features array<float>")
        .toArrow()
    )
    width = 3 * _N_OWN
    flat = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    counts = np.array([len(x) // width for x in rows["features"]], dtype=np.int64)
    return fit_line_field(flat.reshape(-1, width), counts, rows["quality"].to_numpy())


def _scores(field: LineField, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_chunks(batch.column("text")):
                features, lengths, counts = line_features(data, offsets)
                good, _ = field.marginals(features, counts)
                weights = lengths + 1.0
                at = np.cumsum(counts) - counts
                score = np.add.reduceat(good * weights, at) / np.add.reduceat(weights, at)
                columns = [c.slice(first, len(counts)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], [*batch.schema.names, name])

    return run


def with_quality_score(docs: DataFrame, field: LineField, name: str = "quality_score") -> DataFrame:
    """Add the column ``name``, from 0 to 1, computed from each whole ``text`` alone.

    Null text counts as empty, and an empty text as one empty line. ``docs`` must not have a
    column of that name yet.
    """
    schema = docs.withColumn(name, F.lit(0.0)).schema
    return docs.mapInArrow(_scores(field, name), schema)
