"""Compression of vectors to one byte a part, in whole numbers throughout.

Each vector is cut into equal parts, and each part is replaced by the index of the nearest entry
of that part's codebook. Codebooks start from existing vectors and move to the mean of their
parts for a few rounds.

The nearest entry is found in the Walsh-Hadamard domain. The transform of a difference has
exactly ``n`` times its squared length, and its first coefficients in sequency order usually
hold most of it. Squared differences are added up coefficient by coefficient, and an entry is
out as soon as its sum passes the full distance of the likeliest entry. Whole numbers make
both sums exact, so no near tie is decided by rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored
from tablespoon.llm.vector_search import integer_vector

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_ROWS = 2048
_FIRST_COEFFICIENTS = 3


def sequency_transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two.

    Coefficients are ordered by the sign changes of their basis vectors.
    """
    width = 1 << max(vectors.shape[-1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[:, : vectors.shape[-1]] = vectors
    half = 1
    while half < width:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        out, half = out.reshape(len(vectors), width), half * 2
    # The k-th basis vector by sign changes is the row whose bits, reversed, are the Gray code of k.
    gray = np.arange(width) ^ (np.arange(width) >> 1)
    bits = width.bit_length() - 1
    rows = sum(((gray >> b) & 1) << (bits - 1 - b) for b in range(bits)) if bits else gray
    return out[:, rows]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry and the squared distance; ties go to the lower index."""
    points, targets = sequency_transform(parts), sequency_transform(entries)
    width = points.shape[1]
    best, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first in range(0, len(parts), _ROWS):
        block = points[first : first + _ROWS]
        sums = np.zeros((len(block), len(entries)), dtype=np.int64)
        for c in range(min(_FIRST_COEFFICIENTS, width)):
            sums += (block[:, c, None] - targets[None, :, c]) ** 2
        likely = sums.argmin(axis=1)
        limit = ((block - targets[likely]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= limit[:, None])
        left = sums[row, entry]
        for c in range(_FIRST_COEFFICIENTS, width):
            left = left + (block[row, c] - targets[entry, c]) ** 2
            stays = left <= limit[row]
            row, entry, left = row[stays], entry[stays], left[stays]
        order = np.lexsort((entry, left, row))
        winner = order[np.searchsorted(row[order], np.arange(len(block)))]
        best[first : first + _ROWS], distance[first : first + _ROWS] = entry[winner], left[winner]
    return best, distance // width


def _parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as (row, part, position)."""
    values = vectors.flatten().to_numpy()
    if len(values) != len(vectors) * width * PARTS:
        raise ValueError(f"every vector must have {width * PARTS} components, a multiple of {PARTS}")
    # Transformed differences are up to 2 x width times a component; their squares must add up in 64 bits.
    if len(values) and np.abs(values).max() >= (1 << 29) // width:
        raise ValueError("components are too large for exact distances in 64 bits")
    return values.reshape(len(vectors), PARTS, width)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry at the floored mean of the parts nearest to it."""
    n_entries, width = codebooks.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.shape, dtype=np.int64)
        counts = np.zeros((PARTS, n_entries), dtype=np.int64)
        for batch in batches:
            parts = _parts(batch.column("vector"), width)
            for p in range(PARTS):
                entry, _ = nearest_entries(parts[:, p], codebooks[p])
                np.add.at(sums[p], entry, parts[:, p])
                counts[p] += np.bincount(entry, minlength=n_entries)
        part, entry = np.nonzero(counts)
        place = np.tile(np.arange(width), len(part))
        part, entry = np.repeat(part, width), np.repeat(entry, width)
        columns = [part, entry, place, sums[part, entry, place], counts[part, entry]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "entry", "place", "total", "n"])

    totals = (
        vectors.select("vector")
        .mapInArrow(run, "part long, entry long, place long, total long, n long")
        .groupBy("part", "entry", "place")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    moved = codebooks.copy()
    # One row for each number of the codebooks, whatever the size of the table.
    for part, entry, place, total, n in totals.collect():
        moved[part, entry, place] = total // n
    return moved


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks of ``vectors`` (``vec_id``, ``vector``) as (part, entry, position).

    They start as the parts of the 256 rows with the smallest ``vec_id`` (null last, then by
    vector) and take four rounds over all rows. An entry that no part is nearest to stays.
    """
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).collect()
    if not seeds:
        return np.zeros((PARTS, 0, 0), dtype=np.int64)
    width = len(seeds[0]["vector"]) // PARTS
    start = _parts(pa.array([row["vector"] for row in seeds], pa.list_(pa.int64())), width)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(ROUNDS):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """Code of every row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Components are taken as floor(1024 x). Returns ``vec_id``, ``code`` (two hex digits a
    part), ``error`` (the squared distance between the vector and what its code stands for),
    ``label_error`` (the errors of all rows with that label, nulls together) and
    ``codebooks_sha256`` (the hash of all codebook numbers, written with commas).

    Rows whose vector is null or holds a null or non-finite component are left out. Equal
    rows stay apart. Vectors of different lengths are an error.
    """
    vectors = embeddings.select("vec_id", "label", integer_vector(F.col("embedding"), SCALE).alias("vector"))
    vectors = vectors.where("vector is not null")
    codebooks = learn_codebooks(vectors)
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch.column("vector"), width)
            found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(PARTS)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(distance for _, distance in found), pa.int64()),
                ],
                ["vec_id", "label", "code", "error"],
            )

    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    coded = stored(
        vectors.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"),
        "vector_codes",
    )
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "group")
    mark = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error", F.lit(mark).alias("codebooks_sha256")
    )
