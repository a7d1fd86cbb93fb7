import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tablespoon.llm.vector_codes import compress_vectors, nearest_entries, sequency_transform

SCHEMA = "vec_id long, embedding array<double>, label int, code int, vector string"


def brute_force(rows, entries=256):
    """Codes by plain arithmetic on Python's whole numbers."""
    kept = [
        (i, [math.floor(1024 * x) for x in v], label)
        for i, v, label, *_ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    width = len(kept[0][1]) // 4
    cut = [[v[p * width : (p + 1) * width] for p in range(4)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda r: (kept[r][0] is None, kept[r][0] or 0, kept[r][1]))[:entries]
    books = [[cut[r][p] for r in first] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members = defaultdict(list)
            for parts in cut:
                members[nearest(parts[p], books[p])[1]].append(parts[p])
            for i, m in members.items():
                books[p][i] = [sum(c) // len(m) for c in zip(*m)]
    found = [[nearest(parts[p], books[p]) for p in range(4)] for parts in cut]
    errors = defaultdict(int)
    for (_, _, label), f in zip(kept, found):
        errors[label] += sum(d for d, _ in f)
    numbers = ",".join(str(x) for book in books for e in book for x in e)
    mark = hashlib.sha256(numbers.encode()).hexdigest()
    return [
        (i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), errors[label], mark)
        for (i, _, label), f in zip(kept, found)
    ]


def order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("width", [4, 12, 20])
def test_equals_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(i * 3, [rng.gauss(0, 0.2) for _ in range(width)], rng.choice([1, 2, None]), 1, "x") for i in range(500)]
    rows += [(2000 + i, [rng.choice([0.0, 0.5]) for _ in range(width)], 7, 1, "x") for i in range(80)]  # ties
    rows += [rows[5], rows[5], (None, [0.1] * width, None, None, None)]
    for i, odd in enumerate([None, [None] * width, [math.nan] * width, [math.inf] * width]):
        rows.append((5000 + i, odd, 1, None, None))
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert order(got) == order(brute_force(rows))


def test_few_rows_and_none(spark):
    rows = [(1, [0.5, -0.5, 0.25, 3.0], None, None, None), (2, [0.5, -0.5, 0.25, 3.0], 3, None, None)]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert order(got) == order(brute_force(rows)) and got[0]["error"] == 0
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transform_orders_coefficients_by_sign_changes():
    basis = sequency_transform(np.eye(16, dtype=np.int64)).T
    assert [int(np.count_nonzero(np.diff(row))) for row in basis] == list(range(16))
    assert (basis @ basis.T == 16 * np.eye(16)).all()


def test_no_entry_is_lost_by_leaving_early():
    rng = np.random.default_rng(5)
    parts, entries = rng.integers(-50, 50, (3000, 11)), rng.integers(-50, 50, (256, 11))
    entries[100:] = entries[:156]
    full = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, distance = nearest_entries(parts, entries)
    assert (best == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
