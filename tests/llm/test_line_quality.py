import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from tablespoon.llm.line_quality import LineField, held_out, learn_quality, line_features, with_quality_score


def test_marginals_equal_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    counts = np.array([3, 1, 5, 2])
    features = rng.normal(size=(counts.sum(), 4))
    field = LineField(rng.normal(size=4), rng.normal(size=(2, 2)))
    good, pairs = field.marginals(features, counts)
    want, at = [], 0
    for n in counts:
        total, sums = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            score = sum(features[at + i] @ field.weights * y for i, y in enumerate(labels))
            weight = np.exp(score + sum(field.steps[a, b] for a, b in itertools.pairwise(labels)))
            total, sums = total + weight, sums + weight * np.array(labels)
        want.extend(sums / total)
        at += n
    assert np.allclose(good, want) and np.allclose(pairs.sum(axis=(1, 2)), 1)


def test_lines_and_neighbours():
    texts = [b"", b"a a\nB!", b"\n", b"x"]
    offsets = np.cumsum([0, *map(len, texts)])
    features, lengths, counts = line_features(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert counts.tolist() == [1, 2, 2, 1] and lengths.tolist() == [0, 3, 2, 0, 0, 1]
    own, before, after = np.split(features, 3, axis=1)
    assert own[1, 10] == 0.5 and (after[1] == own[2]).all() and (before[2] == own[1]).all()
    assert not before[1].any() and not after[2].any() and not after[0].any()


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = with_quality_score(docs.select("doc_id", "text"), learn_quality(docs, labels))
    rows = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("quality", "quality_score").collect()
    right = [(r["quality_score"] >= 0.3) == (r["quality"] == 1) for r in rows]
    assert len(rows) > 500 and np.mean(right) > 0.97


def test_odd_rows(spark):
    rows = [(1, "Good line here.", None), (None, None, "x"), (3, "", "x"), (3, "a\n" * 20_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 1)], "doc_id long, quality int")
    got = with_quality_score(docs, learn_quality(docs, labels)).collect()
    assert [r[:3] for r in got] == rows and all(r["quality_score"] == 0.5 for r in got)
    assert with_quality_score(docs.limit(0), learn_quality(docs, labels)).collect() == []
