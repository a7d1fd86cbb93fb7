import math
import random

from pyspark.sql import functions as F

from tablespoon.llm.vector_search import integer_vector, top_matches

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, k):
    vectors = {}
    for vec_id, v, *_ in rows:
        if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[vec_id] = [math.floor(64 * x) for x in v]
    out = set()
    for q, a in vectors.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, rows, k=20):
    df = spark.createDataFrame(rows, SCHEMA).select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_matches(df, F.col("vec_id") % 20 == 0, k).collect()


def test_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, -0.25, 0.125, 0.375, 0.5]) for _ in range(8)], "x") for i in range(2500)]
    rows += [(i, [1.0] * 8, "x") for i in range(3000, 3300)]  # many ties at the top
    rows += [rows[40], (None, [0.5] * 8, None), (5000, None, None), (5020, [None] * 8, None), (5040, [math.nan] * 8, None), (5060, [math.inf] * 8, None)]
    got = search(spark, rows)
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, 20)


def test_few_candidates_and_none(spark):
    rows = [(0, [0.5, 0.5], None), (1, [0.1, -0.1], None), (2, [-1.0, -1.0], None)]
    assert {tuple(r) for r in search(spark, rows)} == brute_force(rows, 20)
    assert search(spark, rows[:1]) == [] and search(spark, []) == []
