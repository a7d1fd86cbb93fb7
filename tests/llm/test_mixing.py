import random
import re
from collections import defaultdict

import pytest

from tablespoon.llm.mixing import mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, target string"


def brute_force_targets(sizes):
    """Share by weight and stop at three times the size, again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    stopped = {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        free = [s for s in names if s not in stopped]
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return stopped | target
        stopped |= above


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 10, 100, 5000]) for i in range(14)} | {None: 40, "é": 7, "Z": 900}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(brute_force_targets(sizes))


def made_up_documents():
    rng = random.Random(1)
    rows = [(None, "a b", "s1", "x"), (1, None, "s1", "x"), (2, "", None, "x"), (3, " \t", "s9", "x")]
    for i in range(4000):
        source = rng.choice(["s0"] * 6 + ["s1", "s2", "s3", None])
        rows.append((10 + i, "w x " * rng.randrange(1, 40), source, "x"))
    return rows + rows[100:120]


def test_taken_words_meet_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert sum(sizes.values()) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in rows)
    assert targets == pytest.approx(brute_force_targets(sizes))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 80, source
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


@pytest.mark.parametrize("seed", range(2))
def test_one_long_document_keeps_no_source_from_its_target(spark, seed):
    """Source s2 shall give 3,000 of its 14,000 words, and one document holds 9,000 of them."""
    rows = [(i, "w " * 100, f"s{i % 3}", "x") for i in range(150)] + [(999, "w " * 9000, "s2", "x")]
    got = [r for r in mix_sources(spark.createDataFrame(rows, SCHEMA), seed=seed).collect() if r["source"] == "s2"]
    assert abs(sum(r["taken"] for r in got) - got[0]["target"]) <= 50


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in mixed.collect())
    assert words == sum(r["taken"] for r in mix_sources(docs).collect())


def test_no_words_and_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = mix_sources(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect()
    assert (row["size"], row["target"], row["taken"]) == (0, 0.0, 0)


def test_documents_are_drawn_as_often_as_expected(spark):
    rng = random.Random(5)
    rows = [(i, f"w{i} " * rng.choice([3, 20, 150]), f"s{i % 3}", "x") for i in range(9000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies, expected = defaultdict(list), {}
    for seed in range(3):
        for r in mix_sources(docs, seed=seed).collect():
            key = r["source"], r["size"]
            copies[key].append(r["copies"])
            expected[key] = r["expected"]
            assert r["copies"] - r["expected"] < 1 and r["expected"] - r["copies"] < 1
    # Documents of a source differ in their odds, by their length.
    assert len({round(e, 6) for (s, _), e in expected.items() if s == "s1"}) == 3
    for key, drawn in copies.items():
        assert sum(drawn) / len(drawn) == pytest.approx(expected[key], abs=0.05), key
