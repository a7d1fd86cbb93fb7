import random

import numpy as np

from tablespoon.llm.benchmark_leaks import common_subsequence, find_leaks, without_leaks

DOCS = "doc_id long, text string, item_id string"


def subsequence_by_table(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = table[i - 1, j - 1] + 1 if x == y else max(table[i - 1, j], table[i, j - 1])
    return table[-1, -1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randrange(30)) for _ in range(2))
        assert common_subsequence(a, b) == subsequence_by_table(a, b)


def test_finds_items_and_leaves_the_rest(spark):
    rng = random.Random(2)
    common = ["the", "of", "and", "in", "to"]

    def prose(n):
        return [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(20_000)}" for _ in range(n)]

    items = [(i, prose(rng.choice([15, 30, 60, 150]))) for i in range(230)]
    rows, want = [], set()
    for i in range(600):
        words = prose(rng.choice([5, 80, 400]))
        if i % 3 == 0:
            item_id, item = items[i % 230]
            item = list(item)
            if i % 2:  # reworded: one word in ten replaced, the answer kept
                for at in range(0, len(item) * 3 // 4, 10):
                    item[at] = "other"
            at = rng.randrange(len(words))
            words[at:at] = ["("] + [w.upper() + "," for w in item]
            want.add((i, item_id))
        elif i % 3 == 1:  # part of an item is no leak
            item = items[i % 230][1]
            words += item[: len(item) // 3]
        rows.append((i, "\n ".join(words), None))
    rows += [(None, None, None), (1000, "", "x"), (1001, "the " * 30_000, "x"), rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t), "x") for i, t in items] + [(None, None, None), (999, "", "")], "item_id long, text string, doc_id string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == want
    kept = without_leaks(docs, benchmark)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r["doc_id"] not in {d for d, _ in want})
    assert find_leaks(docs, benchmark.limit(0)).collect() == [] and find_leaks(docs.limit(0), benchmark).collect() == []


def test_finds_leaks_whose_words_are_frequent(spark):
    rng = random.Random(3)
    frequent = [f"f{i}" for i in range(40)]

    def prose(n):
        return [rng.choice(frequent) if rng.random() < 0.5 else f"w{rng.randrange(20_000)}" for _ in range(n)]

    copied, plain = prose(20), rng.sample(frequent, 12)
    rows, want = [], set()
    for i in range(900):
        words = prose(rng.randrange(10, 60))
        if i % 3 == 0:  # every other copy stands alone
            words = copied if i % 2 else words + copied
            want.add((i, 1))
        elif i % 50 == 1:
            words[5:5] = plain
            want.add((i, 2))
        rows.append((i, " ".join(words), None))
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(copied)), (2, " ".join(plain))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == want
    assert {r["doc_id"] for r in without_leaks(docs, benchmark).collect()} == set(range(900)) - {d for d, _ in want}
