import random
import re

from tablespoon.llm import near_duplicates
from tablespoon.llm.components import connected_components
from tablespoon.llm.near_duplicates import near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, width, percent):
    """Components by comparing every pair of word n-gram sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = (
            {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
            if len(words) >= width
            else ({tuple(words)} if words else set())
        )
    least = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and least[b] < least[a]:
                    least[a] = least[b]
                    changed = True
    return {(d, len(s), least[d]) for d, s in sets.items()}


def made_up_texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two", "a b c", "É b c", "é b c"]
    for size in (9, 12, 20, 45, 140, 400, 5000):
        for _ in range(2):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, 5, 8, 13):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append("\n".join(copy))
    texts += [" ".join(passage + rng.choices(words, k=k)) for k in (3, 5, 8, 30, 60, 90)]
    rng.shuffle(texts)
    return [(10 * i + 3, t, "own") for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts(5)
    docs = spark.createDataFrame(rows, SCHEMA)
    for width, percent in ((3, 90), (5, 80)):
        got = {tuple(r)[:3] for r in near_duplicate_groups(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_large_family_is_joined_in_blocks(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy), None))
    got = {tuple(r)[:3] for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()}
    assert got == brute_force(rows, 3, 90)


def test_pairs_meet_where_very_many_sets_share_a_key(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_GROUP_ROWS", 64)
    # Texts from one template: four words differ by pair, one by text. Most pairs share no key of their own.
    template = " ".join(f"t{i}" for i in range(195))
    rows = [(i, f"{template} p{i % 1000} q{i % 1000} r{i % 1000} s{i % 1000} own{i}", None) for i in range(2000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 1, 98).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(i, i % 1000) for i in range(2000)}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d", None), (4, "a b c d", None), (4, "a b c d", None), (None, None, None), (None, "x", None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(
        [(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None), (None, 1, None)], key=str
    )


def test_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(9, text, "a"), (4, text + " x", "b"), (4, text + " x", "b"), (None, text, "c"), (None, "own", "d"), (7, "", "e"), (8, None, "f")]
    got = one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["component_id"] for r in got) == ["b", "d", "e", "f"]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert {tuple(r) for r in got} == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in [7, *range(200, 230)]}
