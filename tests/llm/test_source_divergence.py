import random
import re
from collections import Counter, defaultdict

import numpy as np

from tablespoon.llm import source_divergence
from tablespoon.llm.source_divergence import audit_sources, price_trees, shares

SCHEMA = "doc_id long, text string, lang string, source string, term string, total int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def share(count, total, terms):
    return 1 + 10**9 * (count + 2) // (total + 2 * terms)


def price(p, q):
    return (p - q) ** 2 // (p + q)


def brute_force(rows):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = TERM.findall((text or "").translate(LOWER))
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for (lang, source), mine in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]
        v = len(kept)
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        totals = {s: sum(c[t] for t in kept) for s, c in groups.items()}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}
        pairs, terms = [], []
        for s, c in groups.items():
            if s != source:
                value = sum(price(share(mine[t], totals[source], v), share(c[t], totals[s], v)) for t in kept)
                pairs.append((-value, s.encode(), s))
        for t in kept:
            p, q = share(mine[t], totals[source], v), share(whole[t], sum(whole.values()), v)
            if mine[t] and p > q:
                terms.append((-price(p, q), t.encode(), t))
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    rng = random.Random(4)
    words = [f"{a}{b}é" for a in "abcdefghijKLM" for b in "nopqrSTUV漢"] + ["Straße", "É", "𐐀x"]
    rows = []
    for i in range(1200):
        source = rng.choice(["a", "b", "ä", "\U0001f600", "z", None, ""])
        some = rng.choices(words[: 20 + 20 * (i % 6)], k=rng.randint(0, 30))
        rows.append((i, rng.choice([" ", "1", "\n"]).join(some), rng.choice(["en", "en", "de", None]), source, "x", 1))
    rows += [(1, "few words here", "rare", s, None, None) for s in ("a", "b", "c")]
    rows += [(2, None, "none", "a", None, None), (None, "", "none", None, None, None), (3, "word " * 50_000, "en", "long", None, None)]
    return rows + [rows[0]] * 30


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got = audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows)


def test_many_segments_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "_SEGMENT", 16)
    monkeypatch.setattr(source_divergence, "_TILE", 2)
    rows = made_up_rows()
    assert {tuple(r) for r in audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(rows)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trees_price_every_term():
    rng = np.random.default_rng(1)
    counts = rng.choice([0, 0, 0, 1, 5], (9, 700))
    totals = counts.sum(axis=1)
    one, other = np.triu_indices(9, 1)
    expected = [
        sum(price(share(int(x), int(totals[a]), 700), share(int(y), int(totals[b]), 700)) for x, y in zip(counts[a], counts[b]))
        for a, b in zip(one, other)
    ]
    assert price_trees(counts, totals, 700, one, other).tolist() == expected


def test_shares_of_very_large_counts():
    counts = np.array([10**14, 7, 0])
    assert shares(counts, np.array([10**15]), 50).tolist() == [share(int(c), 10**15, 50) for c in counts]
