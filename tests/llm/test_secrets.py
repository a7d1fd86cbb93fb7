"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import time

from tablespoon.llm.secrets import scan_secrets

SCHEMA = "doc_id long, text string, source string, owner string, secret string"
ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def brute_force(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    counts = [sum(f[2] == k for f in found) for k in ("assign", "access", "hex")]
    return (*counts, hashlib.sha256(listed.encode()).hexdigest())


def test_spans_equal_brute_force(spark):
    rng = random.Random(4)
    parts = [
        "password", "PassWd", "secret", "token", "api_key", "APIKEY", "KEY", '"', "'", ":", "=", " ", "\t", "\n",
        "AKIA", "AKIAAKIA", "ABCDEF0123", "deadbeef", "0123456789abcdef", "𝒳é", "x", "abcdefghijklmn", "+/_.-", "É",
    ]
    texts = [None, "", "é𝒳 token = '0123456789abcdef'", "secret: token: abcdefghijklmnop", "a" * 100_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    rows = [(i, t, f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    rows += [rows[2], (None, texts[2], None, None, None)]
    got = scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, [(r["doc_id"], *r[1:5]) for r in got])) == sorted(
        map(str, [(r[0], *brute_force(r[1])) for r in rows])
    )


def test_many_matches_in_one_text_take_linear_time(spark):
    def seconds(n):
        text = " ".join(f"{i:016x}" for i in range(n))
        docs = spark.createDataFrame([(1, text, "s", "x", "y")], SCHEMA)
        started = time.perf_counter()
        row = scan_secrets(docs).first()
        assert (row["n_hex"], row["base_sha256"]) == brute_force(text)[2:]
        return time.perf_counter() - started

    seconds(1000)
    assert seconds(80_000) < 6 * seconds(20_000) + 2


def test_copied_examples_differ_from_live_secrets(spark):
    rows = [(i, "token = exampleexample1", f"s{i}", None, None) for i in range(5)]
    rows += [(10, "x ghp_" + "a1B2" * 9, "s1", None, None), (11, "secret=onlymine12345 token=exampleexample1", "s1", None, None)]
    got = {r["doc_id"]: r for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[0]["n_live"], got[0]["n_example"], got[0]["most_repositories"]) == (0, 1, 6)
    assert (got[11]["n_live"], got[11]["n_example"]) == (1, 1)
    assert got[10]["spans"] == "hosting:2:42" and got[10]["n_live"] == 1


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
