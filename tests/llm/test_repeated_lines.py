import random

from tablespoon.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, covered string"


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if text is None:
            out[doc_id] = (None, 0, 0)
            continue
        lines = text.split("\n")
        covered = set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip(" ") for line in lines[i : i + 3])
            if window != ("", "", ""):
                if window in seen:
                    covered |= {i, i + 1, i + 2}
                seen.add(window)
        out[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in covered), len(lines), len(covered))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    passage = [f"shared line {i}" for i in range(6)]
    rows = [(900, None, "x"), (901, "", "x"), (902, "a\nb", "x"), (903, "\n\n\n\n", "x"), (904, "\n\n\n\n\n", "x"), (None, "q\nr\ns\nshared line 1", None)]
    for i in range(200):
        lines = [f" {rng.randrange(6)}" for _ in range(rng.randrange(12))]
        if rng.random() < 0.5:
            at = rng.randrange(len(lines) + 1)
            lines[at:at] = passage[rng.randrange(3) :]
        rows.append((i, "\n".join(lines), "x"))
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(rows)


def test_equal_rows_count_once(spark):
    rows = [(1, "a\nb\nc", None)] * 3 + [(2, "z\na\nb\nc", None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["text"] for r in got) == ["a\nb\nc"] * 3 + ["z"]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_blank_lines_of_any_kind_are_no_passage(spark):
    text = "a\r\n\r\n\t\n \r\n\r\nb"
    rows = spark.createDataFrame([(1, text), (2, text.replace("a", "c").replace("b", "d"))], "doc_id long, text string")
    assert {r["text"] for r in drop_repeated_lines(rows).collect()} == {text, text.replace("a", "c").replace("b", "d")}
