"""All personal values here are made up for the tests."""

import re
from datetime import date

import pytest

from tablespoon.llm.pseudonyms import _iban_checksum, check_digit, permute, pseudonymise, pseudonymise_texts

KEY = b"test"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000, 4001])
def test_permutes_every_range(size):
    assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


@pytest.mark.parametrize(
    "value",
    [
        "4111111111111111", "4111 1111 1111 1111", "9807915762804490", "+1 (499) 555-6503", "499-555-6503",
        "97.51.17.173", "of.92@mail2.example.com", "123-45-6789", "1987-06-05", "31.12.1999", "12/31/1999",
        "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19",
    ],
)
def test_replaces_in_format(value):
    text = f"Call {value}, or {value}!!"
    new, n = pseudonymise(text, KEY)
    first, second = re.fullmatch(r"Call (.*), or (.*)!!", new).groups()
    assert n == 2 and first == second != value
    if "." not in value or "@" in value:
        assert re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", first))) == re.sub(
            "[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value))
        )
    assert pseudonymise(text, b"other")[0] != new
    digits = re.sub(r"\D", "", value)
    if len(digits) == 16 and value[0] != "G":
        valid = [check_digit(d[:-1]) == int(d[-1]) for d in (digits, re.sub(r"\D", "", first))]
        assert valid[0] == valid[1]
    if value[:2] in ("DE", "GB"):
        plain = first.replace(" ", "")
        assert _iban_checksum(plain[:2], plain[4:]) == int(plain[2:4])
    if value == "1987-06-05":
        date.fromisoformat(first)


@pytest.mark.parametrize(
    "text", ["", "version 3.0 of 12.", "31.02.2020", "300.1.2.3", "000-12-3456", "a1b2c3d4e5f60718293a4b5c", "CC BY-NC 4.0", "DE00370400440532013000"]
)
def test_leaves_other_numbers(text):
    assert pseudonymise(text, KEY) == (text, 0)


def test_table(spark):
    rows = [(1, "mail a.b@c.example.org", "x"), (None, None, "x"), (2**62 + 1, "mail a.b@c.example.org", None)]
    got = pseudonymise_texts(spark.createDataFrame(rows, "doc_id long, text string, n_replaced string"), "k").collect()
    assert [r["doc_id"] for r in got] == [r[0] for r in rows]
    assert got[0]["text"] == got[2]["text"] != rows[0][1] and got[1]["text"] is None
    assert pseudonymise_texts(spark.createDataFrame([], "doc_id long, text string"), "k").collect() == []


@pytest.mark.parametrize("after", ["", " IS MINE", " 12 EUR", " BIC", " ABCD", " 1234 5678 X", ", 12", ".", ") OK"])
@pytest.mark.parametrize("iban", ["FR14 2004 1010 0505 0001 3M02 606", "DE89 3704 0044 0532 0130 00", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"])
def test_replaces_ibans_whatever_follows(iban, after):
    new, n = pseudonymise(f"Pay {iban}{after}", KEY)
    assert n == 1 and iban not in new and new.endswith(after)
    plain = new[4 : len(new) - len(after)].replace(" ", "")
    assert _iban_checksum(plain[:2], plain[4:]) == int(plain[2:4])


def test_words_after_an_iban_are_searched_too():
    new, n = pseudonymise("BE68 5390 0754 7034 4111 1111 1111 1111 and AB12 4111 1111 1111 1111", KEY)
    assert n == 3 and "4111" not in new and "7034" not in new


def test_dates_with_the_day_first():
    days = [f"{d}/{m:02d}/{y}" for d in range(13, 29) for m in range(1, 13) for y in (1950, 1999)]
    new = [pseudonymise(f"born {d}.", KEY) for d in days]
    assert all(n == 1 for _, n in new) and len({text for text, _ in new}) == len(days)
    assert all(int(text[5:7]) > 12 and 1 <= int(text[8:10]) <= 12 for text, _ in new)
    assert pseudonymise("13/13/1999", KEY) == ("13/13/1999", 0)
