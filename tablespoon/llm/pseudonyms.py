"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value is read as a whole number below the count of all values of its format and permuted by a
keyed Feistel network. The same value therefore gets the same pseudonym in every
document, different values get different ones, and the result is valid in the same format:
a card number keeps a right check digit, a date stays a real day.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31

EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]++)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
NUMBER = re.compile(
    r"""(?<![\w.+])(?:
      (?P<iban>[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)
    | (?P<date>\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})
    | (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})
    | (?P<phone>\+\d{1,3}[\ .-]?\(?\d{1,4}\)?(?:[\ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[\ .-]\d{3}[.-]\d{4})
    | (?P<social>\d{3}-\d{2}-\d{4})
    | (?P<card>\d{4}(?:[\ -]\d{4}){3}|\d{13,19})
    )(?![\w+]|\.\d)""",
    re.VERBOSE | re.ASCII,
)


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of 0..size-1.

    A Feistel network permutes pairs (left below a, right below b) with a * b >= size; results
    outside the range go through it again.
    """
    if size < 2:
        return value
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(value, b)
        for i in range(_ROUNDS):
            told, free, changed = (right, a, left) if i % 2 == 0 else (left, b, right)
            word = hashlib.blake2b(f"{label}:{size}:{i}:{told}".encode(), key=key, digest_size=24).digest()
            changed = (changed + int.from_bytes(word, "big")) % free
            left, right = (changed, right) if i % 2 == 0 else (left, changed)
        value = left * b + right
        if value < size:
            return value


def _letters(text: str, key: bytes, label: str) -> str:
    """Permute letters among letters and digits among digits, everything else in place."""
    classes = [
        "0123456789" if "0" <= c <= "9"
        else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z"
        else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if "A" <= c <= "Z"
        else c
        for c in text
    ]
    value, size = 0, 1
    for c, among in zip(text, classes):
        value, size = value * len(among) + among.index(c), size * len(among)
    value = permute(value, size, key, label)
    out = []
    for among in reversed(classes):
        value, at = divmod(value, len(among))
        out.append(among[at])
    return "".join(reversed(out))


def _fill(shape: str, digits: str) -> str:
    """Put ``digits`` in the places of the digits of ``shape``."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in shape)


def check_digit(digits: str) -> int:
    """The Luhn digit that completes ``digits``."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    valid = check_digit(digits[:-1]) == int(digits[-1])
    if valid:
        body = permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")
        body = f"{body:0{len(digits) - 1}d}"
        return _fill(text, body + str(check_digit(body)))
    # Other long numbers, such as accounts, stay apart from cards: nine wrong check digits.
    step = (int(digits[-1]) - check_digit(digits[:-1])) % 10 - 1
    value = permute(int(digits[:-1]) * 9 + step, 9 * 10 ** (len(digits) - 1), key, "account")
    body = f"{value // 9:0{len(digits) - 1}d}"
    return _fill(text, body + str((check_digit(body) + value % 9 + 1) % 10))


def _iban_checksum(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if len(plain) < 15 or _iban_checksum(country, account) != int(plain[2:4]):
        return None
    account = _letters(account, key, "iban " + country)
    fresh = iter(f"{country}{_iban_checksum(country, account):02d}{account}")
    return "".join(c if c == " " else next(fresh) for c in text)


def _date(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in re.split(r"\D", text)]
    # With slashes the month comes first, unless only the other reading gives a month.
    day_first = text[2] == "." or (text[2] == "/" and parts[0] > 12)
    order = (0, 1, 2) if text[4] == "-" else (2, 1, 0) if day_first else (2, 0, 1)
    try:
        day = (date(*(parts[i] for i in order)) - _FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    while True:
        day = permute(day, _DAYS, key, "date")
        new = _FIRST_DAY + timedelta(days=day)
        # A day-first date with slashes stays one that can't be read month first.
        if not (day_first and text[2] == "/") or new.day > 12:
            break
    fields = {order[0]: f"{new.year:04d}", order[1]: f"{new.month:02d}", order[2]: f"{new.day:02d}"}
    return _fill(text, "".join(fields[i] for i in range(3)))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]  # the country code stays
    digits = re.sub(r"\D", "", text[len(code) :])
    value = permute(int(digits), 10 ** len(digits), key, "phone" + code)
    return code + _fill(text[len(code) :], f"{value:0{len(digits)}d}")


def _social(text: str, key: bytes) -> str | None:
    """Areas 001-899 without 666, no all-zero group."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    areas = 898
    value = (((area - 1 - (area > 666)) * 99) + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, areas * 99 * 9999, key, "social"), 9999)
    area, group = divmod(value, 99)
    area += 1
    return f"{area + (area >= 666):03d}-{group + 1:02d}-{serial + 1:04d}"


_KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "iban": _iban, "date": _date, "ip": _address, "phone": _phone, "social": _social, "card": _card,
}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal values replaced, and how many there were."""
    found, parts, done, start = 0, [], 0, 0
    while match := NUMBER.search(text, start):
        value = match[0]
        new = _KINDS[match.lastgroup](value, key)
        while new is None and match.lastgroup == "iban" and " " in value:
            value = value.rpartition(" ")[0]  # the words after an IBAN may look like a part of it
            new = _iban(value, key)
        start = match.start() + 1
        if new is not None:
            parts += [text[done : match.start()], new]
            done = start = match.start() + len(value)
            found += 1
    text = "".join([*parts, text[done:]])

    def email(match: re.Match) -> str:
        nonlocal found
        found += 1
        name, _, top = match[2].rpartition(".")
        local, _, host = _letters(f"{match[1]}@{name}", key, "email").partition("@")
        return f"{local}@{host}.{top}"

    return (EMAIL.sub(email, text) if "@" in text else text), found


def pseudonymise_texts(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in every whole ``text`` of ``docs``.

    Covers e-mail addresses, phone numbers, card numbers and other numbers of 13 to 19
    digits, IBANs, US social security numbers, IPv4 addresses and dates from 1900 to
    2099. Values that fail their format's check, such as 31.02.2020, stay. Returns
    ``doc_id``, ``text`` (null stays null) and ``n_replaced``. Whoever has ``key`` can undo
    the pseudonyms, so keep it as one keeps the original texts.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, 0) if text is None else pseudonymise(text, secret) for text in batch["text"]]
            batch["text"] = [text for text, _ in done]
            batch["n_replaced"] = [n for _, n in done]
            yield batch

    # As text, an id survives pandas even where others are null.
    rows = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return rows.mapInPandas(run, "doc_id string, text string, n_replaced long").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
