from datetime import datetime

from tablespoon.functions.expressions import (
    cooking_minutes,
    day_bounds,
    delay_minutes,
    full_name,
    months_before,
    strip_ws,
    week_start,
)


def test_cooking_minutes_examples(spark):
    cases = [
        ("25", 25), (" 25 ", 25), ("01:30:00", 90), ("1:5", 65), ("abc", 30), ("45.5", 30),
        ("20 мин", 30), (None, 30), ("0", 1), ("-5", 1), ("999", 300), ("", 30),
        ("+7", 7), ("2:xx", 30), (":30", 30), ("　40　", 40), ("99999999999999999999", 300),
        ("-99999999999999999999999999999999999999999", 1), ("9" * 40 + ":00", 300), ("007", 7),
    ]
    df = spark.createDataFrame(cases, "text string, expected int")
    got = df.select("expected", cooking_minutes("text").alias("m")).collect()
    assert [(r.expected, r.m) for r in got] == [(e, e) for _, e in cases]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    raw = "\t  Иван　Петров 　\n"
    row = spark.createDataFrame([(raw,)], "s string").select(strip_ws("s").alias("s")).first()
    assert row.s == "Иван　Петров"


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, "B")], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["A B", None, None]


def test_delay_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 1, 1, 12), datetime(2026, 1, 1, 12, 0, 20)),
         (datetime(2026, 1, 1, 12), datetime(2026, 1, 1, 11, 58, 30)),
         (datetime(2026, 1, 1, 12), datetime(2026, 1, 1, 12, 2, 30))],
        "e timestamp_ntz, a timestamp_ntz",
    )
    assert [r.d for r in df.select(delay_minutes("e", "a").alias("d")).collect()] == [0, -1, 2]


def test_calendar_helpers():
    assert months_before(datetime(2026, 6, 30, 23, 59, 59), 12) == datetime(2025, 6, 30, 23, 59, 59)
    assert months_before(datetime(2024, 3, 31, 8), 1) == datetime(2024, 2, 29, 8)
    assert months_before(datetime(2026, 1, 15), 1) == datetime(2025, 12, 15)
    assert week_start(datetime(2026, 6, 30, 23, 59, 59)) == datetime(2026, 6, 28)
    assert week_start(datetime(2024, 1, 7, 10)) == datetime(2024, 1, 7)
    assert week_start(datetime(2024, 1, 6, 10)) == datetime(2023, 12, 31)
    assert day_bounds(datetime(2026, 6, 30, 23, 59, 59)) == (datetime(2026, 6, 30), datetime(2026, 7, 1))
