"""Column expressions shared by the reports, lookups and cleaning jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The moment the reports are computed for, unless the caller fixes another one.
DEFAULT_AS_OF = "2026-06-30 23:59:59"

_TS_FORMAT = "%Y-%m-%d %H:%M:%S"

# Unicode White_Space (spaces, tabs, no-break and ideographic spaces), as a Java regex class.
WHITE_SPACE = r"[\p{IsWhite_Space}]"

# Success label of a delivery, compared ignoring letter case.
DELIVERED_STATUS = "доставлен"


def as_of_datetime(as_of: str | datetime | None) -> datetime:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of.replace(microsecond=as_of.microsecond)
    return datetime.strptime(as_of, _TS_FORMAT)


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; built from text so the session time zone plays no part."""
    text = value.strftime(_TS_FORMAT)
    if value.microsecond:
        text += f".{value.microsecond:06d}"
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def days_before(as_of: datetime, days: int) -> datetime:
    return as_of - timedelta(days=days)


def months_before(as_of: datetime, months: int) -> datetime:
    """Calendar months back, same time of day; the day is clamped to the month's end."""
    month_index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return as_of.replace(year=year, month=month, day=day)


def day_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """Midnight of the calendar day of ``as_of`` and the next midnight."""
    start = datetime(as_of.year, as_of.month, as_of.day)
    return start, start + timedelta(days=1)


def week_start(as_of: datetime) -> datetime:
    """Sunday 00:00:00 of the Sunday-to-Saturday week that contains ``as_of``."""
    day = datetime(as_of.year, as_of.month, as_of.day)
    return day - timedelta(days=(day.weekday() + 1) % 7)


def full_name(first: str | Column, last: str | Column) -> Column:
    """'first last', NULL when either part is NULL (SQL CONCAT semantics)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def strip_ws(column: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_col(column), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def blank_to_null(column: str | Column) -> Column:
    return F.when(_col(column) != "", _col(column))


def line_quantity(column: str | Column = "quantity") -> Column:
    """Quantity of an order line; a missing quantity means the declared default of 1."""
    return F.coalesce(_col(column), F.lit(1))


def delay_minutes(estimated: str | Column, actual: str | Column) -> Column:
    """Whole minutes from estimated to actual time, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(estimated), _col(actual))


def is_delivered(status: str | Column) -> Column:
    """Delivery status equal to the delivered label ignoring case; not trimmed."""
    return F.coalesce(F.lower(_col(status)) == DELIVERED_STATUS, F.lit(False))


def mean_as_double(column: str | Column) -> Column:
    """Mean of the non-NULL values as a double; NULL when there are none."""
    c = _col(column)
    return F.sum(c).cast("double") / F.count(c)


_INT_TEXT = rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$"


# Integers longer than this are only ever clamped, so they are capped before any
# arithmetic; hours * 60 then cannot overflow.
_MAX_DIGITS = 18


def _int_part(text: Column) -> Column:
    signed = F.regexp_extract(text, _INT_TEXT, 1)
    digits = F.ltrim(F.regexp_replace(signed, r"^[+-]", ""), F.lit("0"))
    huge = F.when(F.startswith(signed, F.lit("-")), F.lit(-(10**_MAX_DIGITS))).otherwise(
        F.lit(10**_MAX_DIGITS)
    )
    value = F.when(F.length(digits) > _MAX_DIGITS, huge.cast("decimal(38,0)")).otherwise(
        signed.cast("decimal(38,0)")
    )
    return F.when(signed != "", value)


def cooking_minutes(column: str | Column) -> Column:
    """Free-text cooking time as whole minutes in 1-300.

    'H:M[:...]' gives H*60+M when both parts are integers; integer text gives
    itself; anything else, including NULL and the empty string, gives 30.
    """
    text = _col(column)
    parts = F.split(text, ":", -1)
    hours = _int_part(F.get(parts, 0))
    minutes = _int_part(F.get(parts, 1))
    clock = F.when(hours.isNotNull() & minutes.isNotNull(), hours * 60 + minutes)
    plain = _int_part(text)
    raw = F.when(F.contains(text, F.lit(":")), clock).otherwise(plain)
    value = F.coalesce(raw, F.lit(30).cast("decimal(38,0)"))
    return F.least(F.greatest(value, F.lit(1)), F.lit(300)).cast("int")


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column
