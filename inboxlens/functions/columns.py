"""Scalar column functions shared by the batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address pattern the send validation and the address report share.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Integer text: an optional minus sign and digits, nothing else.
INT_TEXT = r"^-?[0-9]+$"

# Timestamp text: date, T or space, time, optional fraction.
TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"

# List text such as [], ['a', 'b'] or ["a"]: brackets around quoted items.
_ITEM = r"""(?:'[^']*'|"[^"]*")"""
LIST_TEXT = r"^\[\s*(?:" + _ITEM + r"(?:\s*,\s*" + _ITEM + r")*)?\s*\]$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal read in the session zone (UTC for this library)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp")


def date_lit(value: dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def is_email(c: str | Column) -> Column:
    """True when the text is a plausible address; NULL stays NULL."""
    return col(c).rlike(EMAIL_PATTERN)


def text_length(c: str | Column) -> Column:
    """Characters (code points) of a text; NULL stays NULL."""
    return F.length(col(c))


def parse_int_text(c: str | Column) -> Column:
    """Integer from text, NULL unless the text is an integer literal."""
    c = col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_timestamp_text(c: str | Column) -> Column:
    """Timestamp from text with T or space and an optional fraction, else NULL."""
    c = col(c)
    return F.when(c.rlike(TS_TEXT), c.try_cast("timestamp"))


def parse_list_text(c: str | Column) -> Column:
    """Array of items from list text; NULL for any other text."""
    c = col(c)
    quoted = F.regexp_extract_all(c, F.lit(r"""('[^']*'|"[^"]*")"""), 1)
    items = F.transform(quoted, lambda x: F.substring(x, F.lit(2), F.length(x) - 2))
    return F.when(c.rlike(LIST_TEXT), items)


def list_size(items: Column) -> Column:
    """Number of entries of a list; 0 for NULL, whatever the ANSI setting."""
    return F.greatest(F.size(items), F.lit(0))


def days_since(ts: str | Column, as_of: dt.datetime) -> Column:
    """Calendar days from the date of ``ts`` to the date of ``as_of``."""
    return F.datediff(date_lit(as_of), F.to_date(col(ts)))


def within_skew(event: str | Column, ingestion: str | Column, hours: int = 48) -> Column:
    """Event no later than ``hours`` after ingestion."""
    return col(event) <= col(ingestion) + F.make_dt_interval(F.lit(0), F.lit(hours))


def weighted_score(terms: Sequence[tuple[str | Column, float]], intercept: float | None = None) -> Column:
    """Linear combination evaluated left to right in doubles; any NULL gives NULL."""
    expr: Column | None = F.lit(float(intercept)) if intercept is not None else None
    for c, w in terms:
        term = col(c) * F.lit(abs(float(w)))
        if expr is None:
            expr = term if w >= 0 else -term
        else:
            expr = expr + term if w >= 0 else expr - term
    return expr


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Label of the first true rule; a NULL test falls through."""
    out = None
    for test, label in rules:
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(default).cast("string"))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.when(micros >= 0, F.floor(micros / F.lit(1_000_000))) \
        .otherwise(-F.floor(-micros / F.lit(1_000_000))).cast("long")


def normalise_address(c: str | Column) -> Column:
    """Lower-cased address with surrounding white space removed; empty gives NULL."""
    v = F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))
    return F.when(v != F.lit(""), v)


def normalise_label(c: str | Column) -> Column:
    """Lower-cased label with surrounding white space removed (NULL stays NULL)."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def on_day(c: str | Column, day: dt.date) -> Column:
    """Timestamp on the given UTC day, as a range the Parquet scan can push down."""
    start = dt.datetime(day.year, day.month, day.day)
    return (col(c) >= ts_lit(start)) & (col(c) < ts_lit(start + dt.timedelta(days=1)))


def through_day(c: str | Column, day: dt.date) -> Column:
    """Timestamp on or before the end of the given UTC day."""
    start = dt.datetime(day.year, day.month, day.day)
    return col(c) < ts_lit(start + dt.timedelta(days=1))
