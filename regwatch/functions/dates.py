"""Date expressions: day-first parsing, day counts and month buckets.

Register dates are typed by hand, so a date cell may read ``dd/MM/yyyy``,
``d/M/yy`` or ``yyyy-MM-dd 00:00:00``. Parsing goes through regular expressions
and ``try_to_date`` so that an impossible date such as 31/02/2026 becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from regwatch.functions._util import as_col, as_lit
from regwatch.functions.text import strip_ws

# Day-first date layouts accepted in register texts, tried on the text before
# the first space: d/M/yyyy, d/M/yy and yyyy-M-d, where d and M have one or two
# ASCII digits. Each layout is listed by its shape, the text with every digit
# written as '#'.
_ONE_OR_TWO = ("#", "##")
DAY_MONTH_YEAR_SHAPES = tuple(f"{d}/{m}/####" for d in _ONE_OR_TWO for m in _ONE_OR_TWO)
DAY_MONTH_SHORT_YEAR_SHAPES = tuple(f"{d}/{m}/##" for d in _ONE_OR_TWO for m in _ONE_OR_TWO)
YEAR_MONTH_DAY_SHAPES = tuple(f"####-{m}-{d}" for m in _ONE_OR_TWO for d in _ONE_OR_TWO)

# Two-digit years from this value up mean 19xx; below it, 20xx.
TWO_DIGIT_YEAR_PIVOT = 69


def _first_token(c) -> Column:
    return F.substring_index(strip_ws(c), " ", 1)


def _shape(t: Column) -> Column:
    """The text with each ASCII digit as '#' (and any '#' as '?')."""
    return F.translate(t, "#0123456789", "?##########")


def _field(t: Column, sep: str, i: int) -> Column:
    """Field ``i`` (0, 1 or 2) of a text with exactly three ``sep``-separated fields."""
    if i == 0:
        return F.substring_index(t, sep, 1)
    if i == 2:
        return F.substring_index(t, sep, -1)
    return F.substring_index(F.substring_index(t, sep, 2), sep, -1)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    iso = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month, 2, "0"),
        F.lpad(day, 2, "0"),
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def parse_day_first(c) -> Column:
    """Date of a register text, or null when it is not a real date.

    The text is trimmed and cut at the first space (which drops a trailing
    ``00:00:00``), then read as d/M/yyyy, d/M/yy or yyyy-M-d. Two-digit years
    69-99 mean 19xx and 00-68 mean 20xx.

    The layout is recognised by the text's digit shape rather than by regular
    expressions: one character mapping and a set lookup per value. It is as
    strict as patterns, so impossible dates such as 31/02/2026 become null.
    """
    t = _first_token(c)
    shape = _shape(t)
    long_year = _ymd(
        _field(t, "/", 2).try_cast("int"),
        _field(t, "/", 1),
        _field(t, "/", 0),
    )
    yy = _field(t, "/", 2).try_cast("int")
    short_year = _ymd(
        F.when(yy >= TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000),
        _field(t, "/", 1),
        _field(t, "/", 0),
    )
    iso = _ymd(
        _field(t, "-", 0).try_cast("int"),
        _field(t, "-", 1),
        _field(t, "-", 2),
    )
    return (
        F.when(shape.isin(*DAY_MONTH_YEAR_SHAPES), long_year)
        .when(shape.isin(*DAY_MONTH_SHORT_YEAR_SHAPES), short_year)
        .when(shape.isin(*YEAR_MONTH_DAY_SHAPES), iso)
    )


def normalize_date_text(c) -> Column:
    """A form's date cell written as ``dd/MM/yyyy``.

    Null becomes ``''``; a readable date is rewritten as ``dd/MM/yyyy``; any
    other text is kept, trimmed, so that it still shows what was typed.
    """
    col = as_col(c)
    d = parse_day_first(col)
    return (
        F.when(col.isNull(), F.lit(""))
        .when(d.isNotNull(), F.date_format(d, "dd/MM/yyyy"))
        .otherwise(strip_ws(col))
    )


def days_until(date_col, as_of) -> Column:
    """Whole days from ``as_of`` to a date; 0 when the date is null.

    A document with an unreadable review date therefore counts as valid and
    critical, which is how the register has always been read.
    """
    if isinstance(as_of, (_dt.date, str)):
        as_of = F.lit(as_of).cast("date")
    return F.coalesce(
        F.datediff(as_col(date_col), as_lit(as_of)).cast("long"), F.lit(0).cast("long")
    )


def month_key(date_col) -> Column:
    """Sortable month key, ``yyyy-MM``."""
    return F.date_format(as_col(date_col), "yyyy-MM")


def month_label(date_col) -> Column:
    """English month label such as ``May 2026``."""
    return F.date_format(as_col(date_col), "MMM yyyy")
