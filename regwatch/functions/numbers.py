"""Numeric expressions: tolerant number parsing, percentages and signed texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regwatch.functions._util import as_col
from regwatch.functions.text import strip_ws

# Integer text: digits with an optional leading minus sign.
INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def number_text(c) -> Column:
    """Trimmed text as a double when it is written as a decimal number, else null.

    A plain cast would also read ``12d`` and ``1f``, as Java does.
    """
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def coerce_days_left(c) -> Column:
    """Days left from text: a number truncated toward zero, else 0.

    ``'12.7'`` gives 12 and ``'-0.5'`` gives 0; null, blank or junk gives 0.
    A plain cast to bigint would null ``'12.7'``, so the text goes through
    double first.
    """
    parsed = number_text(c).try_cast("long")
    return F.coalesce(parsed, F.lit(0).cast("long"))


def integer_text(c, pattern: str = INTEGER_TEXT) -> Column:
    """Trimmed text as a bigint when it is an integer literal, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(pattern), t.try_cast("long"))


def round_half_even(x, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, halves to even, on its computed value.

    ``rint(x * 10) / 10`` reproduces NumPy's rounding: 6.25 gives 6.2. Adding
    0.0 turns -0.0 into 0.0.
    """
    scale = 10.0**digits
    return F.rint(as_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct(part, whole, zero=0.0) -> Column:
    """``part / whole * 100`` to one decimal, halves to even; ``zero`` when whole is 0.

    The operation order (divide, then multiply by 100) is kept because it can
    change the last bit of the double and hence a tie.
    """
    ratio = F.try_divide(as_col(part).cast("double"), as_col(whole).cast("double"))
    rounded = round_half_even(ratio * F.lit(100.0))
    if zero is None:
        return rounded
    return F.coalesce(rounded, F.lit(float(zero)))


def signed_int_text(c) -> Column:
    """An integer with an explicit sign: ``+5``, ``-3``, ``+0``."""
    return F.format_string("%+d", as_col(c))


def signed_pct_text(c) -> Column:
    """A percentage with sign, one decimal and ``%``: ``+6.2%``; null stays null."""
    col = as_col(c)
    return F.when(col.isNotNull(), F.format_string("%+.1f%%", col + F.lit(0.0)))
