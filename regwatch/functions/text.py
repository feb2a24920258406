"""Text expressions: white-space trimming, division labels, code segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regwatch.functions._util import as_col

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The prefix every register code starts with.
CODE_PREFIX = "WB-"

# Short display labels: first every "DIVISI " is removed, then these long
# names are shortened, in this order, everywhere in the string.
DIVISION_PREFIX = "DIVISI "
DIVISION_SHORT_NAMES = (
    ("SEKRETARIAT PERUSAHAAN", "SEKRETARIAT"),
    ("SATUAN PENGAWASAN INTERNAL", "SPI"),
)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays.

    ``trim`` only removes ASCII spaces, while register texts arrive padded with
    tabs, line breaks and no-break spaces. ``btrim`` with the White_Space set is
    exact and avoids a regular expression per value.
    """
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Null when the trimmed text is empty, else the trimmed text."""
    t = strip_ws(c)
    return F.when(t != F.lit(""), t)


def short_division(c) -> Column:
    """Short display label of a division spelling.

    Case-sensitive and applied to every occurrence, so ``'DIVISI  MUTU'`` (two
    spaces) becomes ``' MUTU'`` and ``'Divisi Mutu'`` is left as it is.
    """
    out = F.replace(as_col(c), F.lit(DIVISION_PREFIX), F.lit(""))
    for long_name, short in DIVISION_SHORT_NAMES:
        out = F.replace(out, F.lit(long_name), F.lit(short))
    return out


def code_category(c, prefix: str = CODE_PREFIX) -> Column:
    """Capitals of the first ``<prefix>[A-Z]+-`` match in a code; null without one."""
    pattern = _regex_quote(prefix) + "([A-Z]+)-"
    return F.nullif(F.regexp_extract(as_col(c), pattern, 1), F.lit(""))


def division_norm(c) -> Column:
    """Spelling-insensitive key of a division name.

    Upper case, white-space runs collapsed to one space, outer spaces removed,
    each ``&`` written as ``DAN`` with single spaces around it, and a leading
    ``DIVISI `` removed. Spellings sharing a key are likely the same division.
    """
    up = F.upper(as_col(c))
    collapsed = F.regexp_replace(up, r"(?U)\s+", " ")
    trimmed = F.btrim(collapsed, F.lit(" "))
    amp = F.regexp_replace(F.regexp_replace(trimmed, "&", " DAN "), " +", " ")
    return F.regexp_replace(amp, r"^DIVISI ", "")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)
