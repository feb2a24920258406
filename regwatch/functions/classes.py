"""Classification expressions: status, validity text, bands and severity classes.

Where a dashboard colours a cell by a rule, the rule is returned as a class
label so the caller decides how to show it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regwatch.functions._util import as_col, as_lit

# Register status values.
VALID = "Berlaku"
EXPIRED = "Tidak Berlaku"
DEFAULT_STATUSES = (VALID, EXPIRED)

# Validity text suffixes: days to go and days ago.
DAYS_TO_GO = " hari lagi"
DAYS_AGO = " hari yang lalu"

# Percent of valid documents the register should reach, and the band edges.
TARGET_PCT = 80.0
NEAR_PCT = 60.0
# Compliance flag edges on the rounded percent valid.
FULL_PCT = 100.0
LOW_PCT = 70.0

# Urgency classes of the urgency scatter: critical, due soon, safe.
URGENT_CRITICAL = "Kritis"
URGENT_SOON = "Segera"
URGENT_SAFE = "Aman"


def status_from_days(days) -> Column:
    """``Berlaku`` while days left >= 0 (still valid on the review day), else expired."""
    return F.when(as_col(days) >= 0, F.lit(VALID)).otherwise(F.lit(EXPIRED))


def validity_text(days) -> Column:
    """``'<n> hari lagi'`` for n >= 0, else ``'<|n|> hari yang lalu'``."""
    d = as_col(days)
    return F.concat(
        F.abs(d).cast("string"),
        F.when(d >= 0, F.lit(DAYS_TO_GO)).otherwise(F.lit(DAYS_AGO)),
    )


def target_band(pct_col, target: float = TARGET_PCT, near: float = NEAR_PCT) -> Column:
    """``on_target`` at or above the target, ``near`` at or above 60, else ``below``."""
    p = as_col(pct_col)
    return (
        F.when(p >= target, F.lit("on_target"))
        .when(p >= near, F.lit("near"))
        .otherwise(F.lit("below"))
    )


def compliance_flag(pct_col) -> Column:
    """``full`` at 100 percent, ``low`` below 70, else ``normal`` (on rounded pct)."""
    p = as_col(pct_col)
    return (
        F.when(p == FULL_PCT, F.lit("full"))
        .when(p < LOW_PCT, F.lit("low"))
        .otherwise(F.lit("normal"))
    )


def status_class(status, days, warn=90) -> Column:
    """Status cell class: valid beyond warn ``ok``, valid ``warning``, else ``expired``."""
    valid = as_col(status) == VALID
    return (
        F.when(valid & (as_col(days) > as_lit(warn)), F.lit("ok"))
        .when(valid, F.lit("warning"))
        .otherwise(F.lit("expired"))
    )


def days_class(days, warn=90, crit=30) -> Column:
    """Days cell class, ignoring status: ``overdue``, ``critical``, ``warning``, ``ok``."""
    d = as_col(days)
    return (
        F.when(d < 0, F.lit("overdue"))
        .when(d <= as_lit(crit), F.lit("critical"))
        .when(d <= as_lit(warn), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def row_class(status, days, warn=90, crit=30) -> Column:
    """Row class: expired status ``expired``; valid within crit ``critical``; within warn ``warning``."""
    s = as_col(status)
    d = as_col(days)
    valid = s == VALID
    return (
        F.when(s == EXPIRED, F.lit("expired"))
        .when(valid & (d <= as_lit(crit)), F.lit("critical"))
        .when(valid & (d <= as_lit(warn)), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def urgency(days, warn=90, crit=30) -> Column:
    """Urgency of a valid document: ``Kritis`` within crit, ``Segera`` within warn, else ``Aman``."""
    d = as_col(days)
    return (
        F.when(d <= as_lit(crit), F.lit(URGENT_CRITICAL))
        .when(d <= as_lit(warn), F.lit(URGENT_SOON))
        .otherwise(F.lit(URGENT_SAFE))
    )


def urgency_weight(days) -> Column:
    """Display weight of the urgency scatter: days left / 30, kept within 5 to 30."""
    w = as_col(days).cast("double") / F.lit(30.0)
    return F.greatest(F.lit(5.0), F.least(F.lit(30.0), w))
