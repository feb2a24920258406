"""Sidebar filters, search and the choices they offer.

Filters are plain predicates, so Catalyst pushes them below the cleaning
projection and, on a published register, into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions.classes import DEFAULT_STATUSES


def filter_register(
    df: DataFrame,
    division: str | None = None,
    category: str | None = None,
    statuses: Iterable[str] | None = DEFAULT_STATUSES,
) -> DataFrame:
    """Keep records matching every given filter, combined with AND.

    ``None`` for division or category means all. An empty ``statuses`` keeps
    every status, null included; a non-empty one keeps only those listed.
    Division and category compare exactly, so other spellings do not match.
    """
    out = df
    if division is not None:
        out = out.where(F.col("division") == F.lit(division))
    if category is not None:
        out = out.where(F.col("category") == F.lit(category))
    wanted = list(statuses or [])
    if wanted:
        out = out.where(F.col("status").isin(*wanted))
    return out


def search_register(df: DataFrame, pattern: str, regex: bool = True) -> DataFrame:
    """Keep records whose code or title contains ``pattern``, ignoring case.

    The pattern is a Java regular expression unless ``regex`` is false; case
    is ignored for all Unicode letters. A null field never matches, and an empty
    pattern keeps every record.
    """
    if not pattern:
        return df
    if regex:
        p = "(?iu)" + pattern
        hit = F.col("doc_code").rlike(p) | F.col("doc_name").rlike(p)
    else:
        needle = F.lit(pattern.lower())
        hit = F.contains(F.lower("doc_code"), needle) | F.contains(F.lower("doc_name"), needle)
    return df.where(F.coalesce(hit, F.lit(False)))


def filter_choices(current: DataFrame) -> DataFrame:
    """Each unit's distinct divisions and categories, ranked in code-point order.

    The distinct values are aggregated first; the rank window runs over them.
    """
    pairs = F.array(
        F.struct(F.lit("division").alias("dimension"), F.col("division").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
    )
    values = current.select("unit_id", F.inline(pairs)).distinct()
    w = Window.partitionBy("unit_id", "dimension").orderBy(F.col("value").asc())
    return values.select("unit_id", "dimension", "value", F.row_number().over(w).cast("long").alias("rank"))
