"""Reports across units: scorecards, regional roll-ups, benchmarks and staleness.

Each first aggregates records per unit (a partial aggregate, then a small
shuffle) and only then joins the units table, so the join handles one row per
unit instead of one row per record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions import pct, short_division, target_band
from regwatch.functions.classes import DEFAULT_STATUSES, EXPIRED, VALID
from regwatch.operators.summaries import default_statuses


def _unit_figures(current: DataFrame, warn: int, crit: int) -> DataFrame:
    valid = F.col("status") == VALID
    d = F.col("days_left")
    return current.groupBy("unit_id").agg(
        F.max("as_of").alias("as_of"),
        F.count_if(F.col("status").isin(*DEFAULT_STATUSES)).alias("total"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("status") == EXPIRED).alias("expired"),
        F.count_if(valid & (d <= F.lit(warn))).alias("due_soon"),
        F.count_if(valid & (d <= F.lit(crit))).alias("critical"),
    )


def unit_scorecard(current: DataFrame, units: DataFrame, warn: int = 90, crit: int = 30) -> DataFrame:
    """Per unit with a current register: headline figures, band and rank within region.

    The rank window runs over one row per unit.
    """
    figures = _unit_figures(current, warn, crit).join(
        units.select("unit_id", "unit_name", "region"), "unit_id", "left"
    )
    p = pct("valid", "total")
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.col("pct_valid").desc(), F.col("unit_id").asc())
    )
    return figures.withColumn("pct_valid", p).select(
        "unit_id", "unit_name", "region", "as_of", "total", "valid", "due_soon", "critical",
        "pct_valid", target_band("pct_valid").alias("band"), rank.cast("long").alias("region_rank"),
    )


def region_rollup(current: DataFrame, units: DataFrame, warn: int = 90) -> DataFrame:
    """Current registers rolled up to regions; a null region is one group."""
    figures = _unit_figures(current, warn, warn).join(units.select("unit_id", "region"), "unit_id", "left")
    agg = figures.groupBy("region").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("total").alias("total"),
        F.sum("valid").alias("valid"),
        F.sum("expired").alias("expired"),
        F.sum("due_soon").alias("due_soon"),
    )
    return agg.select(
        "region", "units",
        *[F.col(c).cast("long").alias(c) for c in ("total", "valid", "expired", "due_soon")],
        pct("valid", "total").alias("pct_valid"),
    )


def division_benchmark(current: DataFrame) -> DataFrame:
    """The same short division label compared across units: overall and per-unit percent valid."""
    per_unit = (
        default_statuses(current)
        .withColumn("label", short_division("division"))
        .groupBy("label", "unit_id")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == VALID).alias("valid"))
        .withColumn("unit_pct", pct("valid", "total"))
    )
    agg = per_unit.groupBy("label").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("total").alias("total"),
        F.sum("valid").alias("valid"),
        F.min("unit_pct").alias("worst_pct"),
        F.max("unit_pct").alias("best_pct"),
    )
    return agg.select(
        "label", "units", F.col("total").cast("long").alias("total"), F.col("valid").cast("long").alias("valid"),
        pct("valid", "total").alias("pct_valid"), "worst_pct", "best_pct",
    )


def stale_registers(
    units: DataFrame,
    uploads: DataFrame,
    register: DataFrame,
    day=_dt.date(2027, 1, 1),
    limit_days: int = 90,
) -> DataFrame:
    """Units whose latest CSV snapshot with records is older than ``limit_days`` on ``day``.

    ``register`` may be raw rows or the clean register; only its distinct
    upload ids are read. A unit with no such snapshot is stale.
    """
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    with_rows = register.select("upload_id").distinct()
    last_snapshot = (
        uploads.where(F.col("kind") == "csv")
        .join(with_rows, "upload_id", "left_semi")
        .groupBy("unit_id")
        .agg(F.max("as_of").alias("last_as_of"))
    )
    last_upload = uploads.groupBy("unit_id").agg(F.max("uploaded_at").alias("last_upload_at"))
    age = F.datediff(F.lit(day).cast("date"), F.col("last_as_of")).cast("long")
    return (
        units.select("unit_id", "unit_name")
        .join(last_snapshot, "unit_id", "left")
        .join(last_upload, "unit_id", "left")
        .select(
            "unit_id", "unit_name", "last_as_of", "last_upload_at", age.alias("age_days"),
            (F.col("last_as_of").isNull() | (age > F.lit(limit_days))).alias("stale"),
        )
    )
