"""Snapshots and the current register.

Each upload with at least one record is a snapshot of its unit's register. The
current register of a unit is its latest snapshot: greatest ``as_of``, ties to
the greater ``upload_id``. It does not depend on the order uploads arrive in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions import days_until, status_from_days, validity_text
from regwatch.schema import CLEAN_REGISTER_COLUMNS


def latest_mode(column: str) -> Column:
    """The most frequent day, ties to the latest."""
    return F.date_from_unix_date(-F.mode(-F.unix_date(column), deterministic=True))


def snapshots(df: DataFrame) -> DataFrame:
    """One row per snapshot: ``upload_id`` with its ``unit_id`` and ``as_of``.

    A snapshot is one upload. Its unit and day are the values most of its
    records carry, each found by itself (ties to the lowest unit and the latest
    day), so a stray record filed under the wrong upload cannot split the snapshot
    in two.

    Almost every upload carries one unit and one day, and then the minimum is
    the answer. Minimum and maximum per upload are duplicate-insensitive
    partial aggregates, so this pass reads three columns and needs no
    record-level distinct. Only uploads whose bounds differ need the record
    count per value. A small job over the same three columns first looks for
    one; without any, the records are not scanned a second time.
    """
    bounds = df.groupBy("upload_id").agg(
        F.min("unit_id").alias("_unit_lo"),
        F.max("unit_id").alias("_unit_hi"),
        F.min("as_of").alias("_day_lo"),
        F.max("as_of").alias("_day_hi"),
    )
    uniform = F.col("_unit_lo").eqNullSafe(F.col("_unit_hi")) & F.col("_day_lo").eqNullSafe(F.col("_day_hi"))
    settled = bounds.where(uniform).select(
        "upload_id", F.col("_unit_lo").alias("unit_id"), F.col("_day_lo").alias("as_of")
    )
    mixed_ids = bounds.where(~uniform).select(F.col("upload_id").alias("_mixed_upload"))
    if mixed_ids.isEmpty():
        return settled
    mixed_records = df.join(mixed_ids, F.col("upload_id").eqNullSafe(F.col("_mixed_upload")), "left_semi")
    mixed = mixed_records.groupBy("upload_id").agg(
        F.mode("unit_id", deterministic=True).alias("unit_id"),
        latest_mode("as_of").alias("as_of"),
    )
    return settled.unionByName(mixed)


def counted_snapshots(counts: DataFrame) -> DataFrame:
    """``snapshots`` found from the number of ``records`` per upload, unit and day alone."""

    def most(column: str, order: Column) -> DataFrame:
        held = counts.where(F.col(column).isNotNull()).groupBy("upload_id", column).agg(F.sum("records").alias("_n"))
        return held.groupBy("upload_id").agg(F.max_by(column, F.struct("_n", order)).alias(column))

    uploads = counts.select("upload_id").distinct()
    return uploads.join(most("unit_id", -F.col("unit_id")), "upload_id", "left").join(most("as_of", F.col("as_of")), "upload_id", "left")


def snapshot_sequence(df: DataFrame) -> DataFrame:
    """Snapshots numbered 1..n per unit by (as_of, upload_id), with their neighbours.

    The window runs over one row per upload, not over records.
    """
    w = Window.partitionBy("unit_id").orderBy("as_of", "upload_id")
    return (
        snapshots(df)
        .withColumn("seq", F.row_number().over(w).cast("long"))
        .withColumn("prev_upload_id", F.lag("upload_id").over(w))
        .withColumn("prev_as_of", F.lag("as_of").over(w))
        .withColumn("next_upload_id", F.lead("upload_id").over(w))
        .withColumn("next_as_of", F.lead("as_of").over(w))
    )


def latest_snapshots(df: DataFrame) -> DataFrame:
    """``unit_id, upload_id, as_of`` of each unit's latest snapshot."""
    latest = F.max_by(F.struct("upload_id", "as_of"), F.struct("as_of", "upload_id"))
    return (
        snapshots(df)
        .groupBy("unit_id")
        .agg(latest.alias("_l"))
        .select("unit_id", F.col("_l.upload_id").alias("upload_id"), F.col("_l.as_of").alias("as_of"))
    )


def filed_under_snapshot(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Records of the snapshots in ``latest``, all carrying their snapshot's unit and day.

    ``latest`` has one short row per unit. It is broadcast, so that records of other
    snapshots are left out where they are read and never shuffled.
    """
    filed = latest.select("upload_id", F.col("unit_id").alias("_unit"), F.col("as_of").alias("_day"))
    found = records.join(F.broadcast(filed), "upload_id")
    return found.withColumns({"unit_id": F.col("_unit"), "as_of": F.col("_day")}).drop("_unit", "_day")


def current_register(clean: DataFrame) -> DataFrame:
    """Records of each unit's latest snapshot, with all clean-register columns and the snapshot's unit and day."""
    return filed_under_snapshot(clean, latest_snapshots(clean)).select(*CLEAN_REGISTER_COLUMNS)


def refresh_status(register: DataFrame, as_of) -> DataFrame:
    """Recompute days left, validity text and status against a new day.

    ``as_of`` is an argument, never the clock, so reruns give the same answer.
    Days left is 0 when the review date is null; the document then counts as
    valid, as the register has always read a missing date.
    """
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    day = F.lit(as_of).cast("date")
    days = days_until(F.col("review_date"), day)
    return register.withColumns(
        {
            "as_of": day,
            "days_left": days,
            "validity_text": validity_text(days),
            "status": status_from_days(days),
        }
    ).select(*CLEAN_REGISTER_COLUMNS)
