"""Expiry notices issued once each, from register records as they stream in.

A notice is due when a valid document first comes within the warning window of its
review date, and again when it comes within the critical one. Every batch adds the notices that
the table doesn't hold yet, so snapshots that list the document again
issue nothing, however much later they arrive. A batch writes a folder of its own and the stream's
checkpoint records finished batches: after a stop, no notice is lost or repeated, and those of
finished batches never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.functions.classes import VALID
from regwatch.operators.cleaning import clean_columns
from regwatch.operators.expiry import alert_tier
from regwatch.plans.publish import _read_or_empty
from regwatch.streaming.register_stream import read_raw_stream

NOTICE_KEY = ["unit_id", "doc_code", "review_date", "tier"]
NOTICE_COLUMNS = "unit_id long, doc_code string, review_date date, tier string, notified_at timestamp, upload_id long"
NOTICE_DDL = f"{NOTICE_COLUMNS}, batch long"


def notice_calls(raw: DataFrame, warn: int = 90, crit: int = 30) -> DataFrame:
    """The records that call for a notice, with the time they landed as ``notified_at``."""
    due = clean_columns(raw, "loaded_at").where((F.col("status") == VALID) & (F.col("days_left") <= warn))
    return due.select("unit_id", "doc_code", "review_date", alert_tier(crit).alias("tier"), F.col("loaded_at").alias("notified_at"), "upload_id")


def first_calls(calls: DataFrame) -> DataFrame:
    """The earliest call for each notice, ties to the smallest upload; a missing time or upload comes last."""
    order = [F.col("notified_at").isNull(), F.col("notified_at"), F.col("upload_id").isNull(), F.col("upload_id")]
    first = F.min(F.struct(*[value.alias(f"_{i}") for i, value in enumerate(order)])).alias("_first")
    return calls.groupBy(*NOTICE_KEY).agg(first).select(*NOTICE_KEY, F.col("_first._1").alias("notified_at"), F.col("_first._3").alias("upload_id"))


def _issue(calls: DataFrame, number: int, folder: str) -> None:
    """Write the batch's new notices to its own folder. A batch that is run again after a stop writes the same ones."""
    issued = first_calls(calls)
    held = _read_or_empty(calls.sparkSession, folder, NOTICE_DDL).where(F.col("batch") != number)
    if not held.isEmpty():  # a first batch has nothing to be compared with
        held = held.select(*[F.col(name).alias(f"_{name}") for name in NOTICE_KEY])
        issued = issued.join(held, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in NOTICE_KEY], "left_anti")
    issued.write.mode("overwrite").parquet(f"{folder}/batch={number}")


def stream_notices(spark: SparkSession, source: str, root: str, warn: int = 90, crit: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Issue the notices that everything landed in ``source`` calls for, then return the table of all notices under ``root``.

    Files must land in the order of ``loaded_at``, as files do that are written on arrival; within a batch
    the order doesn't matter. Repeated calls are reduced to one before the shuffle, so a
    record delivered over and over doesn't burden one task.
    """
    folder = f"{root}/notices"
    calls = notice_calls(read_raw_stream(spark, source, max_files_per_trigger), warn, crit)
    writer = calls.writeStream.foreachBatch(lambda batch, number: _issue(batch, number, folder)).option("checkpointLocation", f"{root}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return _read_or_empty(spark, folder, NOTICE_DDL).drop("batch")
