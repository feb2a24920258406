"""Corrections: gaps in document codes, mended registers and restated figures."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions import days_until, pct, status_from_days
from regwatch.functions.classes import DEFAULT_STATUSES, VALID
from regwatch.functions.text import CODE_PREFIX
from regwatch.operators.current import latest_snapshots, snapshots
from regwatch.schema import UNKNOWN_DIVISION

MENDED_COLUMNS = ("category", "days_left", "division", "review_date", "status")
REPAIRED_COLUMNS = (
    "upload_id", "unit_id", "as_of", "row_no", "doc_code", "doc_name", "revision", "category", "division",
    "effective_date", "review_date", "days_left", "status", "mended",
)


def missing_numbers(clean: DataFrame) -> DataFrame:
    """Runs of numbers that a unit's current register skips in a series of codes, withdrawn or never used.

    A code's series is the text before its last ``-``, if 1 to 9 digits follow. Gaps are read off
    between neighbouring numbers, so a mistyped high number costs nothing.
    """
    numbered = clean.select("upload_id", F.regexp_extract("doc_code", r"(?s)^(.*)-([0-9]{1,9})$", 1).alias("series"), F.regexp_extract("doc_code", r"-([0-9]{1,9})\z", 1).alias("_digits"))
    numbers = numbered.where("_digits <> ''").select("upload_id", "series", F.col("_digits").cast("long").alias("number")).where("number > 0").distinct()
    current = latest_snapshots(clean).select("upload_id", F.lit(True).alias("_current"))
    days = snapshots(clean).join(current, "upload_id", "left")
    seen = numbers.join(days, "upload_id").groupBy("unit_id", "series", "number").agg(
        F.max("as_of").alias("last_seen"), F.max(F.coalesce("_current", F.lit(False))).alias("_held")
    )
    series = Window.partitionBy("unit_id", "series").orderBy("number")
    before = F.coalesce(F.lag("number").over(series), F.lit(0))
    unused = seen.select("unit_id", "series", (before + 1).alias("first_number"), (F.col("number") - 1).alias("last_number"), F.lit("unused").alias("state"), F.lit(None).cast("date").alias("last_seen"))
    withdrawn = seen.where("not _held").withColumn("_run", F.col("number") - F.row_number().over(series)).groupBy("unit_id", "series", "_run").agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number"), F.lit("withdrawn").alias("state"), F.max("last_seen").alias("last_seen")
    )
    return unused.where("first_number <= last_number").unionByName(withdrawn.drop("_run"))


def _last_known(clean: DataFrame, wanted: DataFrame, key: list[str], column: str) -> DataFrame:
    """For every ``unit_id`` and ``key`` in ``wanted``, the value in the latest earlier snapshot that has a known one, the smallest if there are several."""
    known = clean.where(F.col(column).isNotNull() & ~F.col(column).cast("string").isin("", UNKNOWN_DIVISION))
    earlier = snapshots(clean).join(latest_snapshots(clean).select("upload_id"), "upload_id", "left_anti")
    held = known.join(wanted.select(*key).distinct(), key, "left_semi").groupBy("upload_id", *key).agg(F.min(column).alias("_value"))
    return held.join(earlier, "upload_id").groupBy("unit_id", *key).agg(F.max_by("_value", F.struct("as_of", "upload_id")).alias(f"_{column}"))


def repair_register(clean: DataFrame, register: DataFrame) -> DataFrame:
    """The current ``register`` mended from earlier snapshots, with the names of the changed columns in ``mended``.

    Unknown divisions and review dates are taken from the latest earlier snapshot that has them for the
    code (and revision, for dates). Then category follows from the code, days left from the review date and
    status from the days left, unless the status says something of its own. Old values stay under ``old_<column>``.
    """
    no_division = F.col("division").isin("", UNKNOWN_DIVISION)
    divisions = _last_known(clean, register.where(no_division), ["doc_code"], "division")
    dates = _last_known(clean, register.where("review_date is null"), ["doc_code", "revision"], "review_date")
    old = register.withColumnsRenamed({name: f"old_{name}" for name in MENDED_COLUMNS})
    found = old.join(divisions, ["unit_id", "doc_code"], "left").join(dates, ["unit_id", "doc_code", "revision"], "left")
    segment = F.regexp_extract("doc_code", f"{CODE_PREFIX}([A-Z]+)-", 1)
    mended = found.withColumns({
        "division": F.when(F.col("old_division").isin("", UNKNOWN_DIVISION), F.coalesce("_division", "old_division")).otherwise(F.col("old_division")),
        "review_date": F.coalesce("old_review_date", "_review_date"),
        "category": F.when(segment != "", segment).otherwise(F.col("old_category")),
    }).withColumn("days_left", days_until(F.col("review_date"), F.col("as_of")))
    own_word = ~F.lower("old_status").isin("", *[status.lower() for status in DEFAULT_STATUSES])
    mended = mended.withColumn("status", F.when(own_word, F.col("old_status")).otherwise(status_from_days(F.col("days_left"))))
    changed = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.col(f"old_{name}")), F.lit(name)) for name in MENDED_COLUMNS]))
    return mended.withColumn("mended", changed).select(*REPAIRED_COLUMNS, *[f"old_{name}" for name in MENDED_COLUMNS])


def repair_log(repaired: DataFrame) -> DataFrame:
    """One row per changed value of a mended register: where it stands, the column, its old and its new value."""
    text = lambda name: F.col(name).cast("string")
    changes = F.array(*[F.struct(F.lit(name).alias("column"), text(f"old_{name}").alias("old"), text(name).alias("new")) for name in MENDED_COLUMNS])
    return repaired.select("upload_id", "unit_id", "row_no", "doc_code", "mended", F.explode(changes).alias("_c")).where(
        F.array_contains("mended", F.col("_c.column"))
    ).select("upload_id", "unit_id", "row_no", "doc_code", "_c.*")


def restated_compliance(records: DataFrame, uploads: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Month-end figures of units that uploads arriving later have changed, as reported then and as known now.

    ``records`` (``upload_id``, ``status``) are those of all ``uploads``. Each upload counts for the month ends from its day on, and the
    latest one is in force; only maxima are kept per unit and month, so nothing large is grouped.
    """
    counts = records.groupBy("upload_id").agg(F.count("*").alias("total"), F.count_if(F.col("status") == VALID).alias("_valid"))
    counts = counts.select("upload_id", "total", pct("_valid", "total").alias("pct"))
    starts = F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    ends = F.filter(F.transform(starts, F.last_day), lambda day: day >= F.col("as_of"))
    dated = uploads.join(counts.select("upload_id"), "upload_id", "left_semi").select("unit_id", "upload_id", "as_of", "uploaded_at", F.explode(ends).alias("month_end"))
    in_time = F.unix_micros("uploaded_at") < (F.unix_date("month_end") + 1).cast("long") * 86_400_000_000
    place = F.struct("as_of", "upload_id")
    in_force = dated.groupBy("unit_id", "month_end").agg(F.max(F.when(in_time, place)).alias("_then"), F.max(place).alias("_now"))
    changed = in_force.where(~F.col("_then.upload_id").eqNullSafe(F.col("_now.upload_id"))).select(
        "unit_id", "month_end", F.col("_then.upload_id").alias("reported_upload_id"), F.col("_now.upload_id").alias("restated_upload_id")
    )
    figures = lambda name: counts.withColumnsRenamed({c: f"{name}_{c}" for c in counts.columns})
    columns = [f"{name}_{column}" for name in ("reported", "restated") for column in ("upload_id", "total", "pct")]
    return changed.join(figures("restated"), "restated_upload_id").join(figures("reported"), "reported_upload_id", "left").select("unit_id", "month_end", *columns)
