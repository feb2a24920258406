"""Documents across snapshots: versions, renewals and past compliance.

Every report first orders the snapshots of a unit, one row each, and attaches
that order to grouped records. Windows then run over one document's or one
content's rows, of which a unit has no more than snapshots.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions import pct, strip_ws
from regwatch.operators.current import snapshot_sequence

CONTENT_COLUMNS = ("doc_code", "doc_name", "revision", "category", "division", "effective_date", "review_date", "status")
VERSION_COLUMNS = (
    "unit_id", *CONTENT_COLUMNS, "copies", "from_upload_id", "from_day", "to_upload_id", "to_day", "current",
)


def version_history(clean: DataFrame) -> DataFrame:
    """Each content of a record with the run of snapshots that held it.

    One row per unit, content and maximal run of consecutive snapshots holding
    the content in the same number of records (``copies``). Besides
    ``VERSION_COLUMNS`` it has ``ended_on``, the day of the unit's next snapshot
    after the run, null while the run reaches the latest one.
    """
    held = clean.groupBy("upload_id", *CONTENT_COLUMNS).agg(F.count("*").alias("copies"))
    order = snapshot_sequence(clean).select("upload_id", "unit_id", "as_of", "seq", "next_as_of")
    version = ("unit_id", *CONTENT_COLUMNS, "copies")
    place = F.row_number().over(Window.partitionBy(*version).orderBy("seq"))
    runs = held.join(order, "upload_id").withColumn("_run", F.col("seq") - place).groupBy(*version, "_run").agg(
        F.min_by(F.struct("upload_id", "as_of"), "seq").alias("_first"),
        F.max_by(F.struct("upload_id", "as_of", "next_as_of"), "seq").alias("_last"),
    )
    return runs.select(
        *version,
        F.col("_first.upload_id").alias("from_upload_id"),
        F.col("_first.as_of").alias("from_day"),
        F.col("_last.upload_id").alias("to_upload_id"),
        F.col("_last.as_of").alias("to_day"),
        F.col("_last.next_as_of").isNull().alias("current"),
        F.col("_last.next_as_of").alias("ended_on"),
    )


def restore_register(history: DataFrame, day: str | _dt.date) -> DataFrame:
    """The contents of every unit's register in force on ``day``, one row per record, from a version history."""
    on = F.lit(day).cast("date")
    held = history.where((F.col("from_day") <= on) & (F.col("ended_on").isNull() | (F.col("ended_on") > on)))
    each = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    return held.select("unit_id", *CONTENT_COLUMNS, each).drop("_copy")


def renewal_lead_time(clean: DataFrame) -> DataFrame:
    """Days between a document's review date and the snapshot first showing a higher revision, per unit and division.

    Codes listed more than once in a snapshot are left out there, and so are
    revisions that aren't 1 to 9 digits. A renewal's revision is higher than all
    that earlier snapshots show for the code; its days count from the last review
    date they show and are negative when it came early.
    """
    revision = strip_ws("revision")
    single = clean.where(F.col("doc_code").isNotNull()).groupBy("upload_id", "doc_code").agg(
        F.count("*").alias("_n"),
        F.min(F.when(revision.rlike("^[0-9]{1,9}$"), revision.try_cast("int"))).alias("_revision"),
        F.min("review_date").alias("_due"),
        F.min("division").alias("division"),
    )
    usable = single.where((F.col("_n") == 1) & F.col("_revision").isNotNull())
    shown = usable.join(snapshot_sequence(clean).select("upload_id", "unit_id", "as_of", "seq"), "upload_id")
    earlier = Window.partitionBy("unit_id", "doc_code").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    renewed = shown.select(
        "unit_id",
        "division",
        (F.col("_revision") > F.max("_revision").over(earlier)).alias("_higher"),
        F.datediff("as_of", F.last("_due", ignorenulls=True).over(earlier)).cast("long").alias("_days"),
    ).where(F.col("_higher") & F.col("_days").isNotNull())
    return renewed.groupBy("unit_id", "division").agg(
        F.count("*").alias("renewals"),
        F.count_if(F.col("_days") > 0).alias("late"),
        F.median("_days").alias("median_days"),
        F.max("_days").alias("max_days"),
    )


def quarterly_compliance(clean: DataFrame, units: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Compliance of every region at each quarter's end from ``first`` to ``last``.

    A unit's latest register at that day counts, however old. Its records are
    judged as of the day: valid until their review date, and without one. Records
    are counted per snapshot and review date before they meet the quarters in
    which their snapshot is in force.
    """
    starts = F.sequence(F.trunc(F.lit(first), "quarter"), F.trunc(F.lit(last), "quarter"), F.expr("interval 3 months"))
    ends = F.transform(starts, lambda day: F.date_sub(F.add_months(day, 3), 1))
    in_force = F.filter(
        ends,
        lambda day: (day >= F.lit(first)) & (day <= F.lit(last)) & (day >= F.col("as_of"))
        & (F.col("next_as_of").isNull() | (day < F.col("next_as_of"))),
    )
    quarters = snapshot_sequence(clean).select("upload_id", "unit_id", F.explode(in_force).alias("quarter_end"))
    dated = clean.groupBy("upload_id", "review_date").agg(F.count("*").alias("_n"))
    lasting = F.col("review_date").isNull() | (F.col("review_date") >= F.col("quarter_end"))
    per_unit = dated.join(quarters, "upload_id").groupBy("quarter_end", "unit_id").agg(
        F.sum("_n").alias("_total"), F.sum(F.when(lasting, F.col("_n")).otherwise(0)).alias("_valid")
    )
    per_region = per_unit.join(units.select("unit_id", "region"), "unit_id", "left").groupBy("quarter_end", "region").agg(
        F.count("*").alias("units"), F.sum("_total").alias("total"), F.sum("_valid").alias("valid")
    )
    return per_region.select(
        "quarter_end", "region", "units", "total", "valid",
        (F.col("total") - F.col("valid")).alias("expired"),
        pct("valid", "total").alias("pct_valid"),
    )
