"""Comparing consecutive snapshots of a unit: bridges, changes, histories, lapses.

Records are first reduced to one row per (snapshot, code) holding the record
count and, when the code is unambiguous, its status, revision and title. Every
later step works on that table, so a group never holds more rows than the unit
has snapshots, and the joins key on (snapshot pair, code), which is unique per
side. Snapshots are ordered per unit by ``as_of``, then ``upload_id``; a record
without a code cannot be followed across snapshots and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions.classes import EXPIRED, VALID
from regwatch.operators.current import filed_under_snapshot, latest_snapshots, snapshot_sequence


def code_snapshots(clean: DataFrame) -> DataFrame:
    """One row per (upload, code): record count and the single record's fields."""
    return (
        clean.where(F.col("doc_code").isNotNull())
        .groupBy("upload_id", "doc_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("status").alias("status"),
            F.min("revision").alias("revision"),
            F.min("doc_name").alias("doc_name"),
            F.count_if(F.col("status") == EXPIRED).alias("n_expired"),
            F.count_if(F.col("status") == VALID).alias("n_valid"),
        )
    )


def _pairs(clean: DataFrame) -> DataFrame:
    seq = snapshot_sequence(clean)
    return seq.where(F.col("prev_upload_id").isNotNull()).select(
        "unit_id",
        F.col("prev_upload_id").alias("old_upload_id"),
        F.col("upload_id").alias("new_upload_id"),
        F.col("prev_as_of").alias("old_as_of"),
        F.col("as_of").alias("new_as_of"),
    )


def paired_codes(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Codes of each consecutive snapshot pair, old and new side joined by code.

    Returns the pairs and, per pair and code present on either side, the old
    and new (count, status, revision, title). The pairs table has one row per
    snapshot; AQE broadcasts it when small.
    """
    pairs = _pairs(clean)
    codes = code_snapshots(clean)
    fields = ("n", "status", "revision", "doc_name")
    old = (
        codes.withColumnRenamed("upload_id", "old_upload_id")
        .join(pairs.select("old_upload_id", "new_upload_id"), "old_upload_id")
        .select("new_upload_id", "doc_code", *[F.col(c).alias(f"old_{c}") for c in fields])
    )
    new = (
        codes.withColumnRenamed("upload_id", "new_upload_id")
        .join(pairs.select("new_upload_id"), "new_upload_id")
        .select("new_upload_id", "doc_code", *[F.col(c).alias(f"new_{c}") for c in fields])
    )
    both = old.join(new, ["new_upload_id", "doc_code"], "full_outer")
    return pairs, both


def _movement_flags() -> dict[str, Column]:
    in_old = F.col("old_n").isNotNull()
    in_new = F.col("new_n").isNotNull()
    both = in_old & in_new
    return {
        "ambiguous": F.coalesce(F.col("old_n") > 1, F.lit(False)) | F.coalesce(F.col("new_n") > 1, F.lit(False)),
        "in_old": in_old,
        "in_new": in_new,
        "added": in_new & ~in_old,
        "removed": in_old & ~in_new,
        "renewed": both & (F.col("old_status") == EXPIRED) & (F.col("new_status") == VALID),
        "newly_expired": both & (F.col("old_status") == VALID) & (F.col("new_status") == EXPIRED),
        "revised": both & ~F.col("old_revision").eqNullSafe(F.col("new_revision")),
        "retitled": both & ~F.col("old_doc_name").eqNullSafe(F.col("new_doc_name")),
    }


def snapshot_bridge(clean: DataFrame) -> DataFrame:
    """Per consecutive snapshot pair: opening, added, removed, renewed, newly expired, closing.

    Codes held by more than one record on either side are ambiguous and left
    out, so ``opening + added - removed = closing`` always holds.
    """
    pairs, both = paired_codes(clean)
    f = _movement_flags()
    ok = ~f["ambiguous"]

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    agg = both.groupBy("new_upload_id").agg(
        n(ok & f["in_old"]).alias("opening"),
        n(ok & f["added"]).alias("added"),
        n(ok & f["removed"]).alias("removed"),
        n(ok & f["renewed"]).alias("renewed"),
        n(ok & f["newly_expired"]).alias("newly_expired"),
        n(ok & f["in_new"]).alias("closing"),
        n(f["ambiguous"]).alias("ambiguous"),
    )
    zero = F.lit(0).cast("long")
    counts = ("opening", "added", "removed", "renewed", "newly_expired", "closing", "ambiguous")
    return pairs.join(agg, "new_upload_id", "left").select(
        "unit_id", "old_upload_id", "new_upload_id", "old_as_of", "new_as_of",
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts],
    )


def document_changes(clean: DataFrame) -> DataFrame:
    """Per snapshot pair and unambiguous code: what changed (added ... retitled)."""
    pairs, both = paired_codes(clean)
    f = _movement_flags()
    flags = ("added", "removed", "renewed", "newly_expired", "revised", "retitled")
    flagged = both.select(
        "new_upload_id", "doc_code", "old_revision", "new_revision",
        f["ambiguous"].alias("_amb"),
        *[F.coalesce(f[k], F.lit(False)).alias(k) for k in flags],
    ).where(~F.col("_amb") & F.greatest(*[F.col(k) for k in flags]))
    return flagged.join(pairs.select("unit_id", "new_upload_id", "new_as_of"), "new_upload_id").select(
        "unit_id", "new_upload_id", "new_as_of", "doc_code", *flags, "old_revision", "new_revision"
    )


def revision_history(clean: DataFrame) -> DataFrame:
    """Per unit and code: first and last seen, snapshots, revisions used, last revision, current.

    ``last_revision`` is the largest revision text among the code's records in
    the latest snapshot holding it. Per-snapshot rows are aggregated first, so
    the final group per code has one row per snapshot. Every per-snapshot
    figure (first and last day, largest revision, set of revisions) ignores
    repeats, so Catalyst needs no record-level distinct for this report.
    """
    coded = clean.where(F.col("doc_code").isNotNull())
    per_snap = coded.groupBy("unit_id", "doc_code", "upload_id").agg(
        F.min("as_of").alias("_first"),
        F.max("as_of").alias("_last"),
        F.max("revision").alias("_rev"),
        F.collect_set("revision").alias("_revs"),
    )
    life = per_snap.groupBy("unit_id", "doc_code").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by("_rev", F.struct("_last", "upload_id")).alias("last_revision"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_revs")))).cast("long").alias("revisions"),
    )
    listed = coded.select("upload_id", "unit_id", "as_of", "doc_code").distinct()
    now = (
        filed_under_snapshot(listed, latest_snapshots(clean))
        .select("unit_id", "doc_code")
        .distinct()
        .withColumn("current", F.lit(True))
    )
    return (
        life.join(now, ["unit_id", "doc_code"], "left")
        .select(
            "unit_id", "doc_code", "first_seen", "last_seen", "snapshots", "revisions",
            "last_revision",
            F.coalesce(F.col("current"), F.lit(False)).alias("current"),
        )
    )


def lapse_episodes(clean: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which a code stayed expired, and their renewal.

    A code is lapsed in a snapshot when all its records there are expired. Runs
    are found with the gaps-and-islands method on the snapshot sequence: within
    a run, sequence number minus the code's running lapsed count is constant.
    """
    seq = snapshot_sequence(clean).select("upload_id", "unit_id", "as_of", "seq")
    codes = code_snapshots(clean).join(seq, "upload_id")
    lapsed = codes.where(F.col("n_expired") == F.col("n"))
    w = Window.partitionBy("unit_id", "doc_code").orderBy("seq")
    islands = lapsed.withColumn("_grp", F.col("seq") - F.row_number().over(w))
    episodes = islands.groupBy("unit_id", "doc_code", "_grp").agg(
        F.min_by("upload_id", "seq").alias("start_upload_id"),
        F.min_by("as_of", "seq").alias("start_as_of"),
        F.max_by("as_of", "seq").alias("end_as_of"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("seq").alias("_end_seq"),
    )
    renewals = codes.where(F.col("n_valid") == F.col("n")).select(
        F.col("unit_id").alias("_ru"),
        F.col("doc_code").alias("_rc"),
        F.col("seq").alias("_renew_seq"),
        F.col("as_of").alias("renewed_as_of"),
    )
    joined = episodes.join(
        renewals,
        (F.col("unit_id") == F.col("_ru"))
        & (F.col("doc_code") == F.col("_rc"))
        & (F.col("_renew_seq") == F.col("_end_seq") + 1),
        "left",
    )
    return joined.select(
        "unit_id", "doc_code", "start_upload_id", "start_as_of", "end_as_of",
        "snapshots", F.col("renewed_as_of").isNotNull().alias("renewed"), "renewed_as_of",
    )


def division_compliance_history(clean: DataFrame) -> DataFrame:
    """Percent valid per unit and division in every snapshot, and its change since the previous one.

    Counts cover valid and expired records, as the dashboard's default filter
    does. ``prev_pct_valid`` is the division's percent in the unit's previous
    snapshot (snapshots ordered by ``as_of``, then ``upload_id``), null when
    there is none or the division was absent from it; ``change`` is the
    difference to one decimal, halves to even, and ``direction`` is ``up``,
    ``down`` or ``flat`` (null without a previous figure). Records are counted
    per (snapshot, division) first; the previous figure is then joined on
    (previous snapshot, division), so no group is larger than one snapshot's
    divisions.
    """
    from regwatch.functions import pct, round_half_even
    from regwatch.functions.classes import DEFAULT_STATUSES

    seq = snapshot_sequence(clean).select("upload_id", "unit_id", "as_of", "seq", "prev_upload_id")
    counts = (
        clean.where(F.col("status").isin(*DEFAULT_STATUSES))
        .groupBy("upload_id", "division")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == VALID).alias("valid"))
        .withColumn("pct_valid", pct("valid", "total"))
    )
    now = counts.join(seq, "upload_id")
    before = counts.select(
        F.col("upload_id").alias("prev_upload_id"),
        F.col("division").alias("_prev_division"),
        F.col("pct_valid").alias("prev_pct_valid"),
    )
    joined = now.join(
        before,
        (now["prev_upload_id"] == before["prev_upload_id"]) & (now["division"] == before["_prev_division"]),
        "left",
    )
    change = F.when(
        F.col("prev_pct_valid").isNotNull(), round_half_even(F.col("pct_valid") - F.col("prev_pct_valid"))
    )
    direction = (
        F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down")).when(change == 0, F.lit("flat"))
    )
    return joined.select(
        "unit_id", now["upload_id"], "as_of", "seq", "division", "total", "valid", "pct_valid",
        "prev_pct_valid", change.alias("change"), direction.alias("direction"),
    )
