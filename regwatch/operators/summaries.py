"""Per-snapshot figures: headline KPIs, division and category tables, charts' tables.

A snapshot is one upload. Every report here groups register records by their
snapshot (plus a dimension) with ``count_if``-style aggregates, so Spark runs a
partial aggregate before one small shuffle; no report gathers a snapshot's
records into one task. Rankings run over the grouped rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions import (
    compliance_flag,
    month_key,
    month_label,
    pct,
    round_half_even,
    short_division,
    target_band,
)
from regwatch.functions.classes import DEFAULT_STATUSES, EXPIRED, TARGET_PCT, VALID
from regwatch.operators.current import snapshots

SNAPSHOT = ("upload_id", "unit_id", "as_of")


def by_snapshot(clean: DataFrame, rows: DataFrame, keys: tuple[str, ...], *aggs: Column) -> DataFrame:
    """Aggregate ``rows`` per upload (and ``keys``), then attach the snapshot's unit and day.

    Grouping on ``upload_id`` rather than on each record's own unit and day
    gives exactly one snapshot per upload; the unit and day come from all of the
    upload's records in ``clean``. The identity table has one row per upload;
    AQE broadcasts it when small and shuffles otherwise.
    """
    grouped = rows.groupBy("upload_id", *keys).agg(*aggs)
    return grouped.join(snapshots(clean), "upload_id")


def _valid() -> Column:
    return F.col("status") == F.lit(VALID)


def _expired() -> Column:
    return F.col("status") == F.lit(EXPIRED)


def default_statuses(df: DataFrame) -> DataFrame:
    """Records whose status is valid or expired: the dashboard's default filter."""
    return df.where(F.col("status").isin(*DEFAULT_STATUSES))


def _in_default() -> Column:
    return F.col("status").isin(*DEFAULT_STATUSES)


def _rank_by(order: list[Column], part: tuple[str, ...] = ("upload_id",)) -> Column:
    return F.row_number().over(Window.partitionBy(*part).orderBy(*order)).cast("long")


def status_kpis(clean: DataFrame, warn: int = 90, crit: int = 30) -> DataFrame:
    """Headline figures per snapshot over valid and expired records.

    ``due_soon`` includes critical documents and negative days; a snapshot
    whose records all have other statuses gives a row of zeros.
    """
    d = F.col("days_left")
    agg = by_snapshot(clean, clean, (), 
        F.count_if(_in_default()).alias("total"),
        F.count_if(_valid()).alias("valid"),
        F.count_if(_valid() & (d <= warn)).alias("due_soon"),
        F.count_if(_valid() & (d <= crit)).alias("critical"),
    )
    not_valid = F.col("total") - F.col("valid")
    return agg.select(
        *SNAPSHOT,
        "total",
        "valid",
        not_valid.alias("not_valid"),
        "due_soon",
        "critical",
        pct("valid", "total").alias("pct_valid"),
        pct(not_valid, "total").alias("pct_not_valid"),
    )


def overview_kpis(clean: DataFrame) -> DataFrame:
    """Welcome-page figures per snapshot over all records, whatever their status."""
    d = F.col("days_left")
    agg = by_snapshot(clean, clean, (), 
        F.count(F.lit(1)).alias("total"),
        F.count_if(_valid()).alias("valid"),
        F.count_if(_expired()).alias("expired"),
        F.count_if(_valid() & (d <= 90)).alias("due_90"),
        F.count_if(_valid() & (d <= 30)).alias("due_30"),
    )
    return agg.select(
        *SNAPSHOT, "total", "valid", "expired", "due_90", "due_30",
        pct("valid", "total").alias("pct_valid"),
    )


def target_attainment(clean: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Percent valid per snapshot against the target, with the gap and band."""
    k = status_kpis(clean)
    return k.select(
        *SNAPSHOT,
        "pct_valid",
        (F.col("pct_valid") - F.lit(float(target))).alias("gap"),
        target_band("pct_valid", target).alias("band"),
    )


def status_composition(clean: DataFrame) -> DataFrame:
    """Count and share of each default status per snapshot; rank 1 is the larger."""
    counts = by_snapshot(clean, default_statuses(clean), ("status",), F.count(F.lit(1)).alias("n"))
    snap = Window.partitionBy("upload_id")
    return counts.select(
        *SNAPSHOT,
        "status",
        "n",
        pct(F.col("n"), F.sum("n").over(snap)).alias("share"),
        _rank_by([F.col("n").desc(), (F.col("status") != F.lit(VALID)).asc()]).alias("rank"),
    )


def _status_counts(clean: DataFrame, df: DataFrame, dim: str) -> DataFrame:
    return by_snapshot(clean, df, (dim,), 
        F.count(F.lit(1)).alias("total"),
        F.count_if(_valid()).alias("valid"),
        F.count_if(_expired()).alias("expired"),
        F.count_if(_valid() & (F.col("days_left") <= F.col("_warn"))).alias("due_soon"),
    )


def _with_warn(df: DataFrame, warn: int) -> DataFrame:
    return df.withColumn("_warn", F.lit(warn))


def division_status_counts(clean: DataFrame) -> DataFrame:
    """Valid and expired per division spelling and snapshot, with the short label."""
    agg = by_snapshot(clean, default_statuses(clean), ("division",), 
        F.count_if(_valid()).alias("valid"), F.count_if(_expired()).alias("expired")
    )
    return agg.select(
        *SNAPSHOT, "division", short_division("division").alias("label"),
        "valid", "expired", (F.col("valid") + F.col("expired")).alias("total"),
    )


def category_status_counts(clean: DataFrame) -> DataFrame:
    """Valid and expired per category and snapshot; rank by valid, then category."""
    agg = by_snapshot(clean, default_statuses(clean), ("category",), 
        F.count_if(_valid()).alias("valid"), F.count_if(_expired()).alias("expired")
    )
    return agg.select(
        *SNAPSHOT, "category", "valid", "expired",
        _rank_by([F.col("valid").desc(), F.col("category").asc()]).alias("rank"),
    )


def _dimension_summary(clean: DataFrame, dim: str, warn: int) -> DataFrame:
    agg = _status_counts(clean, _with_warn(default_statuses(clean), warn), dim)
    return agg.select(
        *SNAPSHOT, dim, "total", "valid", "expired",
        pct("valid", "total").alias("pct_valid"),
        "due_soon",
        _rank_by([F.col("total").desc(), F.col(dim).asc()]).alias("rank"),
    )


def division_summary(clean: DataFrame, warn: int = 90) -> DataFrame:
    """Per division spelling and snapshot: documents, valid, expired, percent valid, due soon.

    The flagship report. Spellings are not merged. Rank 1 is the largest
    division, ties by name in code-point order.
    """
    return _dimension_summary(clean, "division", warn)


def category_summary(clean: DataFrame, warn: int = 90) -> DataFrame:
    """Per category and snapshot: documents, valid, expired, percent valid, due soon."""
    return _dimension_summary(clean, "category", warn)


def _dimension_overview(clean: DataFrame, dim: str) -> DataFrame:
    agg = by_snapshot(clean, clean, (dim,), 
        F.count(F.lit(1)).alias("total"),
        F.count_if(_valid()).alias("valid"),
        F.count_if(_expired()).alias("expired"),
    )
    cols = [*SNAPSHOT, dim]
    if dim == "division":
        cols.append(short_division("division").alias("label"))
    return agg.select(
        *cols, "total", "valid", "expired",
        pct("valid", "total").alias("pct_valid"),
        _rank_by([F.col("total").desc(), F.col(dim).asc()]).alias("rank"),
    )


def division_overview(clean: DataFrame) -> DataFrame:
    """Welcome-page table per division over all records: total, valid, expired, percent."""
    return _dimension_overview(clean, "division")


def category_overview(clean: DataFrame) -> DataFrame:
    """Welcome-page table per category over all records: total, valid, expired, percent."""
    return _dimension_overview(clean, "category")


def status_matrix(clean: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Division by status counts per snapshot, zero-filled, with percent valid and band."""
    agg = by_snapshot(clean, default_statuses(clean), ("division",), 
        F.count_if(_valid()).alias("valid"), F.count_if(_expired()).alias("expired")
    )
    p = pct("valid", F.col("valid") + F.col("expired"))
    return agg.select(
        *SNAPSHOT, "division", short_division("division").alias("label"),
        "valid", "expired", p.alias("pct_valid"), target_band(p, target).alias("band"),
    )


def division_status_series(clean: DataFrame) -> DataFrame:
    """Counts per short label and status per snapshot; both statuses for every label.

    Spellings sharing a label are added together.
    """
    labelled = default_statuses(clean).withColumn("label", short_division("division"))
    agg = by_snapshot(
        clean, labelled, ("label",),
        F.count_if(_valid()).alias("valid"), F.count_if(_expired()).alias("expired"),
    )
    pairs = F.array(
        F.struct(F.lit(VALID).alias("status"), F.col("valid").alias("n")),
        F.struct(F.lit(EXPIRED).alias("status"), F.col("expired").alias("n")),
    )
    return agg.select(*SNAPSHOT, "label", F.inline(pairs))


def compliance_flags(clean: DataFrame) -> DataFrame:
    """Per snapshot, for each division and each category: percent valid, flag, has_expired."""
    filtered = default_statuses(clean)
    parts = []
    for dim in ("division", "category"):
        agg = by_snapshot(clean, filtered, (dim,), 
            F.count(F.lit(1)).alias("total"),
            F.count_if(_valid()).alias("valid"),
            F.count_if(_expired()).alias("expired"),
        )
        p = pct("valid", "total")
        parts.append(
            agg.select(
                *SNAPSHOT,
                F.lit(dim).alias("dimension"),
                F.col(dim).alias("value"),
                p.alias("pct_valid"),
                compliance_flag(p).alias("flag"),
                (F.col("expired") > 0).alias("has_expired"),
            )
        )
    return parts[0].unionByName(parts[1])


def days_left_band(clean: DataFrame, spread: float = 0.15) -> DataFrame:
    """Min, max and mean days left of valid records per division and snapshot.

    The band is the unrounded mean times 0.85 and 1.15; the mean is also given
    rounded to a whole day, halves to even.
    """
    agg = by_snapshot(clean, clean.where(_valid()), ("division",), 
        F.min("days_left").alias("min_days"),
        F.max("days_left").alias("max_days"),
        F.avg("days_left").alias("mean_days"),
    )
    m = F.col("mean_days")
    return agg.select(
        *SNAPSHOT, "division", short_division("division").alias("label"),
        "min_days", "max_days", "mean_days",
        F.rint(m).cast("long").alias("mean_round"),
        (m * F.lit(1.0 - spread)).alias("band_low"),
        (m * F.lit(1.0 + spread)).alias("band_high"),
    )


def _dated_counts(clean: DataFrame) -> DataFrame:
    """Dated default-status records counted per snapshot, short label and review month."""
    dated = (
        default_statuses(clean)
        .where(F.col("review_date").isNotNull())
        .select("upload_id", short_division("division").alias("label"), month_key("review_date").alias("month"))
    )
    return dated.groupBy("upload_id", "label", "month").agg(F.count(F.lit(1)).alias("n"))


def expiry_calendar(clean: DataFrame) -> DataFrame:
    """Dated records per short label and review month per snapshot, zero-filled.

    The grid is every label times every month observed in that snapshot's dated
    records; months nobody reviews are not added. Records are counted per
    (snapshot, label, month) with a partial aggregate. Each (snapshot, label)
    then carries its counts as a month-to-count map, and each snapshot its
    sorted list of months; both hold at most one entry per distinct review
    month. Exploding the month list against the map writes the zero-filled grid
    inside one stage, so the grid itself is never shuffled or joined.
    """
    counts = _dated_counts(clean)
    per_label = counts.groupBy("upload_id", "label").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("_by_month")
    )
    # Months come from the per-label maps rather than from the counts, so both
    # sides share one aggregate and the records are read and counted once.
    per_snapshot = (
        per_label.select("upload_id", F.explode(F.map_keys("_by_month")).alias("month"))
        .groupBy("upload_id")
        .agg(F.array_sort(F.collect_set("month")).alias("_months"))
    )
    grid = (
        per_label.join(per_snapshot, "upload_id")
        .join(snapshots(clean), "upload_id")
        .select(*SNAPSHOT, "label", "_by_month", F.explode("_months").alias("month"))
    )
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd")
    return grid.select(
        *SNAPSHOT, "label", "month", month_label(first_day).alias("month_label"),
        F.coalesce(F.try_element_at(F.col("_by_month"), F.col("month")), F.lit(0).cast("long")).alias("n"),
    )


def expiry_calendar_wide(clean: DataFrame, first_month: str = "2015-01", last_month: str = "2035-12") -> DataFrame:
    """The expiry calendar as a matrix: one row per snapshot and label, one column per month.

    Columns are the months observed from ``first_month`` to ``last_month``, in order, so mistyped
    years add none; reviews in any other month are counted under ``other_months``. A cell is 0 when
    the snapshot has no review in that month for the label. The month list is
    collected first. Each snapshot and label carries its counts as a map of months until
    the row is written, so no wide row is grouped or shuffled.
    """
    counts = _dated_counts(clean)
    listed = F.col("month").between(first_month, last_month)
    months = [r["month"] for r in counts.where(listed).select("month").distinct().orderBy("month").collect()]
    per_label = counts.groupBy("upload_id", "label").agg(
        F.map_from_entries(F.collect_list(F.when(listed, F.struct("month", "n")))).alias("_by_month"),
        F.coalesce(F.sum(F.when(~listed, F.col("n"))), F.lit(0).cast("long")).alias("other_months"),
    )
    cells = [F.coalesce(F.try_element_at("_by_month", F.lit(m)), F.lit(0).cast("long")).alias(m) for m in months]
    return per_label.join(snapshots(clean), "upload_id").select(*SNAPSHOT, "label", *cells, "other_months")


def days_left_histogram(clean: DataFrame, bins: int = 20) -> DataFrame:
    """Days left of valid records per snapshot in at most ``bins`` equal-width bins.

    ``width = ceil((hi - lo + 1) / bins)``, at least 1; bins are half-open and
    empty ones are absent. Records are first counted per (snapshot, day), so the
    per-snapshot bounds come from a window over distinct days, not over records.
    """
    per_day = by_snapshot(clean, clean.where(_valid()), ("days_left",), F.count(F.lit(1)).alias("_n"))
    snap = Window.partitionBy("upload_id")
    bounded = per_day.withColumn("_lo", F.min("days_left").over(snap)).withColumn("_hi", F.max("days_left").over(snap))
    width = F.greatest(F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(float(bins))), F.lit(1)).cast("long")
    binned = bounded.withColumn("_w", width).withColumn(
        "bin", F.floor((F.col("days_left") - F.col("_lo")) / F.col("_w")).cast("long")
    )
    agg = binned.groupBy(*SNAPSHOT, "bin", "_lo", "_w").agg(F.sum("_n").alias("n"))
    lower = F.col("_lo") + F.col("bin") * F.col("_w")
    return agg.select(
        *SNAPSHOT, "bin", lower.alias("lower"), (lower + F.col("_w")).alias("upper"),
        F.col("n").cast("long").alias("n"),
    )


def _drilldown(current: DataFrame, dim: str, value: str, columns: list[str]) -> DataFrame:
    rows = default_statuses(current).where(F.col(dim) == F.lit(value))
    totals = rows.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_valid()).alias("valid")
    )
    return rows.join(totals, "unit_id").select(
        "unit_id", *columns, "total", "valid", (F.col("total") - F.col("valid")).alias("not_valid")
    )


def division_drilldown(current: DataFrame, division: str) -> DataFrame:
    """One division's records per unit, with the division's totals on every row.

    Totals come from a per-unit aggregate joined back, not from a window, so a
    large unit is never gathered into one task.
    """
    cols = ["row_no", "doc_code", "doc_name", "revision", "category",
            "effective_text", "review_text", "days_left", "status"]
    return _drilldown(current, "division", division, cols)


def category_drilldown(current: DataFrame, category: str) -> DataFrame:
    """One category's records per unit, with the category's totals on every row."""
    cols = ["row_no", "doc_code", "doc_name", "revision", "division",
            "review_text", "days_left", "status"]
    return _drilldown(current, "category", category, cols)


__all__ = [
    "category_drilldown",
    "category_overview",
    "category_status_counts",
    "category_summary",
    "compliance_flags",
    "days_left_band",
    "days_left_histogram",
    "default_statuses",
    "division_drilldown",
    "division_overview",
    "division_status_counts",
    "division_status_series",
    "division_summary",
    "expiry_calendar",
    "expiry_calendar_wide",
    "overview_kpis",
    "round_half_even",
    "status_composition",
    "status_kpis",
    "status_matrix",
    "target_attainment",
]
