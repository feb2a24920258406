"""Report jobs over a tables folder: each takes ``(spark, tables_dir)``.

A tables folder holds the Parquet tables ``units``, ``uploads``,
``register_rows``, ``sheet_rows`` and ``trend_rows``. Each job reads what it
needs and returns the report as a DataFrame. Some start a small job or write a
checkpoint first; records are never collected. Parameters use the dashboard's defaults and can be changed by calling
the operators directly.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as _dt

from regwatch.operators import (
    agreement,
    approx,
    cleaning,
    corrections,
    current,
    divisions,
    expiry,
    filters,
    history,
    lifecycle,
    renewal_risk as risks,
    stored_summaries,
    summaries,
    titles,
    trend,
    units,
    workbook,
)
from regwatch.plans import dashboard, deliveries, publish, refresh
from regwatch.schema import CLEAN_REGISTER_COLUMNS, RECORD_KEY_COLUMNS
from regwatch.session import work_path
from regwatch.sources import sinks, tables
from regwatch.streaming import notices, register_stream

# Dashboard defaults: warning and critical windows in days.
WARN_DAYS = 90
CRIT_DAYS = 30
# Reference day for refreshing statuses and judging staleness, and the age
# (days) beyond which a unit's latest snapshot is stale.
REFERENCE_DAY = _dt.date(2027, 1, 1)
STALE_AFTER_DAYS = 90
# Month ends that restated figures are looked for.
FIRST_MONTH_END = _dt.date(2019, 1, 31)
LAST_MONTH_END = _dt.date(2026, 12, 31)
# Span of the quarterly compliance report.
FIRST_QUARTER_END = _dt.date(2019, 3, 31)
LAST_QUARTER_END = _dt.date(2026, 12, 31)
# Lapses before this day are learned from, later ones judge what was learned.
RISK_CUTOFF = _dt.date(2025, 1, 1)
# Default sidebar filter and search pattern.
FILTER_DIVISION = "DIVISI PRODUKSI"
SEARCH_PATTERN = "kalibrasi|pemusnahan"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_register_rows(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_register(_raw(spark, tables_dir))


def _figures(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The clean register with each record's snapshot and ``columns`` only, for reports that count records."""
    return cleaning.clean_register(_raw(spark, tables_dir), ("upload_id", "unit_id", "as_of", *columns))


def _current(spark: SparkSession, tables_dir: str, columns: Collection[str] = CLEAN_REGISTER_COLUMNS) -> DataFrame:
    """``columns`` of each unit's latest snapshot. Other uploads' rows are left out as they are read, before the record distinct."""
    raw = _raw(spark, tables_dir)
    latest = current.latest_snapshots(cleaning.clean_register(raw))
    latest_rows = raw.join(F.broadcast(latest.select("upload_id")), "upload_id", "left_semi")
    records = cleaning.clean_register(latest_rows, tuple(dict.fromkeys(("upload_id", *columns))))
    return current.filed_under_snapshot(records, latest).select(*columns)


def _current_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and titles of the current registers, stored once, since comparing titles reads them several times."""
    target = work_path(spark, "current_titles")
    _current(spark, tables_dir, ("unit_id", "doc_code", "doc_name", "status")).write.parquet(target)
    return spark.read.parquet(target)


# Cleaning and checks ---------------------------------------------------------


def register_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean register of all CSV snapshots.

    Equal rows are brought together first. Comparing them where they are read as well would hold every record twice there.
    """
    return cleaning.clean_register(_raw(spark, tables_dir).repartition(*RECORD_KEY_COLUMNS))


def register_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records breaking at least one register rule, with their reasons."""
    return cleaning.validate_register(_raw(spark, tables_dir))


def register_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV upload: rows, records, repeats, load days and failed checks."""
    return cleaning.register_quality_report(_raw(spark, tables_dir), tables.read_uploads(spark, tables_dir))


def category_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose category disagrees with their code's category segment."""
    return cleaning.category_code_mismatch(_clean(spark, tables_dir))


def duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once in one snapshot."""
    return cleaning.duplicate_codes(_figures(spark, tables_dir, "row_no", "doc_code", "doc_name"))


# Snapshot figures ------------------------------------------------------------


def status_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per snapshot: documents, valid, not valid, due soon and critical, with percentages."""
    return summaries.status_kpis(_figures(spark, tables_dir, "days_left", "status"), WARN_DAYS, CRIT_DAYS)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welcome-page figures per unfiltered snapshot: documents, valid, expired, due in 90 and 30 days."""
    return summaries.overview_kpis(_figures(spark, tables_dir, "days_left", "status"))


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's percent valid beside the 80 % target, with the gap and its band."""
    return summaries.target_attainment(_figures(spark, tables_dir, "days_left", "status"))


def status_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share and rank of each default status per snapshot, the rows of the status donut."""
    return summaries.status_composition(_figures(spark, tables_dir, "status"))


def division_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and expired documents per owning division and snapshot, with the short label."""
    return summaries.division_status_counts(_figures(spark, tables_dir, "division", "status"))


def category_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and expired documents per category and snapshot."""
    return summaries.category_status_counts(_figures(spark, tables_dir, "category", "status"))


def division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division and snapshot: documents, valid, expired, percent valid, due soon."""
    return summaries.division_summary(_figures(spark, tables_dir, "division", "days_left", "status"), WARN_DAYS)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and snapshot: documents, valid, expired, percent valid, due soon and rank."""
    return summaries.category_summary(_figures(spark, tables_dir, "category", "days_left", "status"), WARN_DAYS)


def division_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welcome-page table per division of every unfiltered snapshot, with the short label."""
    return summaries.division_overview(_figures(spark, tables_dir, "division", "status"))


def category_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welcome-page table per category of every unfiltered snapshot."""
    return summaries.category_overview(_figures(spark, tables_dir, "category", "status"))


def status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Division by status counts per snapshot, zero-filled, with percent valid and target band."""
    return summaries.status_matrix(_figures(spark, tables_dir, "division", "status"))


def division_status_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled counts per short division label and status, the stacked division chart."""
    return summaries.division_status_series(_figures(spark, tables_dir, "division", "status"))


def compliance_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full, normal or low compliance and an expired-documents flag per division and category."""
    return summaries.compliance_flags(_figures(spark, tables_dir, "category", "division", "status"))


def days_left_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean days left of valid documents per division, with a ±15 % band."""
    return summaries.days_left_band(_figures(spark, tables_dir, "division", "days_left", "status"))


def expiry_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated documents per short label and review month per snapshot, zero-filled over observed pairs."""
    return summaries.expiry_calendar(_figures(spark, tables_dir, "division", "status", "review_date"))


def expiry_calendar_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expiry calendar with one column per observed review month."""
    return summaries.expiry_calendar_wide(_figures(spark, tables_dir, "division", "status", "review_date"))


def days_left_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days left of valid documents per snapshot in at most twenty equal-width bins."""
    return summaries.days_left_histogram(_figures(spark, tables_dir, "days_left", "status"))


# Current register ------------------------------------------------------------


def current_register_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's current register: the records of its latest snapshot."""
    return _current(spark, tables_dir)


def division_drilldown(spark: SparkSession, tables_dir: str, division: str = "DIVISI PRODUKSI") -> DataFrame:
    """One division's documents in each current register, with the division's totals on every row."""
    return summaries.division_drilldown(_current(spark, tables_dir), division)


def category_drilldown(spark: SparkSession, tables_dir: str, category: str = "Tidak Dikategorikan") -> DataFrame:
    """One category's documents in each current register, with the category's totals on every row."""
    return summaries.category_drilldown(_current(spark, tables_dir), category)


def register_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's current register exported as CSV per snapshot and read back, cleaned.

    The export goes to a new folder under the shared checkpoint folder. The
    records read back are cleaned record by record (no second distinct), so the
    result equals the current register exactly when the export round-trips.
    """
    target = work_path(spark, "register_export")
    sinks.export_register(_current(spark, tables_dir), target, partition_by=sinks.SNAPSHOT_KEYS)
    return cleaning.clean_columns(sinks.read_exported_register(spark, target))


def table_view_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searched table view of every current register, written as CSV per unit and read back."""
    target = work_path(spark, "table_view_download")
    sinks.export_view(_current(spark, tables_dir), target, pattern=SEARCH_PATTERN, partition_by=("unit_id",))
    return sinks.read_exported_view(spark, target)


def status_refresh(spark: SparkSession, tables_dir: str, as_of=REFERENCE_DAY) -> DataFrame:
    """The current register with days left and status recomputed for ``as_of``."""
    return current.refresh_status(_current(spark, tables_dir), as_of)


def filter_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted division and category choices of each unit's current register."""
    return filters.filter_choices(_current(spark, tables_dir))


def expiry_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents of each current register due within the warning window, critical tier first."""
    return expiry.expiry_alerts(_current(spark, tables_dir), WARN_DAYS, CRIT_DAYS)


def alert_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical and due-soon document counts per current register."""
    return expiry.alert_tier_counts(_current(spark, tables_dir, ("unit_id", "days_left", "status")), WARN_DAYS, CRIT_DAYS)


def expired_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expired documents of each current register, longest overdue first."""
    return expiry.expired_list(_current(spark, tables_dir))


def row_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, days-left and row severity classes of every current-register document."""
    return expiry.row_severity(_current(spark, tables_dir), WARN_DAYS, CRIT_DAYS)


def overdue_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expired documents of each current register aged into overdue buckets per division."""
    return expiry.overdue_aging(_current(spark, tables_dir))


def expiry_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents due for review in each of the next twelve months, per unit and division."""
    return expiry.expiry_forecast(_current(spark, tables_dir))


def urgency_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents of each current register classed critical, due soon or safe, with a weight."""
    return expiry.urgency_map(_current(spark, tables_dir), WARN_DAYS, CRIT_DAYS)


def filter_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the current registers for every choice of unit, division and category.

    They are written to a new folder under the shared checkpoint folder; ``stored_summaries.chosen_figures``
    answers a filter choice from that table alone.
    """
    target = work_path(spark, "filter_cube")
    stored_summaries.filter_cube(_current(spark, tables_dir), WARN_DAYS, CRIT_DAYS).write.parquet(target)
    return spark.read.parquet(target)


def register_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registers with unknown divisions and dates filled in and categories, days and statuses corrected.

    The mended register and a log of every change are written to a new folder under the shared checkpoint folder.
    """
    target = work_path(spark, "register_repair")
    corrections.repair_register(_clean(spark, tables_dir), _current(spark, tables_dir)).write.parquet(f"{target}/register")
    repaired = spark.read.parquet(f"{target}/register")
    corrections.repair_log(repaired).write.parquet(f"{target}/changes")
    return repaired.select(*corrections.REPAIRED_COLUMNS)


def missing_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of numbers that a series of document codes skips, withdrawn or never used."""
    return corrections.missing_numbers(_clean(spark, tables_dir))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents of each current register whose titles say nearly the same as another code's."""
    return titles.overlapping_documents(_current_titles(spark, tables_dir))


# Across units -----------------------------------------------------------------


def unit_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ranked within their region by the percent valid of their current registers."""
    return units.unit_scorecard(_current(spark, tables_dir), tables.read_units(spark, tables_dir), WARN_DAYS, CRIT_DAYS)


def region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current registers rolled up to regions: units, documents, valid, expired, due soon, percent."""
    return units.region_rollup(_current(spark, tables_dir), tables.read_units(spark, tables_dir), WARN_DAYS)


def division_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same short division label compared across units: overall, weakest and strongest percent."""
    return units.division_benchmark(_current(spark, tables_dir))


def shared_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures that several units keep under nearly the same title.

    Each family's documents are written to a new folder under the shared checkpoint folder.
    """
    target = work_path(spark, "procedure_families")
    titles.procedure_families(_current_titles(spark, tables_dir)).write.parquet(target)
    return titles.shared_procedures(spark.read.parquet(target))


def stale_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose latest CSV snapshot is older than 90 days on the reference day, or missing."""
    return units.stale_registers(
        tables.read_units(spark, tables_dir),
        tables.read_uploads(spark, tables_dir),
        _raw(spark, tables_dir),
        REFERENCE_DAY,
        STALE_AFTER_DAYS,
    )


# Filters and divisions ---------------------------------------------------------


def register_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean register narrowed by division, category and statuses, as the sidebar filters do."""
    return filters.filter_register(_clean(spark, tables_dir), division=FILTER_DIVISION)


def register_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records whose code or title matches a case-insensitive regular expression."""
    return filters.search_register(_clean(spark, tables_dir), SEARCH_PATTERN)


def division_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every division spelling with its short label and how many spellings share that label."""
    return divisions.division_labels(_figures(spark, tables_dir, "division"))


def division_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Division spellings grouped by a case-, space- and prefix-insensitive key."""
    return divisions.division_spelling_variants(_figures(spark, tables_dir, "division"))


def approx_days_left_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of days left per unit and division."""
    return approx.days_left_quantiles(_figures(spark, tables_dir, "division", "days_left", "status"))


def approx_distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct codes each unit has listed, with its exact snapshot count."""
    return approx.distinct_documents(_clean(spark, tables_dir))


# Snapshot history --------------------------------------------------------------


def snapshot_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, added, removed, renewed, newly expired and closing documents per snapshot pair."""
    return history.snapshot_bridge(_figures(spark, tables_dir, "doc_code", "doc_name", "revision", "status"))


def document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed per document between consecutive snapshots of its unit."""
    return history.document_changes(_figures(spark, tables_dir, "doc_code", "doc_name", "revision", "status"))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life of every code in every unit: first and last seen, snapshots, revisions, still current."""
    return history.revision_history(_clean(spark, tables_dir))


def lapse_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive snapshots in which a document stayed expired, and when it was renewed."""
    return history.lapse_episodes(_figures(spark, tables_dir, "doc_code", "doc_name", "revision", "status"))


def division_compliance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent valid per unit and division in every snapshot, with the change since the previous one."""
    return history.division_compliance_history(_figures(spark, tables_dir, "division", "status"))


def register_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document version with the run of snapshots that held it.

    The history is written as a table to a new folder under the shared checkpoint
    folder; ``lifecycle.restore_register`` rebuilds any day's registers from it.
    """
    target = work_path(spark, "register_version_history")
    lifecycle.version_history(_clean(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target).select(*lifecycle.VERSION_COLUMNS)


def renewal_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late renewals land per unit and division: count, late ones, median and most days."""
    return lifecycle.renewal_lead_time(_figures(spark, tables_dir, "doc_code", "revision", "division", "review_date"))


def days_left_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how much time the valid documents of each region and the company have left.

    One summary per unit and month is written to a new folder under the shared checkpoint folder, and answers the rest.
    """
    target = work_path(spark, "days_left_summaries")
    stored_summaries.days_left_summaries(_clean(spark, tables_dir)).write.parquet(target)
    return stored_summaries.days_left_history(spark.read.parquet(target), tables.read_units(spark, tables_dir))


def restated_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end compliance figures that late uploads have changed, as reported then and as known now."""
    uploads = tables.read_uploads(spark, tables_dir)
    forms = workbook.workbook_register_rows(tables.read_sheet_rows(spark, tables_dir), uploads)
    of_kind = lambda records, kind: records.select("upload_id", "status").join(uploads.where(f"kind = '{kind}'"), "upload_id", "left_semi")
    records = of_kind(_clean(spark, tables_dir), "csv").unionByName(of_kind(forms, "xlsx"))
    return corrections.restated_compliance(records, uploads, FIRST_MONTH_END, LAST_MONTH_END)


def renewal_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk of lapse of documents due since the cutoff, as told at the cutoff, beside what happened.

    The risks of all valid documents in the current registers are written to a new
    folder under the shared checkpoint folder.
    """
    cases = risks.renewal_cases(_figures(spark, tables_dir, "doc_code", "review_date")).checkpoint()
    model = risks.RenewalRiskModel(cases, RISK_CUTOFF)
    risks.current_risks(_current(spark, tables_dir), cases, model).write.parquet(work_path(spark, "current_risks"))
    return risks.judged_risks(cases, model, RISK_CUTOFF)


def quarterly_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's compliance at every quarter's end, by the registers in force that day."""
    return lifecycle.quarterly_compliance(
        _figures(spark, tables_dir, "review_date"), tables.read_units(spark, tables_dir), FIRST_QUARTER_END, LAST_QUARTER_END
    )


# Trends ------------------------------------------------------------------------


def _trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.clean_trend(tables.read_trend_rows(spark, tables_dir))


def trend_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's supplied yearly counts, cleaned, with year-on-year change and percent change."""
    return _trend(spark, tables_dir)


def trend_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year of each unit's series, their counts and the net change."""
    return trend.trend_endpoints(_trend(spark, tables_dir))


def trend_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year each unit's register was largest; the earliest year wins ties."""
    return trend.trend_peak(_trend(spark, tables_dir))


def trend_largest_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year of each unit's largest fall, with its count, change and percent change."""
    return trend.trend_largest_drop(_trend(spark, tables_dir))


def trend_insight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years each unit's register grew and shrank, as listed in the trend summary."""
    return trend.trend_insight(_trend(spark, tables_dir))


def trend_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, yearly change and closing steps of each unit's waterfall, with the running level."""
    return trend.trend_waterfall(_trend(spark, tables_dir))


def trend_recap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year recap per unit with direction and signed change texts."""
    return trend.trend_recap(_trend(spark, tables_dir))


def changed_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the years in which each unit's count changed."""
    return trend.changed_years(_trend(spark, tables_dir))


def trend_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly document counts derived from each unit's published snapshots."""
    return trend.trend_from_snapshots(_figures(spark, tables_dir))


def trend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied yearly counts beside the counts derived from snapshots, with differences."""
    return trend.trend_reconciliation(_trend(spark, tables_dir), trend.trend_from_snapshots(_figures(spark, tables_dir)))


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line per unit through its yearly counts, projected one year ahead."""
    return trend.trend_forecast(_trend(spark, tables_dir))


# Spreadsheet forms -------------------------------------------------------------


def workbook_register_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register records of every form's first sheet, computed against the upload day."""
    return workbook.workbook_register_rows(
        tables.read_sheet_rows(spark, tables_dir), tables.read_uploads(spark, tables_dir)
    )


def workbook_trend_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts from the optional trend sheet of every form, unusable rows dropped."""
    return workbook.workbook_trend_rows(
        tables.read_sheet_rows(spark, tables_dir), tables.read_uploads(spark, tables_dir)
    )


def workbook_form_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per form: sheet rows, register rows kept, wrong-case prefixes, short rows and trend rows."""
    return workbook.workbook_form_profile(
        tables.read_sheet_rows(spark, tables_dir), tables.read_uploads(spark, tables_dir)
    )


def form_register_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that only one of a form and a CSV snapshot of the same unit and day lists."""
    uploads = tables.read_uploads(spark, tables_dir)
    paired = tables.read_table(spark, tables_dir, "paired_uploads")
    grid = tables.read_sheet_rows(spark, tables_dir)
    return agreement.form_register_agreement(
        _raw(spark, tables_dir),
        uploads.where("kind = 'csv'"),
        grid.unionByName(tables.read_table(spark, tables_dir, "paired_sheet_rows")),
        uploads.where("kind = 'xlsx'").unionByName(paired),
    )


# Publishing, streams and whole runs ---------------------------------------------


def snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every upload into a partitioned register table; summary per published upload.

    The table goes to a new folder under the shared checkpoint folder; uploads
    are published in yearly batches of ``uploaded_at``.
    """
    uploads = tables.read_uploads(spark, tables_dir)
    grid = tables.read_sheet_rows(spark, tables_dir)
    records = publish.register_records(_raw(spark, tables_dir), grid, uploads)
    target = work_path(spark, "snapshot_publish")
    publish.publish_snapshots(
        spark, records, uploads, target, workbook.workbook_trend_rows(grid, uploads), period="year"
    )
    return publish.published_summary(publish.read_published(spark, target), uploads)


def publication_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every publication of every upload, as daily runs over the deliveries make them."""
    return deliveries.publish_deliveries(spark, _raw(spark, tables_dir), work_path(spark, "publications"))


# Files that one micro-batch of the register stream takes, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def _stream_source(tables_dir: str) -> str:
    # as a pattern, the table may be one file or a folder of part files
    return f"{tables_dir.rstrip('/')}/register_rows.parque[t]"


def _stream(spark: SparkSession, tables_dir: str) -> register_stream.StreamTables:
    root = work_path(spark, "register_stream")
    return register_stream.run_register_stream(spark, _stream_source(tables_dir), root, max_files_per_trigger=FILES_PER_BATCH)


def stream_register_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean register kept by the register stream over the raw rows."""
    return register_stream.streamed_clean_register(spark, _stream(spark, tables_dir))


def stream_snapshot_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-upload running counts kept by the register stream."""
    return register_stream.streamed_snapshot_status(spark, _stream(spark, tables_dir))


def stream_current_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's current register kept by the register stream."""
    return register_stream.streamed_current_register(spark, _stream(spark, tables_dir))


def stream_expiry_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each expiry notice once, with the time its first record landed.

    The table's files needn't be in the order of landing, so they are taken in one batch.
    """
    return notices.stream_notices(spark, _stream_source(tables_dir), work_path(spark, "notices"), WARN_DAYS, CRIT_DAYS)


def dashboard_page_run(
    spark: SparkSession,
    tables_dir: str,
    division: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Every table of one dashboard page over the current registers, as one long table."""
    page = dashboard.dashboard_tables(
        _current(spark, tables_dir), _trend(spark, tables_dir), division, category,
        warn=WARN_DAYS, crit=CRIT_DAYS,
    )
    return dashboard.dashboard_page(page)


def register_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full scheduled run into a new folder; returns the run log of finished steps."""
    return refresh.refresh_run(
        spark,
        _raw(spark, tables_dir),
        tables.read_sheet_rows(spark, tables_dir),
        tables.read_uploads(spark, tables_dir),
        tables.read_trend_rows(spark, tables_dir),
        work_path(spark, "register_refresh_run"),
        run_id="full",
    )
