"""Cleaning raw register rows into the typed register, and checking it.

A raw row carries every field as text. Cleaning trims text, fills missing
dimensions, parses numbers and dates, and collapses rows that are the same
record delivered more than once (same fields, later arrival time).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.functions import (
    coerce_days_left,
    number_text,
    integer_text,
    parse_day_first,
    strip_ws,
)
from regwatch.functions.classes import EXPIRED, VALID
from regwatch.functions.text import CODE_PREFIX, _regex_quote
from regwatch.schema import (
    CLEAN_REGISTER_COLUMNS,
    RECORD_KEY_COLUMNS,
    UNCATEGORISED,
    UNKNOWN_DIVISION,
)

# Names of the record checks.
CHECKS = (
    "bad_days",
    "bad_review_date",
    "bad_effective_date",
    "unknown_status",
    "status_mismatch",
    "days_mismatch",
    "no_division",
    "no_category",
    "duplicate_code",
    "code_format",
)

VALIDATION_COLUMNS = (
    "upload_id",
    "unit_id",
    "as_of",
    "row_no",
    "doc_code",
    "doc_name",
    "days_left",
    "status",
    "reasons",
)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record: raw rows equal in every field but ``loaded_at``.

    The aggregation keys on every field, so rows hash evenly across the shuffle
    whatever the size of one upload, and repeats merge map-side first.
    """
    return raw.select(*RECORD_KEY_COLUMNS).distinct()


def _clean_exprs() -> list[Column]:
    return [
        F.col("upload_id").cast("long").alias("upload_id"),
        F.col("unit_id").cast("long").alias("unit_id"),
        F.col("as_of").cast("date").alias("as_of"),
        integer_text("row_no").alias("row_no"),
        strip_ws("doc_code").alias("doc_code"),
        strip_ws("doc_name").alias("doc_name"),
        F.col("revision"),
        strip_ws(F.coalesce(F.col("category"), F.lit(UNCATEGORISED))).alias("category"),
        strip_ws(F.coalesce(F.col("division"), F.lit(UNKNOWN_DIVISION))).alias("division"),
        F.col("effective_text"),
        F.col("review_text"),
        coerce_days_left("days_left_text").alias("days_left"),
        F.col("validity_text"),
        strip_ws("status").alias("status"),
        parse_day_first("effective_text").alias("effective_date"),
        parse_day_first("review_text").alias("review_date"),
    ]


def clean_columns(records: DataFrame, *others: str) -> DataFrame:
    """Typed, trimmed register columns from distinct raw records, and ``others`` as they are."""
    return records.select(*_clean_exprs(), *others)


def record_key() -> Column:
    """Identity of a raw record: SHA-256 of its fields (all but arrival time) as JSON.

    Two rows with the same key are the same record; stores that are appended to
    over time use it to skip records they already hold.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in RECORD_KEY_COLUMNS])), 256)


# Raw fields of the clean columns that have another name there.
READ_FROM = {"days_left": "days_left_text", "effective_date": "effective_text", "review_date": "review_text"}


def clean_register(raw: DataFrame, columns: Collection[str] = CLEAN_REGISTER_COLUMNS) -> DataFrame:
    """The clean register: one typed, trimmed row per distinct raw record.

    ``raw`` has the raw register columns (``register_rows``). Null category
    becomes ``Tidak Dikategorikan`` and null division ``Tidak Diketahui``
    before trimming, so an all-blank value ends as ``''``.

    With fewer ``columns``, records are told apart by a 128-bit digest of all their
    fields, and the fields that no column needs are neither held nor shuffled.
    """
    if set(columns) == set(CLEAN_REGISTER_COLUMNS):
        return clean_columns(distinct_records(raw)).select(*columns)
    fields = dict.fromkeys(READ_FROM.get(c, c) for c in columns)
    digest = F.substring(F.unhex(record_key()), 1, 16).alias("_record")
    cleaned = dict(zip(CLEAN_REGISTER_COLUMNS, _clean_exprs(), strict=True))
    return raw.select(*fields, digest).distinct().select(*[cleaned[c] for c in columns])


def _blank(c: Column) -> Column:
    t = strip_ws(c)
    return t.isNull() | (t == F.lit(""))


def code_format_ok(code: Column, prefix: str = CODE_PREFIX) -> Column:
    """The code starts with the prefix, one or more capitals A-Z, then '-'."""
    return F.coalesce(code.rlike("^" + _regex_quote(prefix) + "[A-Z]+-"), F.lit(False))


def checked_records(raw: DataFrame, prefix: str = CODE_PREFIX) -> DataFrame:
    """Clean records with one boolean column per check.

    Checks on upload hygiene (blank division or category, unreadable days)
    read the raw text; the others read the clean values. Duplicate codes are
    counted per upload in a grouped aggregate joined back on (upload, code), so
    the big side is never gathered by code in one task; AQE splits a hot code.
    The count and the join keep null codes (joined null-safely, never flagged)
    so that no filter is pushed into one side only: both sides then read the
    same distinct records and Spark computes that shuffle once.
    """
    records = distinct_records(raw)
    base = records.select(
        *_clean_exprs(),
        _blank(F.col("days_left_text")).alias("_days_blank"),
        number_text("days_left_text").isNull().alias("_days_unreadable"),
        _blank(F.col("division")).alias("no_division"),
        _blank(F.col("category")).alias("no_category"),
    )
    counts = base.groupBy("upload_id", "doc_code").agg(F.count(F.lit(1)).alias("_code_records"))
    joined = base.join(
        counts.withColumnsRenamed({"upload_id": "_cu", "doc_code": "_cc"}),
        on=F.col("upload_id").eqNullSafe(F.col("_cu")) & F.col("doc_code").eqNullSafe(F.col("_cc")),
        how="left",
    )
    status = F.col("status")
    days = F.col("days_left")
    expected_days = F.datediff(F.col("review_date"), F.col("as_of")).cast("long")
    return joined.select(
        *CLEAN_REGISTER_COLUMNS,
        (F.col("_days_blank") | F.col("_days_unreadable")).alias("bad_days"),
        F.col("review_date").isNull().alias("bad_review_date"),
        F.col("effective_date").isNull().alias("bad_effective_date"),
        (~F.coalesce(status.isin(VALID, EXPIRED), F.lit(False))).alias("unknown_status"),
        F.coalesce(
            ((status == VALID) & (days < 0)) | ((status == EXPIRED) & (days >= 0)),
            F.lit(False),
        ).alias("status_mismatch"),
        F.coalesce(
            F.col("review_date").isNotNull() & (days != expected_days), F.lit(False)
        ).alias("days_mismatch"),
        F.col("no_division"),
        F.col("no_category"),
        F.coalesce(F.col("doc_code").isNotNull() & (F.col("_code_records") > 1), F.lit(False)).alias("duplicate_code"),
        (~code_format_ok(F.col("doc_code"), prefix)).alias("code_format"),
    )


def validate_register(raw: DataFrame, prefix: str = CODE_PREFIX) -> DataFrame:
    """Records failing at least one check, with the sorted names of all failed checks.

    Passing records are absent. Flagged records stay in the clean register;
    this is the list to quarantine and correct at source.
    """
    checked = checked_records(raw, prefix)
    reasons = F.array_sort(
        F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS]))
    )
    return (
        checked.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select(*VALIDATION_COLUMNS)
    )


def register_quality_report(raw: DataFrame, uploads: DataFrame, prefix: str = CODE_PREFIX) -> DataFrame:
    """Per CSV upload: raw rows, records, repeats, load days, and failures per check.

    Every upload of kind ``csv`` appears, with zeros when its file had no row.
    ``late`` marks a file whose first row landed more than a day after midnight
    of its ``as_of``. All per-upload figures come from partial aggregates, so the
    shuffles carry one small row per upload and load day.
    """
    # the joins below need an upload; asking for it here keeps both branches of the checks alike, so they share one scan
    raw = raw.where(F.col("upload_id").isNotNull())
    day = F.floor(F.unix_seconds(F.col("loaded_at")) / F.lit(86400)).cast("long")
    per_day = raw.groupBy("upload_id", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("loaded_at").alias("_first_loaded")
    )
    arrivals = per_day.groupBy("upload_id").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("loads"),
        F.min("_first_loaded").alias("_first_loaded"),
    )
    checked = checked_records(raw, prefix)
    flagged_any = F.greatest(*[F.col(c) for c in CHECKS])
    per_check = ("bad_days", "bad_review_date", "unknown_status", "status_mismatch", "days_mismatch", "duplicate_code")
    checks = checked.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(flagged_any).alias("flagged"),
        *[F.count_if(F.col(c)).alias(c) for c in per_check],
    )
    csv = uploads.where(F.col("kind") == "csv").select("upload_id", "unit_id", "as_of")
    out = csv.join(arrivals, "upload_id", "left").join(checks, "upload_id", "left")
    zero = F.lit(0).cast("long")
    midnight_us = F.unix_date(F.col("as_of")).cast("long") * F.lit(86_400_000_000)
    late = F.coalesce(
        (F.unix_micros(F.col("_first_loaded")) - midnight_us) > F.lit(86_400_000_000), F.lit(False)
    )
    return out.select(
        F.col("upload_id").cast("long").alias("upload_id"),
        F.col("unit_id").cast("long").alias("unit_id"),
        F.col("as_of"),
        F.coalesce(F.col("raw_rows"), zero).alias("raw_rows"),
        F.coalesce(F.col("records"), zero).alias("records"),
        (F.coalesce(F.col("raw_rows"), zero) - F.coalesce(F.col("records"), zero)).alias("repeated_rows"),
        F.coalesce(F.col("loads"), zero).alias("loads"),
        F.coalesce(F.col("flagged"), zero).alias("flagged"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in per_check],
        late.alias("late"),
    )


def category_code_mismatch(clean: DataFrame, prefix: str = CODE_PREFIX) -> DataFrame:
    """Records whose category differs from the category segment of their code.

    Comparison is exact; a code without a segment always differs.
    """
    from regwatch.functions import code_category

    code_cat = code_category(F.col("doc_code"), prefix)
    return (
        clean.withColumn("code_category", code_cat)
        .where(~F.coalesce(F.col("category") == F.col("code_category"), F.lit(False)))
        .select("upload_id", "unit_id", "as_of", "row_no", "doc_code", "category", "code_category")
    )


def duplicate_codes(clean: DataFrame) -> DataFrame:
    """Codes held by two or more records of one snapshot; a missing code is not a code.

    ``names`` counts distinct titles and ``row_nos`` lists the records' row
    numbers ascending, nulls last. The list is the report itself, so its length
    is the number of repeats of that code in that upload.
    """
    from regwatch.operators.current import snapshots

    coded = clean.where(F.col("doc_code").isNotNull())
    code = ["upload_id", "doc_code"]
    repeats = coded.groupBy(*code).agg(F.count("*").alias("_n")).where("_n > 1").select(*code)
    grouped = coded.join(repeats, code, "left_semi").groupBy(*code).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("doc_name").alias("names"),
        F.collect_list(F.coalesce(F.col("row_no"), F.lit(None).cast("long"))).alias("_row_nos"),
        F.count_if(F.col("row_no").isNull()).alias("_null_rows"),
    )
    row_nos = F.concat(
        F.array_sort(F.col("_row_nos")),
        F.array_repeat(F.lit(None).cast("long"), F.col("_null_rows").cast("int")),
    )
    repeated = grouped.join(snapshots(clean), "upload_id")
    return repeated.select(
        "upload_id",
        "doc_code",
        "unit_id",
        "as_of",
        "records",
        "names",
        row_nos.alias("row_nos"),
    )
