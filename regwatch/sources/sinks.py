"""Writing registers back out as CSV, with the register's own column headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.functions.classes import DEFAULT_STATUSES
from regwatch.operators.filters import filter_register, search_register
from regwatch.schema import RECORD_TEXT_COLUMNS
from regwatch.sources.register_csv import read_register_csv

# Register CSV headers of the stored columns, in file order.
EXPORT_HEADERS = (
    ("row_no", "No"),
    ("doc_code", "Nomor Prosedur"),
    ("doc_name", "Nama Prosedur"),
    ("revision", "Rev"),
    ("category", "Kategori"),
    ("division", "Divisi Pemilik Proses"),
    ("effective_text", "Tgl Berlaku"),
    ("review_text", "Tgl Review"),
    ("days_left", "sisa"),
    ("validity_text", "Masa Berlaku"),
    ("status", "Keterangan"),
)
# Headers of the two parsed date columns in a full export.
PARSED_DATE_HEADERS = (("effective_date", "Tgl_Berlaku_dt"), ("review_date", "Tgl_Review_dt"))
# Header of days left in the table view export.
VIEW_DAYS_HEADER = "Sisa Hari"


def _write_csv(df: DataFrame, path: str, mode: str, partition_by: tuple[str, ...] = ()) -> None:
    if partition_by:  # one file for a small partition, several for a large one
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        df.write.mode(mode)
        .partitionBy(*partition_by)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def export_register(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write the whole register as CSV: stored columns plus the two parsed dates.

    Output is a folder of part files written in parallel; quoting keeps commas,
    quotes and line breaks in titles intact, and outer white space is kept. An
    empty text is written as ``""`` and a missing one as nothing, so reading the
    file back tells them apart. With ``partition_by`` (for example ``upload_id, unit_id, as_of``) each
    snapshot gets its own folder, named by those keys, so files can be handed
    out per unit or read back with their keys.
    """
    cols = [F.col(c).alias(h) for c, h in EXPORT_HEADERS + PARSED_DATE_HEADERS]
    _write_csv(df.select(*cols, *partition_by), path, mode, partition_by)


# Folder names of a register exported with partition_by=SNAPSHOT_KEYS.
SNAPSHOT_KEYS = ("upload_id", "unit_id", "as_of")
_SNAPSHOT_FOLDERS = r"/upload_id=(-?[0-9]+)/unit_id=(-?[0-9]+)/as_of=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def read_exported_register(spark: SparkSession, path: str) -> DataFrame:
    """Raw register rows of a register exported per snapshot, keys taken from the folder names.

    Returns the ``register_rows`` columns, with ``loaded_at`` the files'
    modification time, ready for the same cleaning as any CSV snapshot.
    """
    text = read_register_csv(spark, path, keep_empty=True)
    source = F.col("source")
    return text.select(
        F.regexp_extract(source, _SNAPSHOT_FOLDERS, 1).cast("long").alias("upload_id"),
        F.regexp_extract(source, _SNAPSHOT_FOLDERS, 2).cast("long").alias("unit_id"),
        F.regexp_extract(source, _SNAPSHOT_FOLDERS, 3).cast("date").alias("as_of"),
        "loaded_at",
        *RECORD_TEXT_COLUMNS,
    )


def export_view(
    df: DataFrame,
    path: str,
    pattern: str | None = None,
    division: str | None = None,
    category: str | None = None,
    statuses: Iterable[str] | None = DEFAULT_STATUSES,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write the filtered, searched table view: stored columns without validity text.

    Days left is headed ``Sisa Hari`` as in the table view. With ``partition_by``
    (for example ``unit_id``) each key gets a folder of its own.
    """
    view = search_register(filter_register(df, division, category, statuses), pattern or "")
    cols = [
        F.col(c).alias(VIEW_DAYS_HEADER if c == "days_left" else h)
        for c, h in EXPORT_HEADERS
        if c != "validity_text"
    ]
    _write_csv(view.select(*cols, *partition_by), path, mode, partition_by)


def read_exported_view(spark: SparkSession, path: str) -> DataFrame:
    """The table view exported per unit: ``unit_id`` and the ten displayed columns; empty texts are null."""
    names = [c for c, _ in EXPORT_HEADERS if c != "validity_text"]
    numbers = ("row_no", "days_left")
    schema = ", ".join(f"{c} {'bigint' if c in numbers else 'string'}" for c in names) + ", unit_id bigint"
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return rows.select("unit_id", *[F.col(c) if c in numbers else F.nullif(F.col(c), F.lit("")).alias(c) for c in names])
