"""Column names and schemas of the register tables.

Raw tables keep every field as text, exactly as uploaded. The clean register
adds typed columns. Column names are English; stored values (statuses, CSV
headers) stay in the register's own language so existing files round-trip.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Text fields of one register record as uploaded.
RECORD_TEXT_COLUMNS = (
    "row_no",
    "doc_code",
    "doc_name",
    "revision",
    "category",
    "division",
    "effective_text",
    "review_text",
    "days_left_text",
    "validity_text",
    "status",
)

# Raw register rows: the upload's keys, arrival time and the text fields.
RAW_REGISTER_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("unit_id", LongType()),
        StructField("as_of", DateType()),
        StructField("loaded_at", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in RECORD_TEXT_COLUMNS]
)

# Columns that identify one record: equal rows apart from arrival time are one record.
RECORD_KEY_COLUMNS = ("upload_id", "unit_id", "as_of") + RECORD_TEXT_COLUMNS

CLEAN_REGISTER_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("unit_id", LongType()),
        StructField("as_of", DateType()),
        StructField("row_no", LongType()),
        StructField("doc_code", StringType()),
        StructField("doc_name", StringType()),
        StructField("revision", StringType()),
        StructField("category", StringType()),
        StructField("division", StringType()),
        StructField("effective_text", StringType()),
        StructField("review_text", StringType()),
        StructField("days_left", LongType()),
        StructField("validity_text", StringType()),
        StructField("status", StringType()),
        StructField("effective_date", DateType()),
        StructField("review_date", DateType()),
    ]
)
CLEAN_REGISTER_COLUMNS = tuple(f.name for f in CLEAN_REGISTER_SCHEMA.fields)

SHEET_GRID_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("source", StringType()),
        StructField("sheet_idx", IntegerType()),
        StructField("sheet_name", StringType()),
        StructField("row_idx", LongType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

RAW_TREND_SCHEMA = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("year_text", StringType()),
        StructField("count_text", StringType()),
    ]
)

CLEAN_TREND_SCHEMA = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("year", LongType()),
        StructField("doc_count", LongType()),
        StructField("change", LongType()),
        StructField("pct_change", DoubleType()),
    ]
)

# Register CSV headers and the columns they bind to. Headers are matched after
# trimming; a header equal to "kategori" in any case is the category.
CSV_HEADERS = {
    "No": "row_no",
    "Nomor Prosedur": "doc_code",
    "Nama Prosedur": "doc_name",
    "Rev": "revision",
    "Kategori": "category",
    "Divisi Pemilik Proses": "division",
    "Tgl Berlaku": "effective_text",
    "Tgl Review": "review_text",
    "sisa": "days_left_text",
    "Masa Berlaku": "validity_text",
    "Keterangan": "status",
}

# Yearly trend CSV headers.
TREND_CSV_HEADERS = {"Tahun": "year_text", "Jumlah Prosedur": "count_text"}

# Fill-ins for missing dimensions: uncategorised and unknown division.
UNCATEGORISED = "Tidak Dikategorikan"
UNKNOWN_DIVISION = "Tidak Diketahui"
