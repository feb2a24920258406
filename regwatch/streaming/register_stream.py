"""Structured Streaming: clean register records as they land, and keep derived tables.

Raw register rows are read as a file stream (Parquet) and handled batch by
batch in ``foreachBatch``:

1. **ingest**: each batch is cleaned like the batch loader, and the records that
   the clean table doesn't hold yet are added to it. The table is partitioned by
   a bucket of the upload, so a batch reads the keys of its own buckets only. A file delivered
   again days later, or a record landing long after its snapshot day, is stored once
   and never dropped for lateness; no watermark or unbounded state store is needed.
2. **status**: the new records are counted per (upload, unit, day) and the counts are
   kept under the batch's number. Reading adds them up, so no batch counts old records again.
3. **current**: every snapshot's unit and day are judged by these counts, that is by all of its
   records so far. Units whose latest snapshot is another one now, or has new records, get
   their current register replaced from the clean table.

Each step writes under the batch's number or replaces whole partitions, and the stream's checkpoint
records finished batches, so a restart after a stop neither loses nor repeats a record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regwatch.functions.classes import EXPIRED, VALID
from regwatch.operators.cleaning import clean_columns, record_key
from regwatch.plans.publish import CLEAN_REGISTER_DDL, _overwrite_partitions, _read_or_empty, read_current, replace_current_registers
from regwatch.schema import CLEAN_REGISTER_COLUMNS, RAW_REGISTER_SCHEMA, RECORD_KEY_COLUMNS

BUCKETS = 64  # folders that the clean table's uploads are dealt into
SHARES = 16  # parts of a bucket that are handled apart, so that a large upload isn't one task's work
CLEAN_DDL = f"{CLEAN_REGISTER_DDL}, record_key string, bucket int, batch bigint"
COUNTS_DDL = "upload_id bigint, unit_id bigint, as_of date, records bigint, valid bigint, expired bigint, due_90 bigint, batch bigint"


def _bucket() -> Column:
    return F.coalesce(F.pmod("upload_id", F.lit(BUCKETS)), F.lit(0)).cast("int").alias("bucket")


def _buckets_of(uploads: DataFrame) -> list[int]:
    """The buckets that hold these uploads, ``BUCKETS`` at most."""
    return [row.bucket for row in uploads.select(_bucket()).distinct().collect()]


@dataclass(frozen=True)
class StreamTables:
    """Folders of one register stream: its checkpoint and its three tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_register"

    @property
    def counts(self) -> str:
        return f"{self.root}/snapshot_counts"

    @property
    def current(self) -> str:
        return f"{self.root}/current_register"


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Raw register rows as a file stream; new files are picked up oldest first."""
    reader = spark.readStream.schema(RAW_REGISTER_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _distinct_by_bucket(batch: DataFrame) -> DataFrame:
    """The batch's distinct records with their ``bucket``, each share of a bucket in one task.

    Rows are shuffled once, as they came: the records can then be written where their repeats were dropped.
    """
    share = F.pmod(F.xxhash64(*RECORD_KEY_COLUMNS), F.lit(SHARES)).alias("_share")
    return batch.select(*RECORD_KEY_COLUMNS, _bucket(), share).repartition("bucket", "_share").distinct()


def _ingest(batch: DataFrame, number: int, tables: StreamTables) -> bool:
    """Add the batch's new records to the clean table; false if it has no records at all."""
    fresh = clean_columns(_distinct_by_bucket(batch).withColumn("record_key", record_key()), "record_key", "bucket")
    buckets = _buckets_of(batch)
    held = _read_or_empty(batch.sparkSession, tables.clean, CLEAN_DDL).where(F.col("bucket").isin(buckets) & (F.col("batch") != number))
    first = held.isEmpty()
    if not first:  # a first batch has nothing to be compared with
        fresh = fresh.join(held.select("upload_id", "record_key"), ["upload_id", "record_key"], "left_anti")
    if buckets:
        _overwrite_partitions(fresh.withColumn("batch", F.lit(number).cast("long")), tables.clean, ("bucket", "batch"), gathered=first)
    return bool(buckets)


def _count(spark: SparkSession, number: int, tables: StreamTables) -> None:
    """Count the records that the batch added."""
    valid = F.col("status") == VALID
    counts = _read_or_empty(spark, tables.clean, CLEAN_DDL).where(F.col("batch") == number).groupBy("upload_id", "unit_id", "as_of", "batch").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("status") == EXPIRED).alias("expired"),
        F.count_if(valid & (F.col("days_left") <= 90)).alias("due_90"),
    )
    _overwrite_partitions(counts, tables.counts, ("batch",))


def _identified(counts: DataFrame) -> DataFrame:
    """Every upload's unit and day: those most of its records carry, ties to the lowest unit and the latest day."""
    per_unit = counts.groupBy("upload_id", "unit_id").agg(F.sum("records").alias("_n"))
    per_day = counts.groupBy("upload_id", "as_of").agg(F.sum("records").alias("_n"))
    unit = per_unit.groupBy("upload_id").agg(F.max_by("unit_id", F.struct("_n", -F.col("unit_id"))).alias("unit_id"))
    day = per_day.groupBy("upload_id").agg(F.max_by("as_of", F.struct("_n", "as_of")).alias("as_of"))
    return unit.join(day, "upload_id")


def _latest(counts: DataFrame) -> DataFrame:
    """Each unit's latest snapshot."""
    last = F.max_by(F.struct("upload_id", "as_of"), F.struct("as_of", "upload_id"))
    return _identified(counts).groupBy("unit_id").agg(last.alias("_last")).select("unit_id", "_last.*")


def _renew_current(spark: SparkSession, number: int, tables: StreamTables) -> None:
    """Replace the current registers that the batch changed."""
    counts = _read_or_empty(spark, tables.counts, COUNTS_DDL)
    before = _latest(counts.where(F.col("batch") != number)).select("unit_id", "upload_id")
    touched = counts.where(F.col("batch") == number).select("upload_id").distinct().withColumn("_touched", F.lit(True))
    unchanged = before.withColumn("_before", F.lit(True))
    latest = _latest(counts).join(unchanged, ["unit_id", "upload_id"], "left").join(touched, "upload_id", "left")
    changed = latest.where("_touched or _before is null").select("unit_id", "upload_id", "as_of").checkpoint(eager=True)
    buckets = _buckets_of(changed)
    if buckets:
        records = _read_or_empty(spark, tables.clean, CLEAN_DDL).where(F.col("bucket").isin(buckets))
        replace_current_registers(records, changed, tables.current)


def process_batch(batch: DataFrame, number: int, tables: StreamTables) -> None:
    """Handle one micro-batch: ingest, then count its new records and renew the current registers.

    A batch that is run again after a stop writes the same records and counts under its number.
    """
    if _ingest(batch, number, tables):
        _count(batch.sparkSession, number, tables)
        _renew_current(batch.sparkSession, number, tables)


def start_register_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the register stream over ``source``, keeping its tables under ``root``.

    With ``available_now`` the stream processes what has landed and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    tables = StreamTables(root)
    stream = read_raw_stream(spark, source, max_files_per_trigger, glob)
    writer = stream.writeStream.foreachBatch(lambda df, number: process_batch(df, number, tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_register_stream(spark: SparkSession, source: str, root: str, **options) -> StreamTables:
    """Run the stream over everything that has landed, then return its tables."""
    query = start_register_stream(spark, source, root, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return StreamTables(root)


def streamed_clean_register(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The clean register as kept by the stream."""
    return _read_or_empty(spark, tables.clean, CLEAN_DDL).select(*CLEAN_REGISTER_COLUMNS)


def streamed_snapshot_status(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Per upload: total, valid, expired and due within 90 days, with its unit and day."""
    counts = _read_or_empty(spark, tables.counts, COUNTS_DDL)
    totals = counts.groupBy("upload_id").agg(
        *[F.sum(c).cast("long").alias(n) for c, n in (("records", "total"), ("valid", "valid"), ("expired", "expired"), ("due_90", "due_90"))]
    )
    return totals.join(_identified(counts), "upload_id").select("upload_id", "unit_id", "as_of", "total", "valid", "expired", "due_90")


def streamed_current_register(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Each unit's current register as kept by the stream. A unit that has lost its last snapshot to another one has none."""
    latest = _latest(_read_or_empty(spark, tables.counts, COUNTS_DDL)).select("unit_id", "upload_id")
    return read_current(spark, tables.current).join(latest, ["unit_id", "upload_id"], "left_semi")
