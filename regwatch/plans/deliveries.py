"""A log of publications: which upload was published on which day, and with how many new records.

A run takes in what landed since the last one. An upload is published on every day on
which a record landed that it didn't hold before; rows delivered again publish nothing. The records
table only grows by these new records, so an upload that hasn't changed stays untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regwatch.operators.cleaning import clean_columns, record_key
from regwatch.plans.publish import CLEAN_REGISTER_DDL, _read_or_empty
from regwatch.schema import RECORD_KEY_COLUMNS

RUNS_DDL = "through date"
RECORDS_DDL = f"{CLEAN_REGISTER_DDL}, record_key string, published_on date, through date"


def _landing_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))


def publish_deliveries(spark: SparkSession, raw: DataFrame, target: str, through: _dt.date | None = None) -> DataFrame:
    """Take in the rows that landed up to the end of the UTC day ``through`` (all by default) and return the publication log.

    One run over many days gives the same log as a run on each of them. New records go to
    ``records/`` under ``target``, in a folder named by the run's last day, and the run is then noted in
    ``_runs/``. A run that was stopped before that is repeated as a whole and replaces its folder.
    """
    landed = raw.withColumn("_day", _landing_day())
    last = _read_or_empty(spark, f"{target}/_runs", RUNS_DDL).agg(F.max("through")).first()[0]
    through = through or landed.agg(F.max("_day")).first()[0]
    if through is not None and (last is None or through > last):
        new = landed.where((F.col("_day") <= through) & (F.lit(last).isNull() | (F.col("_day") > F.lit(last))))
        first = new.groupBy(*RECORD_KEY_COLUMNS).agg(F.min("_day").alias("published_on")).withColumn("record_key", record_key())
        if last is not None:  # before the first run nothing is held that records would have to be compared with
            held = _read_or_empty(spark, f"{target}/records", RECORDS_DDL).where(F.col("through") <= F.lit(last)).select("upload_id", "record_key")
            first = first.join(held, ["upload_id", "record_key"], "left_anti")
        fresh = clean_columns(first, "record_key", "published_on").withColumn("through", F.lit(through))
        # all records go to one folder, so they are written where they are, without another shuffle
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("through").parquet(f"{target}/records")
        spark.createDataFrame([(through,)], RUNS_DDL).coalesce(1).write.mode("append").parquet(f"{target}/_runs")
    return publication_log(_read_or_empty(spark, f"{target}/records", RECORDS_DDL))


def publication_log(records: DataFrame) -> DataFrame:
    """Every publication of an upload with its version, the records it added and those held after it."""
    days = records.groupBy("upload_id", "published_on").agg(F.count("*").alias("added"))
    versions = Window.partitionBy("upload_id").orderBy("published_on")
    return days.select(
        "upload_id", F.row_number().over(versions).cast("long").alias("version"), "published_on", "added", F.sum("added").over(versions).alias("records")
    )
