"""Reading the register tables stored as Parquet.

A tables folder holds one Parquet table per name (``register_rows.parquet``,
``uploads.parquet``, ...). Reading goes through ``spark.read.parquet`` so that
filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("units", "uploads", "register_rows", "sheet_rows", "trend_rows", "paired_uploads", "paired_sheet_rows")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_register_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_rows")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def read_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "units")


def read_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def read_trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trend_rows")
