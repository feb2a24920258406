"""Comparing the two ways in which a unit files its register: forms and CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.operators.cleaning import clean_register
from regwatch.operators.workbook import workbook_register_rows


def form_register_agreement(raw: DataFrame, snapshots: DataFrame, grid: DataFrame, forms: DataFrame) -> DataFrame:
    """Document codes that only one of a form and a CSV snapshot of the same unit and day lists.

    ``snapshots`` and ``forms`` hold the uploads of each kind, ``raw`` and ``grid``
    their rows. Only uploads with a partner of the same day are cleaned. Both
    sides' counts per code are stacked and added up, so a code is shuffled once per
    pair, whatever the number of its records.
    """
    same = ["unit_id", "as_of"]
    pairs = forms.select(*same, F.col("upload_id").alias("form_upload_id")).join(
        snapshots.select(*same, F.col("upload_id").alias("csv_upload_id")), same
    )
    partner = lambda column: pairs.select(F.col(column).alias("upload_id")).distinct()
    records = clean_register(raw.join(partner("csv_upload_id"), "upload_id", "left_semi"))
    filed = workbook_register_rows(grid.join(partner("form_upload_id"), "upload_id", "left_semi"), forms)
    counted = lambda rows, key: rows.groupBy(F.col("upload_id").alias(key), "doc_code").agg(F.count("*").alias("_n"))
    in_csv, in_form = counted(records, "csv_upload_id"), counted(filed, "form_upload_id")
    both = pairs.join(in_csv.select("csv_upload_id").distinct(), "csv_upload_id", "left_semi").join(
        in_form.select("form_upload_id").distinct(), "form_upload_id", "left_semi"
    )
    key = ("form_upload_id", "csv_upload_id", "doc_code", *same)
    none = F.lit(None).cast("long")
    listed = both.join(in_form, "form_upload_id").select(*key, F.col("_n").alias("_form"), none.alias("_csv")).unionByName(
        both.join(in_csv, "csv_upload_id").select(*key, none.alias("_form"), F.col("_n").alias("_csv"))
    )
    sums = listed.where("doc_code is not null").groupBy(*key).agg(F.sum("_form").alias("_form"), F.sum("_csv").alias("_csv"))
    return sums.where("_form is null or _csv is null").select(
        "form_upload_id", "csv_upload_id", "doc_code", *same,
        F.when(F.col("_csv").isNull(), "csv").otherwise("form").alias("missing_from"),
        F.coalesce("_form", "_csv").alias("records"),
    )
