"""Division spellings: display labels, label collisions and likely duplicates.

Reports keep spellings apart; these tables show stewards which spellings share
a label or differ only in case, spacing, ``&`` or the ``DIVISI`` prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions import division_norm, short_division


def division_labels(clean: DataFrame) -> DataFrame:
    """Every division spelling with its short label, records, and spellings sharing the label."""
    per = clean.groupBy("division").agg(F.count(F.lit(1)).alias("records"))
    labelled = per.withColumn("label", short_division("division"))
    w = Window.partitionBy("label")
    return labelled.select(
        "division", "label", "records", F.count(F.lit(1)).over(w).cast("long").alias("spellings")
    )


def division_spelling_variants(clean: DataFrame) -> DataFrame:
    """Every division spelling with its normalised key, records, units and variants.

    Units are counted from a (division, unit) pre-aggregate rather than a
    distinct count over records; the variants window runs over spellings.
    """
    per_unit = clean.groupBy("division", "unit_id").agg(F.count(F.lit(1)).alias("_n"))
    per = per_unit.groupBy("division").agg(
        F.sum("_n").cast("long").alias("records"), F.count(F.lit(1)).alias("units")
    )
    normed = per.withColumn("norm", division_norm("division"))
    w = Window.partitionBy("norm")
    return normed.select(
        "division", "norm", "records", "units", F.count(F.lit(1)).over(w).cast("long").alias("variants")
    )
