"""Approximate figures with mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summaries and distinct counts use
HyperLogLog++; both merge map-side, so a large group never needs its values in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.classes import VALID

# Percentile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct count; five percent is about five
# standard deviations away.
DISTINCT_RSD = 0.01


def days_left_quantiles(clean: DataFrame, quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate p10, p50 and p90 of days left of valid records per unit and division."""
    q = F.percentile_approx("days_left", list(quantiles), QUANTILE_ACCURACY)
    agg = clean.where(F.col("status") == VALID).groupBy("unit_id", "division").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "unit_id", "division", "n",
        *[F.col("_q")[i].cast("long").alias(f"p{int(round(x * 100))}") for i, x in enumerate(quantiles)],
    )


def distinct_documents(clean: DataFrame) -> DataFrame:
    """Per unit: exact snapshot count and approximate count of distinct codes.

    The two counts are separate aggregates joined per unit. In one aggregate,
    the exact distinct count would make Spark group by (unit, upload) first
    and keep a sketch for every upload; apart, there is one sketch per unit,
    merged map-side, and the exact count reads only (unit, upload) pairs. The
    sketches take each code of a unit once, so whole records aren't compared.
    """
    snapshots = (
        clean.select("unit_id", "upload_id")
        .where(F.col("upload_id").isNotNull())
        .distinct()
        .groupBy(F.col("unit_id").alias("_unit"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )
    listed = clean.select("unit_id", "doc_code").distinct()
    codes = listed.groupBy("unit_id").agg(F.approx_count_distinct("doc_code", DISTINCT_RSD).alias("codes"))
    return codes.join(snapshots, F.col("unit_id").eqNullSafe(F.col("_unit")), "left").select(
        "unit_id",
        F.coalesce(F.col("snapshots"), F.lit(0).cast("long")).alias("snapshots"),
        "codes",
    )
