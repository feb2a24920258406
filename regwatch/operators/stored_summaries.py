"""Small tables from which figures are answered without going back to the records.

The filter cube holds the headline figures of every choice of unit, division and category.
Days-left summaries hold a quantile sketch for every unit and month; sketches merge, so
a region's or the company's quantiles come from its units' sketches.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions import pct
from regwatch.functions.classes import DEFAULT_STATUSES, EXPIRED, VALID
from regwatch.operators.current import snapshots

FILTERS = ("unit_id", "division", "category")
FIGURES = ("records", "valid", "expired", "due_soon", "critical")
QUANTILES = (0.1, 0.5, 0.9)
# Values that a sketch keeps at its widest level; ranks are then off by about 0.3 % of the records at most.
SKETCH_SIZE = 2048


def filter_cube(register: DataFrame, warn: int = 90, crit: int = 30) -> DataFrame:
    """Headline figures for every combination of unit, division and category that a record meets; null stands for all.

    Records are counted once per combination of all three before the coarser choices are added up.
    """
    valid = F.col("status") == VALID
    finest = register.groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("status") == EXPIRED).alias("expired"),
        F.count_if(valid & (F.col("days_left") <= warn)).alias("due_soon"),
        F.count_if(valid & (F.col("days_left") <= crit)).alias("critical"),
    )
    sums = finest.cube(*FILTERS).agg(*[F.sum(name).cast("long").alias(name) for name in FIGURES]).where("records > 0")
    return sums.select(*FILTERS, *FIGURES, pct("valid", F.col("valid") + F.col("expired")).alias("pct_valid"))


def chosen_figures(
    cube: DataFrame,
    unit_id: int | None = None,
    division: str | None = None,
    category: str | None = None,
    statuses: Collection[str] = DEFAULT_STATUSES,
) -> DataFrame:
    """The headline figures of one filter choice, from the cube alone; no row if no record meets it.

    ``statuses`` may hold the two default ones; without any, records of every status count.
    """
    if not set(statuses) <= set(DEFAULT_STATUSES):
        raise ValueError(f"the cube can be asked for {DEFAULT_STATUSES} only")
    row = cube
    for name, value in zip(FILTERS, (unit_id, division, category), strict=True):
        row = row.where(F.col(name).eqNullSafe(F.lit(value)))
    asked = lambda status, name: F.col(name) if not statuses or status in statuses else F.lit(0).cast("long")
    valid, expired = asked(VALID, "valid"), asked(EXPIRED, "expired")
    total = valid + expired if statuses else F.col("records")
    figures = row.select(
        total.alias("total"), valid.alias("valid"), expired.alias("expired"), asked(VALID, "due_soon").alias("due_soon"), asked(VALID, "critical").alias("critical")
    )
    return figures.where("total > 0").withColumn("pct_valid", pct("valid", "total"))


def days_left_summaries(clean: DataFrame) -> DataFrame:
    """Per unit and month, the number of valid records in the unit's last snapshot of that month and a sketch of their days left."""
    last = F.max_by("upload_id", F.struct("as_of", "upload_id")).alias("upload_id")
    chosen = snapshots(clean).groupBy("unit_id", F.date_format("as_of", "yyyy-MM").alias("month")).agg(last)
    valid = clean.where(F.col("status") == VALID).select("upload_id", "days_left")
    return valid.join(chosen, "upload_id").groupBy("unit_id", "month").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("days_left", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def days_left_history(summaries: DataFrame, units: DataFrame) -> DataFrame:
    """Tenth, fiftieth and ninetieth percentiles of days left per month, for every region and the company, from the summaries alone."""
    placed = summaries.join(units.select("unit_id", "region"), "unit_id", "left")
    by_level = placed.select("month", F.lit("region").alias("level"), "region", "n", "sketch").unionByName(
        placed.select("month", F.lit("company").alias("level"), F.lit(None).cast("string").alias("region"), "n", "sketch")
    )
    merged = by_level.groupBy("month", "level", "region").agg(
        F.count("*").alias("units"), F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("_sketch")
    )
    found = F.kll_sketch_get_quantile_bigint("_sketch", F.array(*[F.lit(q) for q in QUANTILES]))
    return merged.withColumn("_q", found).select(
        "month", "level", "region", "units", "n", *[F.col("_q")[i].alias(f"p{round(100 * q)}") for i, q in enumerate(QUANTILES)]
    )
