"""One dashboard run: headline figures and every chart table from one filtered register.

The register is each unit's current snapshot narrowed by the sidebar filters.
It is persisted once and every report reads that copy, so the cleaning and the
latest-snapshot lookup run once per page instead of once per chart. The result
is one long table, one row per report row, with the row as JSON, so a page
needs one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.classes import DEFAULT_STATUSES
from regwatch.operators import expiry, summaries, trend
from regwatch.operators.filters import filter_register


def dashboard_tables(
    current: DataFrame,
    trend_series: DataFrame | None = None,
    division: str | None = None,
    category: str | None = None,
    statuses: Iterable[str] | None = DEFAULT_STATUSES,
    warn: int = 90,
    crit: int = 30,
) -> dict[str, DataFrame]:
    """Every table of the dashboard page, keyed by report name."""
    page = filter_register(current, division, category, statuses).persist(StorageLevel.MEMORY_AND_DISK)
    tables = {
        "status_kpis": summaries.status_kpis(page, warn, crit),
        "target_attainment": summaries.target_attainment(page),
        "status_composition": summaries.status_composition(page),
        "division_status_counts": summaries.division_status_counts(page),
        "category_status_counts": summaries.category_status_counts(page),
        "status_matrix": summaries.status_matrix(page),
        "division_status_series": summaries.division_status_series(page),
        "days_left_band": summaries.days_left_band(page),
        "expiry_calendar": summaries.expiry_calendar(page),
        "days_left_histogram": summaries.days_left_histogram(page),
        "division_summary": summaries.division_summary(page, warn),
        "category_summary": summaries.category_summary(page, warn),
        "expiry_alerts": expiry.expiry_alerts(page, warn, crit),
        "urgency_map": expiry.urgency_map(page, warn, crit),
    }
    if trend_series is not None:
        tables["trend_recap"] = trend.trend_recap(trend_series)
        tables["trend_insight"] = trend.trend_insight(trend_series)
    return tables


def dashboard_page(tables: dict[str, DataFrame]) -> DataFrame:
    """All tables of a page as one long table: ``report, unit_id, row`` (row as JSON)."""
    parts = [
        df.select(
            F.lit(name).alias("report"),
            F.col("unit_id").cast("long").alias("unit_id"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
