"""Storing analysis results under their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_path
from ..sources.reports import report_index, write_report as store
from . import panel_jobs, score_jobs

ANALYSES = {
    "table_health": panel_jobs.table_health,
    "target_rate_by_category": panel_jobs.target_rate_by_category,
    "months_with_operations_target_rate": panel_jobs.months_with_operations_target_rate,
    "score_bivariate": score_jobs.bivariate_table,
}


def write_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store each analysis under its name; storing one again replaces only it.
    Returns the index of stored analyses."""
    root = root or new_work_path(spark, "reports")
    for name, job in ANALYSES.items():
        store(job(spark, base_dir), root, name)
    return report_index(spark, root)
