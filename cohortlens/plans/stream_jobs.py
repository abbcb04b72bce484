"""Named streaming jobs: each runs its stream to the end of the available files
(``availableNow``) on a fresh checkpoint, then reports the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_path, table_path
from ..sources.panel import read_panel
from ..streaming import jobs


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    root = new_work_path(spark, name)
    return jobs.StreamPaths(f"{root}/checkpoint", f"{root}/table", f"{root}/quarantine")


def _files(base_dir: str, table: str) -> str:
    """A table's data, one file or a folder of files. As a pattern, the path may name either."""
    folder, _, name = table_path(base_dir, table).rpartition("/")
    return f"{folder}/{{{name}}}"


def stream_panel_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_panel_ingest")
    jobs.ingest_panel_stream(spark, _files(base_dir, "client_months"), paths)
    return jobs.ingested_panel(spark, paths)


def stream_restatements_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_restatements_upsert")
    panel = read_panel(spark, table_path(base_dir, "client_months"))
    jobs.upsert_restatement_stream(spark, _files(base_dir, "panel_restatements"), panel, paths)
    return jobs.upserted_cells(spark, paths).select(
        "client_id", "Month", "column_name", "restatement_id", "restated_at", "new_value")


def stream_score_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_score_monitor")
    jobs.monitor_score_stream(spark, _files(base_dir, "model_scores"), paths)
    return spark.read.parquet(paths.table).select("run_id", "sample", "clients", "scored", "positives", "mean_score")


def stream_panel_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_panel_quality")
    jobs.monitor_panel_quality_stream(spark, _files(base_dir, "client_months"), paths)
    return jobs.panel_quality_report(spark, paths)
