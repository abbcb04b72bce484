"""Streaming jobs: files arrive in two rounds with a stop in between; the final
tables equal the batch answer, whatever the batching."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from cohortlens.plans import panel_jobs
from cohortlens.plans.compare import diff
from cohortlens.session import table_path
from cohortlens.sources.panel import read_panel
from cohortlens.streaming import jobs

from .conftest import data_dir, duck_for

BASE = data_dir("sf0.01")


def split_into_files(spark, table: str, scratch: str, parts: int = 4) -> list[str]:
    staging = os.path.join(scratch, "staging")
    spark.read.parquet(table_path(BASE, table)).repartition(parts).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "*.parquet")))


def arrive(files: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def paths(scratch: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "table"), os.path.join(scratch, "q"))


PANEL_EXPECTED = """
WITH valid AS (
    SELECT * REPLACE (CAST("Month" AS DATE) AS "Month") FROM client_months
    WHERE regexp_full_match("Month", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("Month", '%Y-%m-%d') IS NOT NULL
),
newest AS (
    SELECT DISTINCT * FROM valid v
    WHERE loaded_at = (SELECT max(loaded_at) FROM valid w WHERE w.client_id = v.client_id AND w."Month" = v."Month")
)
SELECT client_id, "Month", loaded_at, "Target" FROM newest
"""


def test_panel_ingest_survives_a_restart(spark, scratch):
    files = split_into_files(spark, "client_months", scratch)
    src, p = os.path.join(scratch, "src"), paths(scratch)
    arrive(files[:2], src)
    jobs.ingest_panel_stream(spark, src, p, files_per_batch=1)
    arrive(files[2:], src)
    jobs.ingest_panel_stream(spark, src, p, files_per_batch=1)
    got = [tuple(r) for r in jobs.ingested_panel(spark, p).select("client_id", "Month", "loaded_at", "Target").collect()]
    want = duck_for(BASE).execute(PANEL_EXPECTED).fetchall()
    problem = diff(got, want)
    assert not problem, problem
    assert spark.read.parquet(p.quarantine).count() == 3


SCORES_EXPECTED = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, client_id) rn FROM model_scores) WHERE rn = 1)
SELECT run_id, "sample", count(*) AS clients, count(score) AS scored, count(*) FILTER (WHERE outcome = 1) AS positives,
       avg(score) AS mean_score
FROM s GROUP BY run_id, "sample"
"""


def test_score_monitor_counts_copies_once(spark, scratch):
    files = split_into_files(spark, "model_scores", scratch)
    src, p = os.path.join(scratch, "src"), paths(scratch)
    arrive(files[:1], src)
    jobs.monitor_score_stream(spark, src, p, files_per_batch=1)
    arrive(files[1:], src)
    jobs.monitor_score_stream(spark, src, p, files_per_batch=2)
    got = [tuple(r) for r in spark.read.parquet(p.table).select(
        "run_id", "sample", "clients", "scored", "positives", "mean_score").collect()]
    problem = diff(got, duck_for(BASE).execute(SCORES_EXPECTED).fetchall())
    assert not problem, problem


QUALITY_EXPECTED = """
WITH t AS (
    SELECT CASE WHEN regexp_full_match("Month", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("Month", '%Y-%m-%d') AS DATE) END AS month,
           client_id,
           (coalesce(SavingAccount_Balance_Average < 0, false) OR coalesce(CreditCard_Balance_ARG < 0, false)
            OR coalesce(CreditCard_Balance_DOLLAR < 0, false) OR coalesce(CreditCard_Total_Spending < 0, false)
            OR coalesce(CreditCard_Spending_1_Installment < 0, false) OR coalesce(CreditCard_Spending_Aut_Debits < 0, false)
            OR coalesce(CreditCard_Revolving < 0, false) OR coalesce(SavingAccount_Days_with_use > 31, false)
            OR coalesce(SavingAccount_Days_with_Debits > 31, false)) AS v
    FROM client_months
)
SELECT month, count(*) AS rows, count(DISTINCT client_id) AS clients,
       CASE WHEN month IS NOT NULL THEN count(*) FILTER (WHERE v) END AS violations
FROM t GROUP BY month
"""


def test_panel_quality_monitor(spark, scratch):
    files = split_into_files(spark, "client_months", scratch, 3)
    src, p = os.path.join(scratch, "src"), paths(scratch)
    arrive(files[:2], src)
    jobs.monitor_panel_quality_stream(spark, src, p, files_per_batch=1)
    arrive(files[2:], src)
    jobs.monitor_panel_quality_stream(spark, src, p)
    got = [tuple(r) for r in jobs.panel_quality_report(spark, p).collect()]
    problem = diff(got, duck_for(BASE).execute(QUALITY_EXPECTED).fetchall())
    assert not problem, problem


def test_restatement_stream_equals_batch_merge(spark, scratch):
    files = split_into_files(spark, "panel_restatements", scratch, 3)
    src, p = os.path.join(scratch, "src"), paths(scratch)
    panel = read_panel(spark, table_path(BASE, "client_months"))
    arrive(files[:1], src)
    jobs.upsert_restatement_stream(spark, src, panel, p, files_per_batch=1)
    arrive(files[1:], src)
    jobs.upsert_restatement_stream(spark, src, panel, p, files_per_batch=1)
    cols = ["client_id", "Month", "column_name", "restatement_id", "restated_at", "new_value"]
    got = [tuple(r) for r in jobs.upserted_cells(spark, p).select(*cols).collect()]
    want = [tuple(r) for r in panel_jobs.merge_panel_restatements(spark, BASE).select(*cols).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    table = spark.read.parquet(p.table + "/panel").drop("_bucket")
    assert table.count() == panel.count()
    first = want[0]
    cell = table.filter((F.col("client_id") == first[0]) & (F.col("Month") == first[1])).select(first[2]).first()[0]
    assert str(cell) == first[5] or float(cell) == float(first[5])
