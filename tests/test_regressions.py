"""Cases that the delivered tables rarely hold: odd group sizes, one-class groups, empty measures, folder tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import encode, evaluate
from cohortlens.plans import panel_jobs, stream_jobs

from .conftest import data_dir


@pytest.mark.parametrize("n", [91, 171, 181])
def test_score_on_a_decile_edge_is_in_the_higher_decile(spark, n):
    scores = spark.createDataFrame([(1, float(i)) for i in range(n)], "run int, score double")
    found = {r.score: r.decile for r in evaluate.quantile_deciles(scores, ["run"])[0].collect()}
    edges = [k * (n - 1) / 10 for k in range(1, 10)]
    assert found == {float(i): 10 - sum(e < i for e in edges) for i in range(n)}


def test_lift_is_null_without_positives(spark):
    scored = spark.createDataFrame([(1, i % 10 + 1, i / 100, 0.0) for i in range(50)], "run int, decile int, score double, outcome double")
    rows = evaluate.lift_ks(evaluate.decile_report(scored, ["run"]), ["run"]).collect()
    assert len(rows) == 10 and all(r.lift is None and r.ks is None for r in rows)


def test_first_matching_range_wins_for_any_number_of_rules(spark):
    rng = np.random.default_rng(4)
    ranges = [tuple(sorted(rng.integers(0, 30, 2).astype(float))) + (float(i),) for i in range(12)]
    values = [x / 2 for x in range(-4, 66)] + [None, float("nan")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").withColumn("id", F.monotonically_increasing_id())
    many = [(float(i), float(i), -1.0) for i in range(1000, 121_000)]
    rules = {"few": {"column": "v", "ranges": ranges, "default": -5.0}, "many": {"column": "v", "ranges": ranges + many, "default": -5.0}}
    for r in encode.range_binning(rows, rules, ["id"]).collect():
        expected = next((b for lo, hi, b in ranges if r.value is not None and lo <= r.value <= hi), -5.0)
        assert r.bin == expected, r


def test_streams_read_tables_stored_as_folders_and_results_follow_the_table(spark, scratch):
    tables = ("client_months", "model_scores", "panel_restatements")
    for name in tables:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (stream_jobs.stream_score_monitor, stream_jobs.stream_panel_quality, stream_jobs.stream_panel_ingest):
        one_file, folder = ({tuple(map(str, r)) for r in job(spark, at).collect()} for at in (data_dir("sf0.001"), scratch))
        if job is stream_jobs.stream_score_monitor:  # means are summed in another order
            one_file, folder = ({r[:5] for r in rows} for rows in (one_file, folder))
        assert one_file == folder and folder

    clients = panel_jobs.cohort_feature_matrix(spark, scratch).select("client_id").distinct().count()
    half = spark.read.parquet(f"{scratch}/client_months.parquet").where("client_id % 2 = 0")
    half.write.parquet(f"{scratch}/half/client_months.parquet")
    target = Path(scratch, "client_months.parquet")
    for part in target.glob("*.parquet"):
        part.unlink()
    for part in Path(scratch, "half/client_months.parquet").glob("*.parquet"):
        shutil.copy(part, target)
    assert 0 < panel_jobs.cohort_feature_matrix(spark, scratch).select("client_id").distinct().count() < clients
