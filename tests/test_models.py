"""Model jobs: properties that hold whatever the exact scores are."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.plans import matrix_jobs

from .conftest import data_dir

BASE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def search(spark):
    return matrix_jobs.search(matrix_jobs.modelling_table(spark, BASE))


def test_search_chooses_the_best_mean_auc(spark, search):
    table = matrix_jobs.random_search_cv(spark, BASE).collect()
    assert sum(r["chosen"] for r in table) == 1
    best = max(r["mean_auc"] for r in table)
    assert [r for r in table if r["chosen"]][0]["mean_auc"] == best
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in table)


def test_split_counts_add_up_to_internal_nodes(spark, search):
    counts = matrix_jobs.feature_importance(spark, BASE)
    total = counts.agg(F.sum("split_count")).first()[0]
    trees = search.model.stages[-1].trees
    internal = sum((t.numNodes - 1) // 2 for t in trees)
    assert total == internal
    assert counts.count() == len(search.features)


def test_scores_are_probabilities(spark, search):
    s = matrix_jobs.score_entities(spark, BASE)
    bad = s.filter((F.col("Prob1") < 0) | (F.col("Prob1") > 1)
                   | (F.col("predicted") != (F.col("Prob1") > 0.5).cast("int"))).count()
    assert bad == 0 and s.count() == matrix_jobs.stratified_split(spark, BASE).count()


def test_top_features_are_ordered(spark, search):
    top = matrix_jobs.top_features(spark, BASE).orderBy("rank").collect()
    counts = [r["split_count"] for r in top]
    assert counts == sorted(counts, reverse=True) and [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_boosted_trees_beat_chance_on_test(spark):
    from cohortlens.operators import evaluate
    s = matrix_jobs.train_boosted_trees(spark, BASE)
    test = s.filter("sample = 'test'").select(F.lit(1).alias("g"), F.col("prob1").alias("score"),
                                              F.col("Target").alias("outcome"))
    auc = evaluate.roc_auc(test, ["g"]).first()["auc"]
    assert auc >= 0.6
