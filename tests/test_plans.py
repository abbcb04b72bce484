"""Plan shape: filters reach the scan, no Python UDFs, and the exploded per-measure
rows of the entity statistics are never shuffled."""

from __future__ import annotations

import re

import pytest

from cohortlens.plans import panel_jobs, score_jobs

from .conftest import data_dir

BASE = data_dir("sf0.01")


def executed(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [panel_jobs.monthly_features, panel_jobs.entity_aggregates,
                                 panel_jobs.months_with_operations_target_rate, score_jobs.roc_auc,
                                 panel_jobs.describe_all])
def test_no_python_udfs(spark, job):
    plan = executed(job(spark, BASE))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_month_filter_reaches_the_scan(spark):
    plan = executed(panel_jobs.restrict_to_cohort(spark, BASE))
    assert re.search(r"PushedFilters: \[[^\]]*In\(Month, \[", plan)


def test_exploded_rows_are_not_shuffled(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed(panel_jobs.entity_aggregates(spark, BASE)).split("\n")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    top = next(i for i, line in enumerate(plan) if "ObjectHashAggregate" in line)
    gen = next(i for i, line in enumerate(plan) if "Generate inline" in line)
    assert top < gen and not any("Exchange" in line for line in plan[top:gen])
    assert not any("Expand" in line for line in plan)
