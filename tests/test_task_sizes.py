"""What one task holds, and how many tasks a model fit starts, do not grow with the panel."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cohortlens.operators import cohort
from cohortlens.plans import context, panel_jobs

from .conftest import data_dir


def executed_joins(df):
    """Of each exchange right below a join of the plan: its number of partitions."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\(client_id#\d+L, (\d+)\)", plan)]


def test_panel_rows_meet_the_cohort_in_as_many_partitions_as_the_panel_needs(spark, monkeypatch):
    monkeypatch.setattr(context, "ROWS_OF_A_TASK", 100)
    exchanges = executed_joins(panel_jobs.entity_first_last(spark, data_dir("sf0.01")))
    assert exchanges.count(75) == 2 and len(exchanges) == 3  # rows and cohort once each, and the count of each client's rows


@pytest.fixture
def late_broadcasts(spark):
    """Joins are planned with exchanges, and turned into broadcast joins once a side turns out small."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name in limits:
        spark.conf.unset(name)


def rows_of_fifty_clients(spark):
    rows = spark.range(900).selectExpr("id div 9 as client_id", "'2023-01-01' as Month", "cast(id as double) as a")
    windows = cohort.Windows.from_latest(dt.date(2023, 9, 1))
    return cohort.restrict_to_cohort(rows, rows.filter("client_id < 50"), windows, partitions=20)


def test_a_client_with_very_many_rows_is_left_out_before_rows_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(context, "ROWS_OF_A_CLIENT", 20)
    c = context.PanelContext(spark, "unused")
    c.panel_size = 130
    c.panel = spark.range(130).selectExpr("if(id < 100, 7, if(id < 110, null, id div 9)) as client_id", "'2023-01-01' as Month")
    left = {r.client_id: r["count"] for r in c.settled_panel.groupBy("client_id").count().collect()}
    assert 7 not in left and sum(n for client, n in left.items() if client is not None) == 20
