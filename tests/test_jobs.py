"""Jobs on the small odd tables, against plain Python or SQL versions of what they promise."""

from __future__ import annotations

import re

import pytest
from cohortlens.plans import panel_jobs, score_jobs
from cohortlens.plans.context import PanelContext
from cohortlens.plans.oracle import VIEW_DIR

from .conftest import data_dir

ODD = data_dir("odd")


def views(*names: str) -> str:
    return "\n".join((VIEW_DIR / f"{name}.sql").read_text() for name in names)


def test_rejected_corrections_are_written_with_their_reason(spark, scratch):
    from cohortlens.sources.restatements import merge_restatements
    result = merge_restatements(spark, PanelContext(spark, ODD).raw, panel_jobs.read_restatements(spark, ODD), f"{scratch}/panel")
    rejected = {r.restatement_id: r.rejected for r in spark.read.parquet(f"{scratch}/panel_quarantine").collect()}
    assert rejected == {r.restatement_id: r.outcome for r in result.outcomes.where("outcome not in ('applied', 'superseded')").collect()} and rejected


def test_scores_stay_where_they_are(spark):
    scored = score_jobs.evaluate.quantile_deciles(score_jobs.scores(spark, data_dir("sf0.01")), score_jobs.GROUPS)[0]
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(run_id#" not in plan.split("BroadcastHashJoin")[0]


def test_funnel_reads_the_panel_twice(spark):
    plan = panel_jobs.cohort_funnel(spark, ODD)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 1  # the other scan finds the latest month beforehand


def share_parts(name: str) -> tuple[str, str]:
    """Part and whole of a monthly share, told by its name."""
    stem, kind = re.fullmatch(r"(.*?)_((?:CR_|DE_|D_|P_|limit_|SP_)?porc)", name).groups()
    area = stem.split("_")[0]
    if kind in ("limit_porc", "SP_porc"):
        return stem, "CreditCard_Total_" + {"limit_porc": "Limit", "SP_porc": "Spending"}[kind]
    if area == "Operations" or stem.startswith("CreditCard_Payment"):
        return stem, ("Operations_" if area == "Operations" else "CreditCard_Payment_") + {"porc": "total", "D_porc": "digitales", "P_porc": "in_person"}[kind]
    if "Days_with" in stem:
        return stem, "SavingAccount_Days_with_use"
    side = {"porc": "", "CR_porc": "Credits", "DE_porc": "Debits"}[kind]
    if stem.endswith("Transactions"):
        return stem, f"SavingAccount_{side or 'Transactions'}_Transactions"
    return stem, f"SavingAccount_{side}_Amounts" if side else "SavingAccount_Total_Amount"


def test_shares_and_their_range_report(spark):
    from cohortlens.operators import derive
    rows = derive.with_channel_totals(PanelContext(spark, ODD).feature_rows).toPandas()
    shares = {r.column_name: r[1:] for r in panel_jobs.share_range_violations(spark, ODD).collect()}
    names = panel_jobs.share_features(spark, ODD).columns[2:]
    assert list(shares) == names and len(names) == 80
    for name in names[1:]:
        part, whole = (rows[x].astype(float) for x in share_parts(name))
        value = 100 * part / whole.replace(0, 1)
        assert shares[name] == (value.notna().sum(), (value < -1e-9).sum(), (value > 100 + 1e-9).sum()), name
