"""Late corrections: re-running the merge on its own output changes nothing, and
the corrected panel keeps every row."""

from __future__ import annotations

from cohortlens.plans.panel_jobs import read_restatements
from cohortlens.session import table_path
from cohortlens.sources.panel import read_panel
from cohortlens.sources.restatements import merge_restatements

from .conftest import data_dir


def _sorted_rows(df):
    # Compared by repr so that NaN measures compare equal to themselves.
    return sorted(repr(tuple(r)) for r in df.collect())


def test_merge_is_idempotent_and_keeps_rows(spark, scratch):
    base = data_dir("odd")
    panel = read_panel(spark, table_path(base, "client_months"))
    corrections = read_restatements(spark, base)
    first = merge_restatements(spark, panel, corrections, f"{scratch}/first")
    corrected = spark.read.parquet(first.panel_path)
    assert corrected.count() == panel.count()
    second = merge_restatements(spark, corrected, corrections, f"{scratch}/second")
    again = spark.read.parquet(second.panel_path)
    assert _sorted_rows(again) == _sorted_rows(corrected)
    assert _sorted_rows(second.winners) == _sorted_rows(first.winners)


def test_winner_value_is_applied(spark, scratch):
    base = data_dir("sf0.01")
    panel = read_panel(spark, table_path(base, "client_months"))
    result = merge_restatements(spark, panel, read_restatements(spark, base), f"{scratch}/out")
    corrected = spark.read.parquet(result.panel_path)
    for w in result.winners.limit(20).collect():
        rows = corrected.filter((corrected.client_id == w["client_id"]) & (corrected.Month == w["Month"])).select(
            w["column_name"]).collect()
        assert rows
        for (value,) in rows:
            if w["new_value"] is None:
                assert value is None
            elif isinstance(value, str):
                assert value == w["new_value"]
            else:
                assert float(value) == float(w["new_value"])
