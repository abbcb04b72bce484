"""Operator edge cases on small rows built here, each with its expected values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import encode_flag, pct, round_half_even, strict_date
from cohortlens.operators import clean, cohort, encode, evaluate, ordering, sampling
from cohortlens.spec import DEFAULT_SPEC


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_windows_from_latest_month():
    w = cohort.Windows.from_latest(dt.date(2020, 9, 1))
    assert w.feature_months == ("2020-01-01", "2020-02-01", "2020-03-01", "2020-04-01", "2020-05-01", "2020-06-01")
    assert w.cutoff == "2020-06-01" and w.gap == "2020-07-01" and w.label_months == ("2020-08-01", "2020-09-01")
    assert w.after_cutoff == "2020-07-01"


def test_strict_date_rejects_malformed_text(spark):
    df = spark.createDataFrame([("2023-02-28",), ("2023-02-30",), (" 2023-01-01",), ("2023-09",), ("2023/01/01",),
                                ("2023-07-01 00:00:00",), (None,)], "m string")
    got = [r[0] for r in df.select(strict_date("m")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None, None, None]


def test_complete_history_counts_repeats(spark):
    data = [(1, f"2020-0{m}-01") for m in range(1, 9)] + [(2, f"2020-0{m}-01") for m in range(1, 10)]
    data += [(3, f"2020-0{m}-01") for m in range(1, 10)] + [(3, "2020-09-01")]  # a redelivered row: ten rows
    df = spark.createDataFrame(data, "client_id long, Month string")
    assert rows(cohort.complete_history(df)) == [(2,)]


def _panel(spark, data):
    schema = "client_id long, Month string, Target double, Package_Active string, CreditCard_CoBranding string"
    return spark.createDataFrame(data, schema)


def test_cohort_label_disagreement_is_positive_and_labels_keep_both(spark):
    months = [f"2020-0{m}-01" for m in range(1, 10)]
    data = [(1, m, 0.0 if m != "2020-09-01" else 1.0, "No", "No") for m in months]
    data += [(2, m, None, "No", "No") for m in months]
    data += [(3, m, 0.0, "No" if m != "2020-06-01" else "Yes", "No") for m in months]
    data += [(4, m, 0.0, "no", "No") for m in months]
    panel = _panel(spark, data)
    w = cohort.windows_for(panel)
    assert sorted(rows(cohort.cohort_with_labels(panel, w))) == [(1, 1.0), (2, None)]
    assert sorted(rows(cohort.distinct_labels(panel, w).filter("client_id = 1"))) == [(1, 0.0), (1, 1.0)]


def test_fill_average_balance_midpoint(spark):
    df = spark.createDataFrame([(None, 10.0, 30.0), (5.0, 10.0, 30.0), (None, None, 30.0)],
                               "SavingAccount_Balance_Average double, SavingAccount_Balance_FirstDate double, "
                               "SavingAccount_Balance_LastDate double")
    assert [r[0] for r in clean.fill_average_balance(df).collect()] == [20.0, 5.0, None]


def test_card_product_rules(spark):
    feature = spark.createDataFrame([(1, "2020-06-01", "Yes", None), (2, "2020-06-01", "No", None),
                                     (3, "2020-06-01", "No", None), (4, "2020-06-01", "Yes", None),
                                     (5, "2020-06-01", "Yes", None)],
                                    "client_id long, Month string, CreditCard_Active string, CreditCard_Product string")
    at_label = spark.createDataFrame([(1, "2020-08-01", None), (2, "2020-08-01", None), (3, "2020-08-01", "X"),
                                      (4, "2020-08-01", "X"), (5, "2020-08-01", "X")],
                                     "client_id long, Month string, CreditCard_Product string")
    out = clean.card_product_fill(feature, at_label, "2020-08-01")
    got = sorted(rows(out.rows, "client_id", "CreditCard_Product", "rule"))
    assert got == [(1, "X", 3), (2, "0", 1), (3, "0", 1), (4, "X", 2), (5, "X", 2)]


def test_encode_flag_exact_text(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("M",), ("F",), ("yes",), (" No",), (None,)], "v string")
    assert [r[0] for r in df.select(encode_flag("v")).collect()] == [1, 0, 1, 0, None, None, None]


def test_recency_from_cutoff(spark):
    df = spark.createDataFrame([("2019-06-21", "2020-06-21")], "First_product_dt string, Last_product_dt string")
    w = cohort.Windows.from_latest(dt.date(2020, 9, 1))
    r = clean.product_date_features(df, w).collect()[0]
    assert r["Recency_in_days"] == 10 and r["Days_between_first_and_last_product"] == 366


def test_percentage_with_zero_denominator(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (1.0, 4.0), (1.0, -2.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [500.0, 0.0, 25.0, -50.0, None]


def test_range_binning_first_inclusive_range(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (4.5,), (None,)], "x double")
    out = df.select(encode.bin_column(F.col("x"), [(0.0, 2.0, 10.0), (2.0, 4.0, 20.0)], 99.0))
    assert [r[0] for r in out.collect()] == [10.0, 20.0, 99.0, 99.0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (33.3335,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 2.0, 2.0, 0.0, 33.0]


def _measure_rows(spark, values, money=False):
    data = [(1, f"2020-0{i + 1}-01", v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "client_id long, Month string, x double")


def test_target_rates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("a", 0.0), ("b", 0.0), ("b", 0.0), (None, 1.0), ("a", None)],
                               "c string, Target double")
    got = sorted(rows(encode.target_rates(df, ["c"]), "category", "positives", "negatives", "target_pct"))
    assert got == [("a", 1, 2, 33.333), ("b", 0, 2, 0.0)]


def test_min_max_and_z_score(spark):
    wide = spark.createDataFrame([(2.0, 7.0, None), (4.0, 7.0, None), (6.0, None, None)], "f double, g double, h double")
    scaled = lambda fit: rows(wide.select(*[c.alias(x) for x, c in fit(wide, ["f", "g", "h"]).items()]))
    assert scaled(encode.min_max_columns) == [(0.0, 0.0, None), (0.5, 0.0, None), (1.0, None, None)]
    assert [(f and round(f, 6), g, h) for f, g, h in scaled(encode.z_score_columns)] == [(-1.224745, 0.0, None), (0.0, 0.0, None), (1.224745, None, None)]


def test_percentile_rank_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0)], "id long, s double").withColumn("g", F.lit(1))
    got = sorted(rows(ordering.percentile_rank(df, ["g"], "s"), "id", "porc"))
    assert got == [(1, 25.0), (2, 62.5), (3, 62.5), (4, 100.0)]


def test_quantile_deciles_and_repeated_edges(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 21)], "client_id long, score double").withColumn("g", F.lit(1))
    scored, bad = evaluate.quantile_deciles(df, ["g"])
    by = {r["client_id"]: r["decile"] for r in scored.collect()}
    assert [by[19], by[20], by[1], by[2]] == [1, 1, 10, 10]
    assert all(sum(1 for d in by.values() if d == k) == 2 for k in range(1, 11))
    flat = spark.createDataFrame([(i, 0.5) for i in range(20)], "client_id long, score double").withColumn("g", F.lit(1))
    scored, bad = evaluate.quantile_deciles(flat, ["g"])
    assert scored.count() == 0 and bad.count() == 1


def test_fixed_cut_deciles(spark):
    cuts = spark.createDataFrame([("r", i, e) for i, e in enumerate([0.0] + [k / 10 for k in range(1, 10)] + [1.0])],
                                 "run_id string, cut_no int, edge double")
    s = spark.createDataFrame([("r", 1, 0.1), ("r", 2, 0.11), ("r", 3, 0.9), ("r", 4, 0.95), ("r", 5, 0.0)],
                              "run_id string, client_id long, score double")
    got = sorted(rows(evaluate.fixed_cut_deciles(s, cuts), "client_id", "decile"))
    assert got == [(1, 10), (2, 9), (3, 2), (4, 1), (5, None)]


def test_bivariate_bins_round_half_even(spark):
    df = spark.createDataFrame([(i, float(i), 0.0) for i in range(1, 9)], "id long, v double, y double").withColumn("g", F.lit(1))
    t = evaluate.bivariate_table(df, ["g"], "v", "id", "y", 4)
    assert sorted(rows(t, "rank", "Clients")) == [(0.0, 1), (1.0, 1), (2.0, 3), (3.0, 1), (4.0, 2)]


def test_auc_and_accuracy(spark):
    df = spark.createDataFrame([(1, 0.1, 0.0), (2, 0.5, 0.0), (3, 0.5, 1.0), (4, 0.9, 1.0)],
                               "client_id long, score double, outcome double").withColumn("g", F.lit(1))
    assert evaluate.roc_auc(df, ["g"]).collect()[0]["auc"] == pytest.approx(0.875)
    assert evaluate.accuracy(df, ["g"]).collect()[0]["accuracy"] == pytest.approx(0.75)


def test_oversample_new_ids(spark):
    data = [(7, "2020-01-01", 1.0), (7, "2020-02-01", 1.0), (3, "2020-01-01", 0.0)]
    df = spark.createDataFrame(data, "client_id long, Month string, Target double")
    out = sampling.oversample_minority(df)
    copies = sorted(rows(out.filter("is_copy"), "client_id", "source_client_id", "Month"))
    assert copies == [(8, 7, "2020-01-01"), (9, 7, "2020-02-01")]
    assert out.filter("NOT is_copy").count() == 3


def test_stratified_split_sizes(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 30 else 0.0) for i in range(100)], "client_id long, Target double")
    out = sampling.stratified_split(df)
    counts = {(r["Target"], r["sample"]): r["count"] for r in out.groupBy("Target", "sample").count().collect()}
    assert counts[(1.0, "test")] == 9 and counts[(0.0, "test")] == 21
    again = sampling.stratified_split(df.repartition(7))
    assert sorted(rows(out, "client_id", "sample")) == sorted(rows(again, "client_id", "sample"))


def test_split_quotas_largest_remainder():
    q = sampling.split_quotas({0.0: 7, 1.0: 4})
    assert sum(q.values()) == math.ceil(0.3 * 11) and all(abs(q[c] - 0.3 * n) < 1 for c, n in {0.0: 7, 1.0: 4}.items())


def test_folds_balanced(spark):
    df = spark.createDataFrame([(i, float(i % 3 == 0)) for i in range(101)], "client_id long, Target double")
    out = sampling.stratified_folds(df)
    for t in (0.0, 1.0):
        sizes = [r["count"] for r in out.filter(F.col("Target") == t).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1


def test_row_positions_split_a_hot_key(spark):
    # one key holds most rows; positions stay 1..n and consecutive in month order
    data = [(1, f"2020-0{1 + i % 9}-01") for i in range(3000)] + [(2, "2020-01-01"), (2, "2020-02-01")]
    df = spark.createDataFrame(data, "client_id long, Month string").repartition(6)
    out = ordering.row_positions(df, ["client_id"], ["Month"], "seq", buckets=8)
    hot = sorted(rows(out.filter("client_id = 1"), "seq", "Month"))
    assert [s for s, _ in hot] == list(range(1, 3001))
    assert [m for _, m in hot] == sorted(m for _, m in hot)


def test_declared_schema_roles():
    assert len(DEFAULT_SPEC.columns) == 78 and len(DEFAULT_SPEC.measures) == 49
    assert len(DEFAULT_SPEC.monetary_measures) == 21
