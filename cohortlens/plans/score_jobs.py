"""Named jobs over delivered scoring runs: ranks, deciles, reports, ROC, lift and KS.

Scores are the delivered rows with redelivered copies dropped (copies share
run and client) and without a null score or outcome, grouped by run and
sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calibration, evaluate, run_comparison
from ..session import table_path
from ..sources.panel import read_table
from ..sources.reports import shared_reports, write_report

GROUPS = ["run_id", "sample"]
SCORE_SCHEMA = [("run_id", "string"), ("sample", "string"), ("client_id", "bigint"), ("score", "double"),
                ("outcome", "double"), ("scored_at", "timestamp")]
CUTS_SCHEMA = [("run_id", "string"), ("cut_no", "int"), ("edge", "double")]


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, table_path(base_dir, "model_scores"), SCORE_SCHEMA, "model_scores")
    return evaluate.clean_scores(raw, ["run_id", "client_id"]).select(
        "run_id", "sample", "client_id", "score", "outcome")


def percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.with_percentile_rank(scores(spark, base_dir), GROUPS).select(
        "run_id", "sample", "client_id", "score", "porc")


def quantile_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile of every score in its run and sample; groups left out for repeated edges are stored as a report."""
    scored, bad = evaluate.quantile_deciles(scores(spark, base_dir), GROUPS)
    write_report(bad, shared_reports(spark), "repeated_quantile_edges")
    return scored.select("run_id", "sample", "client_id", "score", "decile")


def repeated_quantile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups whose decile edges are not strictly increasing, with their edges."""
    _, bad = evaluate.quantile_deciles(scores(spark, base_dir), GROUPS)
    return bad


def approx_quantile_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.approx_quantile_deciles(scores(spark, base_dir), GROUPS).select(
        "run_id", "sample", "client_id", "score", "decile")


def fixed_cut_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = evaluate.with_percentile_rank(scores(spark, base_dir), GROUPS)
    cuts = read_table(spark, table_path(base_dir, "decile_cuts"), CUTS_SCHEMA, "decile_cuts").dropDuplicates(
        ["run_id", "cut_no"])
    return evaluate.fixed_cut_deciles(s, cuts).select("run_id", "sample", "client_id", "score", "decile", "porc")


def bivariate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = evaluate.bivariate_table(scores(spark, base_dir), GROUPS, "score", "client_id", "outcome", 10)
    return t.select(*GROUPS, "rank", "min", "max", "Clients", "Target", "target_p")


def decile_report_train(spark: SparkSession, base_dir: str) -> DataFrame:
    s = scores(spark, base_dir).filter(F.col("sample") == "train")
    scored, _ = evaluate.quantile_deciles(s, ["run_id"])
    return evaluate.decile_report(scored, ["run_id"])


def decile_report_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test deciles on the training edges of the same run, and on the test set's own edges."""
    s = scores(spark, base_dir)
    train, test = s.filter(F.col("sample") == "train"), s.filter(F.col("sample") == "test")
    train_edges = evaluate.quantile_edges(train, ["run_id"])
    on_train, _ = evaluate.quantile_deciles(test, ["run_id"], edges=train_edges)
    on_own, _ = evaluate.quantile_deciles(test, ["run_id"])
    a = evaluate.decile_report(on_train.withColumn("scheme", F.lit("train_edges")), ["run_id", "scheme"])
    b = evaluate.decile_report(on_own.withColumn("scheme", F.lit("own_quantiles")), ["run_id", "scheme"])
    return a.unionByName(b).select("run_id", "scheme", "decile", "clients", "positives", "min_score")


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.roc_curve(scores(spark, base_dir), GROUPS)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.roc_auc(scores(spark, base_dir), GROUPS)


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.accuracy(scores(spark, base_dir), GROUPS)


def lift_ks_table(s: DataFrame) -> DataFrame:
    scored, _ = evaluate.quantile_deciles(s, GROUPS)
    return evaluate.lift_ks(evaluate.decile_report(scored, GROUPS), GROUPS)


def lift_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    return lift_ks_table(scores(spark, base_dir))


def train_test_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: top-decile lift and KS on train and test, their differences, whether
    test rates never rise from decile 1 to 10, and the spread of test decile sizes."""
    lk = lift_ks_table(scores(spark, base_dir))
    top = lk.filter(F.col("decile") == 1)
    tr = top.filter(F.col("sample") == "train").select("run_id", F.col("lift").alias("top_lift_train"),
                                                       F.col("ks").alias("ks_train"))
    te = top.filter(F.col("sample") == "test").select("run_id", F.col("lift").alias("top_lift_test"),
                                                      F.col("ks").alias("ks_test"))
    test = lk.filter((F.col("sample") == "test") & (F.col("clients") > 0))
    shape = test.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("decile", "rate"))).alias("_r"),
        (F.max("clients") / F.min("clients")).alias("size_ratio"))
    ordered = F.forall(F.sequence(F.lit(1), F.greatest(F.size("_r") - 1, F.lit(1))),
                       lambda i: F.coalesce(F.col("_r")[i]["rate"] <= F.col("_r")[i - 1]["rate"], F.lit(True)))
    shape = shape.select("run_id", ordered.alias("rank_ordered"), "size_ratio")
    return tr.join(te, "run_id").join(shape, "run_id", "left").select(
        "run_id", "top_lift_train", "top_lift_test", (F.col("top_lift_test") - F.col("top_lift_train")).alias("lift_diff"),
        "ks_train", "ks_test", (F.col("ks_test") - F.col("ks_train")).alias("ks_diff"), "rank_ordered", "size_ratio")


def compare_scoring_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC areas of every two runs on the clients both scored, with the standard error of their difference."""
    return run_comparison.compare_runs(scores(spark, base_dir))


def recalibrate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score as a probability learnt from its run's training outcomes; the fitted curves are stored as a report."""
    raw = read_table(spark, table_path(base_dir, "model_scores"), SCORE_SCHEMA, "model_scores")
    rows = raw.dropDuplicates(["run_id", "client_id"]).filter(F.col("score").isNotNull())
    counts = calibration.score_counts(rows)
    curves = write_report(calibration.fit_curves(counts), shared_reports(spark), "calibration_curves")
    return calibration.apply_curves(rows, counts, curves).select("run_id", "client_id", "sample", "score", "calibrated")
