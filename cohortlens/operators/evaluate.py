"""Score evaluation: percentile ranks, deciles, decile reports, ROC, AUC, lift and KS.

Scores are grouped (for example by run and sample). Everything that needs
the order of a whole group goes through the distributed running totals of
``ordering``: scores are first collapsed to one row per distinct value with
class counts, so heavy ties cost nothing and no task holds a whole group.
Small per-group tables (nine edges, ten deciles) are worked out first and
broadcast if they are as small as expected, so the scores stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_half_even
from . import ordering
from .lookup import fitted_table

DECILE_PROBS = [k / 10 for k in range(1, 10)]


def clean_scores(scores: DataFrame, key: list[str], score: str = "score", outcome: str = "outcome") -> DataFrame:
    """Drop redelivered copies (equal on ``key``) and rows without score or outcome."""
    return scores.dropDuplicates(key).filter(F.col(score).isNotNull() & F.col(outcome).isNotNull())


def class_counts(scores: DataFrame, groups: list[str], score: str, outcome: str) -> DataFrame:
    """One row per (group, distinct score): rows n, positives pos, negatives neg."""
    return scores.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome) == 1).alias("pos"),
        F.count_if(F.col(outcome) == 0).alias("neg"))


def with_percentile_rank(scores: DataFrame, groups: list[str], score: str = "score", out: str = "porc") -> DataFrame:
    return ordering.percentile_rank(scores, groups, score, out)


def quantile_edges(scores: DataFrame, groups: list[str], score: str = "score") -> DataFrame:
    """Per group: n and the nine interpolated decile edges ``q`` (positions k(n-1)/10)."""
    return ordering.exact_quantiles(scores, groups, score, DECILE_PROBS)


def strictly_increasing(edges: Column) -> Column:
    return F.forall(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: edges[i] > edges[i - 1])


def decile_from_edges(score: Column, edges: Column) -> Column:
    """Right-closed bins: 10 minus the number of edges strictly below the score."""
    return (F.lit(10) - F.size(F.filter(edges, lambda e: e < score))).cast("int")


def quantile_deciles(scores: DataFrame, groups: list[str], score: str = "score",
                     edges: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deciles on each group's own (or given) edges. Returns (scored rows, groups
    whose edges repeat and so get no rows)."""
    edges = fitted_table(quantile_edges(scores, groups, score) if edges is None else edges)
    ok = strictly_increasing(F.col("q"))
    good = edges.filter(ok).select(*groups, F.col("q").alias("_edges"))
    bad = edges.filter(~ok).select(*groups, F.col("q").alias("edges"))
    scored = scores.join(good, groups, "inner").withColumn("decile", decile_from_edges(F.col(score), F.col("_edges")))
    return scored.drop("_edges"), bad


def approx_quantile_deciles(scores: DataFrame, groups: list[str], score: str = "score",
                            accuracy: int = 10000) -> DataFrame:
    """Deciles from approximate edges (rank error about n / accuracy); repeated
    edges leave deciles empty instead of failing."""
    edges = fitted_table(scores.groupBy(*groups).agg(F.percentile_approx(score, DECILE_PROBS, accuracy).alias("_edges")))
    return scores.join(edges, groups, "inner").withColumn(
        "decile", decile_from_edges(F.col(score), F.col("_edges"))).drop("_edges")


def fixed_cut_deciles(scores: DataFrame, cuts: DataFrame, run_col: str = "run_id", score: str = "score") -> DataFrame:
    """Deciles from stored edges e0 < ... < e10: a score in (e_i, e_(i+1)] gets 10 - i,
    one outside (e0, e10] gets null. Runs without strictly increasing edges get no rows."""
    edges = cuts.groupBy(run_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cut_no", "edge"))), lambda s: s["edge"]).alias("_e"))
    edges = fitted_table(edges.filter(strictly_increasing(F.col("_e"))))
    s = F.col(score)
    inner = F.slice(F.col("_e"), 2, 9)
    decile = F.when((s > F.col("_e")[0]) & (s <= F.col("_e")[10]), decile_from_edges(s, inner))
    return scores.join(edges, run_col, "inner").withColumn("decile", decile.cast("int")).drop("_e")


def decile_report(scored: DataFrame, groups: list[str], score: str = "score", outcome: str = "outcome") -> DataFrame:
    """Per group and decile 1..10: clients, positives, lowest score; empty deciles show 0, 0, null."""
    agg = scored.filter(F.col("decile").isNotNull()).groupBy(*groups, "decile").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col(outcome) == 1).alias("positives"),
        F.min(score).alias("min_score"))
    grid = scored.select(*groups).distinct().select(*groups, F.explode(F.sequence(F.lit(1), F.lit(10))).alias("decile"))
    return grid.join(agg, [*groups, "decile"], "left").select(
        *groups, F.col("decile").cast("int").alias("decile"),
        F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "min_score")


def lift_ks(report: DataFrame, groups: list[str]) -> DataFrame:
    """Lift of each decile over the base rate and KS of cumulative class shares.

    The window runs over ten rows per group."""
    neg = F.col("clients") - F.col("positives")
    w_all = Window.partitionBy(*groups)
    w_cum = Window.partitionBy(*groups).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    r = report.withColumns({"_P": F.sum("positives").over(w_all), "_N": F.sum(neg).over(w_all),
                            "_cp": F.sum("positives").over(w_cum), "_cn": F.sum(neg).over(w_cum)})
    P, N = F.col("_P"), F.col("_N")
    rate = F.when(F.col("clients") > 0, F.col("positives") / F.col("clients"))
    base = F.when((P + N) > 0, P / (P + N))
    cum_pos = F.when(P > 0, F.col("_cp") / P)
    cum_neg = F.when(N > 0, F.col("_cn") / N)
    r = r.withColumns({"rate": rate, "lift": F.when(base > 0, rate / base), "cum_pos": cum_pos, "cum_neg": cum_neg})
    r = r.withColumn("gap", F.lit(100.0) * F.abs(F.col("cum_pos") - F.col("cum_neg")))
    best = r.groupBy(*groups).agg(F.max("gap").alias("ks"),
                                  F.min(F.when(F.col("gap").isNotNull(), F.struct((-F.col("gap")).alias("g"),
                                                                                   F.col("decile").alias("d")))).alias("_b"))
    r = r.join(best.select(*groups, "ks", F.col("_b.d").alias("ks_decile")), groups, "left")
    return r.select(*groups, "decile", "clients", "positives", "rate", "lift", "cum_pos", "cum_neg", "gap",
                    "ks", F.col("ks_decile").cast("int"))


def roc_auc(scores: DataFrame, groups: list[str], score: str = "score", outcome: str = "outcome") -> DataFrame:
    """(pairs where the positive scores higher + half the tied pairs) / (P x N)."""
    counts = class_counts(scores, groups, score, outcome)
    ranked = ordering.running_totals(counts, groups, [score], {"neg": "neg", "pos": "pos"})
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_num"),
        F.first("pos_total").alias("_P"), F.first("neg_total").alias("_N"))
    return agg.select(*groups, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                      F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"))


def accuracy(scores: DataFrame, groups: list[str], score: str = "score", outcome: str = "outcome",
             threshold: float = 0.5) -> DataFrame:
    pred = F.when(F.col(score) > threshold, F.lit(1.0)).otherwise(F.lit(0.0))
    return scores.groupBy(*groups).agg(F.avg((pred == F.col(outcome)).cast("double")).alias("accuracy"))


def roc_curve(scores: DataFrame, groups: list[str], score: str = "score", outcome: str = "outcome") -> DataFrame:
    """ROC points per distinct threshold, descending, without intermediate points
    whose increments into and out of them are equal; (0, 0) is prepended.
    Neighbours are found by joining on the point index, not with a window over the group."""
    counts = class_counts(scores, groups, score, outcome)
    ranked = ordering.running_totals(counts, groups, [F.col(score).desc()],
                                     {"neg": "neg", "pos": "pos", "one": F.lit(1)})
    pts = ranked.select(*groups, F.col(score).alias("threshold"), F.col("one_before").alias("i"),
                        F.col("one_total").alias("m"), (F.col("neg_before") + F.col("neg")).alias("fp"),
                        (F.col("pos_before") + F.col("pos")).alias("tp"),
                        F.col("pos_total").alias("P"), F.col("neg_total").alias("N"))
    pts = pts.filter((F.col("P") > 0) & (F.col("N") > 0))
    prev = pts.select(*groups, (F.col("i") + 1).alias("i"), F.col("fp").alias("fp_prev"), F.col("tp").alias("tp_prev"))
    nxt = pts.select(*groups, (F.col("i") - 1).alias("i"), F.col("fp").alias("fp_next"), F.col("tp").alias("tp_next"))
    joined = pts.join(prev, [*groups, "i"], "left").join(nxt, [*groups, "i"], "left")
    redundant = ((F.col("i") > 0) & (F.col("i") < F.col("m") - 1)
                 & ((F.col("fp") - F.col("fp_prev")) == (F.col("fp_next") - F.col("fp")))
                 & ((F.col("tp") - F.col("tp_prev")) == (F.col("tp_next") - F.col("tp"))))
    kept = joined.filter(~redundant).select(*groups, "i", "threshold", (F.col("fp") / F.col("N")).alias("fpr"),
                                            (F.col("tp") / F.col("P")).alias("tpr"))
    origin = pts.filter(F.col("i") == 0).select(*groups, F.lit(-1).cast("long").alias("i"),
                                                F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    curve = kept.unionByName(origin)
    numbered = ordering.running_totals(curve, groups, ["i"], {"k": F.lit(1)})
    return numbered.select(*groups, F.col("k_before").cast("int").alias("point"), "threshold", "fpr", "tpr")


def bivariate_table(df: DataFrame, groups: list[str], value: str, id_col: str, outcome: str,
                    bins: int = 10) -> DataFrame:
    """Percentile-rank bins (round half-even of porc / 100 x bins, so up to bins + 1)
    with value range, distinct clients, positives and outcome rate."""
    rows = df.filter(F.col(value).isNotNull())
    ranked = ordering.percentile_rank(rows, groups, value, "_porc")
    binned = ranked.withColumn("rank", F.rint(F.col("_porc") / F.lit(100.0) * F.lit(float(bins))) + F.lit(0.0))
    agg = binned.groupBy(*groups, "rank").agg(
        F.min(value).alias("_min"), F.max(value).alias("_max"), F.count_distinct(id_col).alias("Clients"),
        F.coalesce(F.sum(outcome), F.lit(0.0)).alias("_t"))
    return agg.select(*groups, "rank", round_half_even(F.col("_min").cast("double"), 1).alias("min"),
                      round_half_even(F.col("_max").cast("double"), 1).alias("max"), "Clients",
                      F.col("_t").cast("long").alias("Target"),
                      round_half_even(F.lit(100.0) * F.col("_t") / F.col("Clients"), 0).cast("long").alias("target_p"))
