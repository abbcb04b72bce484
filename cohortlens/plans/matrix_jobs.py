"""Named jobs over the cohort feature matrix: composites, selection, sampling and models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_den
from ..operators import derive, encode, evaluate, models, sampling, selection
from ..session import new_work_path
from .context import PanelContext
from .panel_jobs import ID, MONTH, SPEC, Y, cohort_matrix, identity_snapshot, matrix_features, \
    months_with_operations

THRESHOLDS = [0.70, 0.80, 0.90]
CORRELATED_WITH = "Operations_Mobile_mean"


def _ctx(spark: SparkSession, base_dir: str) -> PanelContext:
    return PanelContext(spark, base_dir, SPEC)


# ---------------------------------------------------------------- composites

def composite_inputs(feature_rows: DataFrame) -> DataFrame:
    """Per client, the usage statistics the composite features need."""
    rows = derive.with_channel_totals(feature_rows).withColumns(
        {"Operations_in_person_porc": derive.operation_share_columns()["Operations_in_person_porc"]})
    limit = F.col("CreditCard_Total_Limit")
    dated = F.when(limit.isNotNull(), F.struct(F.col(MONTH).alias("m"), limit.alias("v")))

    def nonzero(c: str):
        return F.count_if(F.col(c) != 0).cast("double")

    agg = rows.groupBy(ID).agg(
        F.max("SavingAccount_CreditCard_Payment_Amount").alias("a"),
        F.min(dated).alias("_f"), F.max(dated).alias("_l"),
        nonzero("Operations_total").alias("w_operations"),
        nonzero("SavingAccount_CreditCard_Payment_Transactions").alias("w_transactions"),
        F.max("CreditCard_Payment_total").cast("double").alias("w_payment"),
        nonzero("SavingAccount_Days_with_use").alias("days_use_nonzero"),
        F.min("SavingAccount_Days_with_use").cast("double").alias("days_use_min"),
        F.max("CreditCard_Payment_in_person").cast("double").alias("payment_in_person_max"),
        F.max("Operations_in_person_porc").alias("in_person_porc_max"),
        F.max("CreditCard_Payment_Aut_Debit").alias("aut_debit_max"),
        F.max("CreditCard_Payment_TAS").alias("tas_max"))
    return agg.withColumn("b", (F.lit(100.0) * F.col("_l.v")) / safe_den(F.col("_f.v"))).drop("_f", "_l")


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = new_work_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def weighted_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled card-payment amount and scaled limit change, each times three usage counts."""
    c = _ctx(spark, base_dir)
    inputs = _written(spark, composite_inputs(c.feature_rows), "composite_inputs")
    s = encode.min_max_columns(inputs, ["a", "b"])
    out = inputs.select(ID, *[(s[x] * F.col(f"w_{w}")).alias(f"{name}_{w}")
                              for x, name in (("a", "Amount"), ("b", "Limit"))
                              for w in ("operations", "transactions", "payment")])
    return out


def usage_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six min-max scaled usage statistics plus three activity indicators (0 to 9)."""
    c = _ctx(spark, base_dir)
    inputs = _written(spark, composite_inputs(c.feature_rows), "composite_inputs")
    scaled = ["days_use_nonzero", "days_use_min", "w_transactions", "w_operations", "w_payment",
              "payment_in_person_max"]
    s = encode.min_max_columns(inputs, scaled)

    def indicator(x: str):
        return F.coalesce((F.col(x) > 0).cast("double"), F.lit(0.0))

    total = s[scaled[0]]
    for x in scaled[1:]:
        total = total + s[x]
    total = total + indicator("in_person_porc_max") + indicator("aut_debit_max") + indicator("tas_max")
    return inputs.select(ID, total.alias("SUMATORIA_USOS"))


# ---------------------------------------------------------------- selection

def _extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.feature_extremes(cohort_matrix(spark, base_dir), matrix_features())


def drop_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.drop_constant(_extremes(spark, base_dir))


def drop_rare_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.drop_rare_binary(_extremes(spark, base_dir))


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.correlation_pairs(cohort_matrix(spark, base_dir), matrix_features())


def correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir).select("a", "b", "abs_corr")


def drop_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.drop_correlated(_pairs(spark, base_dir), 0.8)


def correlation_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.correlation_sweep(_pairs(spark, base_dir), THRESHOLDS)


def correlated_with(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.correlated_with(_pairs(spark, base_dir), CORRELATED_WITH, 0.5)


def surviving_features(spark: SparkSession, wide: DataFrame, features: list[str], threshold: float = 0.8) -> list[str]:
    """Constant, then rare-binary, then correlation pruning (not greedy), in that order.

    The lists collected have one entry per feature."""
    ext = selection.feature_extremes(wide, features).cache()
    const = {r["feature"] for r in selection.drop_constant(ext).collect()}
    rest = [f for f in features if f not in const]
    rare = {r["feature"] for r in selection.drop_rare_binary(ext.filter(~F.col("feature").isin(*const))).collect()}
    rest = [f for f in rest if f not in rare]
    ext.unpersist()
    if len(rest) < 2:
        return rest
    corr = {r["feature"] for r in selection.drop_correlated(selection.correlation_pairs(wide, rest), threshold).collect()}
    return [f for f in rest if f not in corr]


def prune_features(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = matrix_features()
    kept = surviving_features(spark, cohort_matrix(spark, base_dir), feats)
    ordinal = {f: i + 1 for i, f in enumerate(feats)}
    return spark.createDataFrame([(f, ordinal[f]) for f in kept], "feature string, ordinal int")


def bivariate_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bivariate table of every matrix column (the label included) against the label."""
    wide = cohort_matrix(spark, base_dir)
    variables = matrix_features() + [Y]
    long = wide.select(ID, F.col(Y).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables])))
    t = evaluate.bivariate_table(long, ["variable"], "value", ID, "_y", 10)
    return t.select("variable", "rank", "min", "max", "Clients", "Target", "target_p")


# ---------------------------------------------------------------- sampling

def split_table(spark: SparkSession, matrix: DataFrame) -> DataFrame:
    """Labelled cohort clients with sample and, for training clients, fold; written once for the job."""
    clients = matrix.select(ID, Y).filter(F.col(Y).isNotNull())
    split = sampling.stratified_split(clients, ID, Y, 42)
    train = sampling.stratified_folds(split.filter(F.col("sample") == "train").select(ID, Y), 3, ID, Y, 42)
    path = new_work_path(spark, "split")
    split.join(train.select(ID, "fold"), ID, "left").write.parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_table(spark, cohort_matrix(spark, base_dir)).select(ID, Y, "sample")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_table(spark, cohort_matrix(spark, base_dir))
    return split.filter(F.col("sample") == "train").select(ID, Y, F.col("fold").cast("int"))


def oversample_minority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base feature rows plus one copy of each positive row under a new id; the full
    rows are written, the report shows the key columns."""
    c = _ctx(spark, base_dir)
    rows = sampling.oversample_minority(c.feature_rows, ID, MONTH, Y)
    path = new_work_path(spark, "oversampled")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(ID, "source_client_id", MONTH, SPEC.loaded_col, Y, "is_copy")


# ---------------------------------------------------------------- models

def modelling_table(spark: SparkSession, base_dir: str) -> DataFrame:
    matrix = cohort_matrix(spark, base_dir)
    return matrix.join(split_table(spark, matrix).select(ID, "sample", "fold"), ID)


def search(table: DataFrame, features: list[str] | None = None, n_iter: int = 2) -> models.SearchResult:
    """The seeded boosted-tree search on the training clients of a modelling table."""
    train = table.filter(F.col("sample") == "train")
    return models.random_search_cv(train, features or matrix_features(), Y, "fold", n_iter, 314)


def random_search_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    r = search(modelling_table(spark, base_dir))
    rows = [(d.draw, d.n_estimators, d.max_depth, d.num_leaves, d.subsample, d.learning_rate, d.min_child_samples,
             r.mean_auc[i], i == r.chosen) for i, d in enumerate(r.draws)]
    return spark.createDataFrame(rows, "draw int, n_estimators int, max_depth int, num_leaves int, subsample double, "
                                       "learning_rate double, min_child_samples int, mean_auc double, chosen boolean")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    r = search(modelling_table(spark, base_dir))
    return models.split_counts(spark, r.model, r.features).select("feature", "split_count")


def top_features(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    r = search(modelling_table(spark, base_dir))
    counts = models.split_counts(spark, r.model, r.features)
    # The k rows left after the limit are the only ones the window orders.
    top = counts.orderBy(F.desc("split_count"), F.asc("idx")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("split_count"), F.asc("idx"))))
    return ranked.select(F.col("rank").cast("int"), "feature", "split_count")


def score_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    table = modelling_table(spark, base_dir)
    scored = models.positive_probability(search(table).model, table, "Prob1")
    return scored.select(ID, "sample", Y, "Prob1", (F.col("Prob1") > 0.5).cast("int").alias("predicted"))


def train_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One boosted-tree fit with fixed settings inside the search ranges, seed 314."""
    table = modelling_table(spark, base_dir)
    d = models.Draw(0, 30, 4, 15, 1.0, 0.1, 1000)
    model = models.train_gbt(table.filter(F.col("sample") == "train"), matrix_features(), Y, d, 314)
    return models.positive_probability(model, table, "prob1").select(ID, "sample", Y, "prob1")


def search_families(spark: SparkSession, train: DataFrame, feats: list[str]) -> DataFrame:
    """(scope, feature, split_count, cv_auc, idx) of the searches on all features and on each source family.

    The training rows are imputed and assembled once; each search takes its part of the vectors."""
    scopes = {"all": feats}
    scopes.update({k: v for k, v in selection.group_by_family(feats).items() if v})
    vectors = models.TrainingVectors(train, feats, Y, "fold")

    def one(item):
        scope, fs = item
        r = models.search_vectors(vectors, fs)
        return models.split_counts(spark, r.model, fs).select(
            F.lit(scope).alias("scope"), "feature", "split_count", F.lit(r.mean_auc[r.chosen]).alias("cv_auc"), "idx")

    found = reduce(DataFrame.unionByName, models.run_concurrently(one, list(scopes.items())))
    vectors.release()
    return found


def screen_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search on all features and on each source family; split counts and mean fold AUC."""
    train = modelling_table(spark, base_dir).filter(F.col("sample") == "train")
    return search_families(spark, train, matrix_features()).drop("idx")


def top_features_by_family(spark: SparkSession, base_dir: str, of_all: int = 100, of_family: int = 20) -> DataFrame:
    """The features with the most splits of each scope, ties to the earlier column: the lists from which shortlists are picked."""
    train = modelling_table(spark, base_dir).filter(F.col("sample") == "train")
    place = F.row_number().over(Window.partitionBy("scope").orderBy(F.desc("split_count"), F.asc("idx")))
    listed = search_families(spark, train, matrix_features()).withColumn("rank", place)
    return listed.filter(F.col("rank") <= F.when(F.col("scope") == "all", of_all).otherwise(of_family)).select(
        "scope", "rank", "feature", "split_count", "cv_auc")


def fit_logistic(c: PanelContext) -> dict[str, float]:
    """Coefficients of the logistic baseline by term: months with operations and the target rates of age group and card product."""
    snap = identity_snapshot(c).join(months_with_operations(c.feature_rows), ID, "left") \
        .withColumn("ops_months", F.coalesce("ops_months", F.lit(0)).cast("double"))
    rows = snap.filter(F.col(Y).isNotNull() & F.col("Client_Age_grp").isNotNull()
                       & F.col("CreditCard_Product").isNotNull())
    feats = ["ops_months", "Client_Age_grp", "CreditCard_Product"]
    coef, intercept = models.train_logistic(rows, feats, Y)
    return {"intercept": intercept} | dict(zip(feats, coef))


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic baseline on months with operations and the target-encoded age group and card product."""
    return spark.createDataFrame(list(fit_logistic(_ctx(spark, base_dir)).items()), "term string, coefficient double")
