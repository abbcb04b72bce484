"""Named jobs over the monthly panel: profiling, cohort, cleaning, features and aggregates.

Every job takes (spark, base_dir), where ``base_dir`` is the folder holding
the input tables, and returns a DataFrame with stable column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import encode_flag, nan_to_null, round_half_even, strict_date
from ..operators import aggregate, clean, cohort, cross_sell, derive, drift, encode, ordering, profile
from ..sources import panel as panel_source
from ..sources.reports import shared_reports, write_report
from ..session import new_work_path, table_path
from ..spec import DEFAULT_SPEC, PANEL_RANGE_RULES
from ..streaming.jobs import latest_versions
from .context import PanelContext

SPEC = DEFAULT_SPEC
ID, MONTH, Y = SPEC.id_col, SPEC.month_col, SPEC.label_col


def _ctx(spark: SparkSession, base_dir: str) -> PanelContext:
    return PanelContext(spark, base_dir, SPEC)


# ---------------------------------------------------------------- loading

def load_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw extract, quarantine malformed months and write the clean panel.

    Row counts and repeated (client, month) keys are stored as reports."""
    result = panel_source.load_panel(spark, table_path(base_dir, "client_months"), None, SPEC)
    write_report(result.counts, shared_reports(spark), "load_panel_row_counts")
    write_report(result.repeated_keys, shared_reports(spark), "load_panel_repeated_keys")
    return panel_source.loaded_rows_report(result.panel, SPEC)


# ---------------------------------------------------------------- profiling

def table_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.table_health(_ctx(spark, base_dir).raw)


def describe_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_all(_ctx(spark, base_dir).raw, exclude=(SPEC.loaded_col,))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(_ctx(spark, base_dir).raw)


def threshold_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.threshold_violations(_ctx(spark, base_dir).raw, PANEL_RANGE_RULES)


def near_zero_minima(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.near_zero_minima(_ctx(spark, base_dir).raw)


def zero_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.zero_counts(_ctx(spark, base_dir).raw)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column over the cohort's feature-month rows."""
    c = _ctx(spark, base_dir)
    return profile.null_counts(c.feature_rows.select(*SPEC.columns))


def approx_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_describe(_ctx(spark, base_dir).raw)


def approx_distinct_clients_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return (c.panel.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"),
                                       F.approx_count_distinct(ID, 0.01).alias("clients_approx"))
            .select(strict_date(MONTH).alias("month"), "rows", "clients_approx"))


def cohort_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts along cohort selection, as (metric, bucket, n) rows, all from one table with a row per client."""
    c = _ctx(spark, base_dir)
    clients, member = cohort.client_summary(c.panel, c.windows, SPEC), cohort.is_member(SPEC)

    def count(metric: str, n, bucket=F.lit(None)):
        return F.struct(F.lit(metric).alias("metric"), bucket.cast("string").alias("bucket"), n.cast("bigint").alias("n"))

    counts = [count("rows_per_client", F.lit(1), F.col("rows")),
              count("complete_clients", F.col("rows") == SPEC.history_months), count("eligible_clients", F.col("eligible")),
              count("cohort_clients", member), F.when(member, count("cohort_by_label", F.lit(1), F.col(Y).cast("int")))]
    for i, month in enumerate(c.windows.feature_months):
        rows = F.col("feature_rows")[i]
        counts.append(F.when(member & (rows > 0), count("feature_rows_by_month", rows, F.lit(month))))
    return clients.select(F.inline(F.array_compact(F.array(*counts)))).groupBy("metric", "bucket").agg(F.sum("n").alias("n"))


def nonzero_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort feature rows where savings transactions, operations and card payments
    are all non-zero (a null passes, as an unknown is not a zero)."""
    c = _ctx(spark, base_dir)
    cols = ["SavingAccount_Transactions_Transactions", "Operations_total", "CreditCard_Payment_total"]
    rows = derive.with_channel_totals(c.feature_rows).select(ID, *cols)
    cond = F.lit(True)
    for x in cols:
        cond = cond & F.coalesce(F.col(x) != 0, F.lit(True))
    return rows.filter(cond)


def null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return c.feature_rows.filter(F.col("SavingAccount_Balance_Average").isNull()).select(
        ID, MONTH, "SavingAccount_Balance_FirstDate", "SavingAccount_Balance_LastDate")


# ---------------------------------------------------------------- cohort

def period_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.period_windows(_ctx(spark, base_dir).panel, SPEC)


def complete_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.complete_history(_ctx(spark, base_dir).panel, SPEC)


def eligible_at_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return cohort.eligible_at_cutoff(c.panel, c.windows, SPEC)


def distinct_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return cohort.distinct_labels(c.panel, c.windows, SPEC)


def cohort_with_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ctx(spark, base_dir).cohort


def restrict_to_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-month rows of cohort clients (all columns kept for later jobs); the
    report shows id, Month, load time and label."""
    return _ctx(spark, base_dir).feature_rows.select(ID, MONTH, SPEC.loaded_col, Y)


def months_with_operations(rows: DataFrame) -> DataFrame:
    """Per client: feature months whose operations total is non-null and non-zero."""
    ops = derive.channel_total_columns()["Operations_total"]
    return rows.groupBy(ID).agg(F.count_if(ops.isNotNull() & (ops != 0)).cast("int").alias("ops_months"))


def months_with_operations_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among cohort clients with a label: target rate by number of feature months with an operation."""
    c = _ctx(spark, base_dir)
    per_client = c.cohort.filter(F.col(Y).isNotNull()).join(months_with_operations(c.feature_rows), ID, "left") \
        .withColumn("ops_months", F.coalesce("ops_months", F.lit(0)))
    agg = per_client.groupBy("ops_months").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col(Y) == 1).alias("positives"))
    return agg.withColumn("target_pct", round_half_even(F.lit(100.0) * F.col("positives") / F.col("clients"), 3))


# ---------------------------------------------------------------- cleaning

def region_from_label_month(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return c.with_region(c.feature_rows).select(ID, MONTH, "Region")


def card_product_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card product of every cohort feature row with the rule it comes from; rows per rule are stored as a report."""
    c = _ctx(spark, base_dir)
    path = new_work_path(spark, "card_products")
    c.card_fill(c.feature_rows).rows.select(ID, MONTH, "CreditCard_Product", "rule").write.parquet(path)
    rows = spark.read.parquet(path)
    write_report(rows.groupBy("rule").count(), shared_reports(spark), "card_product_rule_counts")
    return rows


def card_product_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return c.card_fill(c.feature_rows).rule_counts


def fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return clean.fill_average_balance(c.feature_rows, SPEC).select(ID, MONTH, "SavingAccount_Balance_Average")


def encode_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return clean.encode_flags(c.raw, SPEC).select(ID, MONTH, *SPEC.flags)


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of every raw row; how many values of each column are no dates is stored as a report."""
    parsed = clean.parse_dates(_ctx(spark, base_dir).raw, SPEC)
    write_report(parsed.unparsable, shared_reports(spark), "parse_date_failures")
    return parsed.rows


def parse_date_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.parse_dates(_ctx(spark, base_dir).raw, SPEC).unparsable


def product_date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    return clean.product_date_features(c.cutoff_rows, c.windows, SPEC).select(
        ID, "Days_between_first_and_last_product", "Recency_in_days")


# ---------------------------------------------------------------- monthly features

def _all_rows_with(spark: SparkSession, base_dir: str, columns: dict) -> DataFrame:
    raw = panel_source.clean_doubles(_ctx(spark, base_dir).raw, SPEC)
    return raw.select(ID, MONTH, *[v.alias(k) for k, v in columns.items()])


def channel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_with(spark, base_dir, derive.channel_total_columns())


def safe_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_with(spark, base_dir, derive.day_ratio_columns())


def balance_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_with(spark, base_dir, derive.balance_change_columns())


def product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_with(spark, base_dir, derive.product_count_columns(SPEC))


def operations_channel_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = panel_source.clean_doubles(_ctx(spark, base_dir).raw, SPEC)
    shares = derive.operation_share_columns()
    return derive.with_channel_totals(raw).select(ID, MONTH, *[v.alias(k) for k, v in shares.items()])


def share_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly percentage feature: filled cohort feature rows, and those clearly below 0 or above 100."""
    shares = derive.share_feature_columns()
    rows = derive.with_channel_totals(_ctx(spark, base_dir).feature_rows).select(*[v.alias(k) for k, v in shares.items()])
    counts = rows.agg(*[F.struct(F.count(k).alias("filled"), F.count_if(F.col(k) < -1e-9).alias("below_0"),
                                 F.count_if(F.col(k) > 100 + 1e-9).alias("above_100")).alias(k) for k in shares])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k)["filled"].alias("filled"),
                                                     F.col(k)["below_0"].alias("below_0"), F.col(k)["above_100"].alias("above_100")) for k in shares])))


def share_features(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = panel_source.clean_doubles(_ctx(spark, base_dir).raw, SPEC)
    shares = derive.share_feature_columns()
    return derive.with_channel_totals(raw).select(ID, MONTH, *[v.alias(k) for k, v in shares.items()])


def monthly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 93 monthly features of every cohort feature row."""
    c = _ctx(spark, base_dir)
    rows = derive.with_monthly_features(c.feature_rows, SPEC)
    return rows.select(ID, MONTH, *derive.monthly_feature_names(SPEC))


def range_binning(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    rules = encode.read_bin_rules(c.table("bin_rules"))
    return encode.range_binning(c.raw, rules, [ID, MONTH])


def bin_target_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _ctx(spark, base_dir)
    rules = encode.read_bin_rules(c.table("bin_rules"))
    rows = c.cutoff_rows.drop(Y).join(c.cohort, ID).filter(F.col(Y).isNotNull())
    binned = encode.range_binning(rows, rules, [ID, Y])
    agg = binned.groupBy("rule_set", "bin").agg(F.count(F.lit(1)).alias("clients"),
                                               F.count_if(F.col(Y) == 1).alias("positives"))
    return agg.withColumn("target_pct", round_half_even(F.lit(100.0) * F.col("positives") / F.col("clients"), 3))


# ---------------------------------------------------------------- snapshot and target rates

def _snapshot_categories(c: PanelContext) -> DataFrame:
    """Cohort cutoff rows with Region and card product as the lookups give them, plus Target."""
    rows = c.card_fill(c.with_region(c.cutoff_rows)).rows
    return rows.drop(Y).join(c.cohort, ID, "inner")


def snapshot_rates(c: PanelContext) -> DataFrame:
    return encode.target_rates(_snapshot_categories(c), list(SPEC.categories), Y)


def target_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_rates(_ctx(spark, base_dir)).select("variable", "category", "positives", "negatives", "target_pct")


def identity_snapshot(c: PanelContext, rates: DataFrame | None = None) -> DataFrame:
    """Labelled cutoff rows: target-rate-encoded categories, product tenure and
    recency, encoded flags, Target. Rates are fitted on these rows unless given."""
    rows = _snapshot_categories(c)
    rows = clean.product_date_features(clean.encode_flags(rows, SPEC), c.windows, SPEC)
    cats = list(SPEC.categories)
    if rates is None:
        rates = encode.target_rates(rows, cats, Y)
    rows = encode.apply_target_rates(rows, rates, cats, replace=True)
    return rows.select(ID, *[F.col(x).cast("double").alias(x) for x in cats],
                       "Days_between_first_and_last_product", "Recency_in_days", *SPEC.flags, Y)


def identity_snapshot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity_snapshot(_ctx(spark, base_dir))


def target_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates fitted on the cutoff snapshot, applied to every cohort feature row.

    The rows with their looked-up categories are written once; both steps start from them."""
    c = _ctx(spark, base_dir)
    path = new_work_path(spark, "categories")
    c.card_fill(c.with_region(c.feature_rows)).rows.select(ID, MONTH, *SPEC.categories).write.parquet(path)
    rows = spark.read.parquet(path)
    snapshot = rows.filter(F.col(MONTH) == F.lit(c.windows.cutoff)).join(c.cohort, ID)
    rates = encode.target_rates(snapshot, list(SPEC.categories), Y)
    rows = encode.apply_target_rates(rows, rates, list(SPEC.categories), suffix="_te")
    return rows.select(ID, MONTH, *[f"{x}_te" for x in SPEC.categories])


# ---------------------------------------------------------------- ordering

def sort_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every panel row in its client's history, ordered by Month.

    Positions come from a range-partitioned running count, so a client holding a
    large share of all rows is split over many tasks."""
    c = _ctx(spark, base_dir)
    return ordering.row_positions(c.panel.select(ID, MONTH), [ID], [MONTH], "seq").select(
        ID, MONTH, F.col("seq").cast("int").alias("seq"))


# ---------------------------------------------------------------- aggregates

def raw_measure_rows(c: PanelContext) -> DataFrame:
    return c.feature_rows.select(ID, MONTH, *SPEC.measures)


def entity_aggregates_long(c: PanelContext) -> DataFrame:
    return aggregate.entity_aggregates(raw_measure_rows(c), SPEC.measures, SPEC.monetary_measures, ID, MONTH, dealt=True)


def entity_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    long = entity_aggregates_long(_ctx(spark, base_dir))
    return long.select(ID, "measure", *aggregate.LONG_STATS)


def entity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_aggregates_long(_ctx(spark, base_dir)).select(ID, "measure", "min", "max", "mean", "sum", "var", "std")


def entity_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_aggregates_long(_ctx(spark, base_dir)).select(ID, "measure", "median")


def entity_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_aggregates_long(_ctx(spark, base_dir)).select(ID, "measure", "first", "last")


def entity_nunique(spark: SparkSession, base_dir: str) -> DataFrame:
    money = SPEC.monetary_measures
    return entity_aggregates_long(_ctx(spark, base_dir)).filter(~F.col("measure").isin(*money)).select(
        ID, "measure", "nunique")


def entity_rounded_nunique(spark: SparkSession, base_dir: str) -> DataFrame:
    money = SPEC.monetary_measures
    return entity_aggregates_long(_ctx(spark, base_dir)).filter(F.col("measure").isin(*money)).select(
        ID, "measure", F.col("nunique").alias("rounded_nunique"))


def entity_count_nonzero(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_aggregates_long(_ctx(spark, base_dir)).select(ID, "measure", "count_nonzero")


def entity_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_aggregates_long(_ctx(spark, base_dir)).select(ID, "measure", "ptp")


def entity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_aggregates_long(_ctx(spark, base_dir)).select(ID, "measure", "diff", "diff_rel", "variacion_porc")


def entity_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cohort client with ``<measure>_<statistic>`` columns of the raw measures."""
    c = _ctx(spark, base_dir)
    return aggregate.entity_feature_table(entity_aggregates_long(c), SPEC.measures, SPEC.monetary_measures, ID)


# ---------------------------------------------------------------- cohort feature matrix

def cohort_matrix_frame(c: PanelContext) -> DataFrame:
    """Wide matrix: id, Target, the 20 cutoff flags (max code at the cutoff) and
    the six-month mean of every raw measure, in table order."""
    cut = F.col(MONTH) == F.lit(c.windows.cutoff)
    agg = c.feature_rows.groupBy(ID).agg(
        *[F.max(F.when(cut, encode_flag(f))).cast("int").alias(f) for f in SPEC.flags],
        *[F.avg(m).alias(f"{m}_mean") for m in SPEC.measures])
    return c.cohort.join(agg, ID, "left").select(ID, Y, *SPEC.flags, *[f"{m}_mean" for m in SPEC.measures])


def matrix_features() -> list[str]:
    return list(SPEC.flags) + [f"{m}_mean" for m in SPEC.measures]


def cohort_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide cohort feature matrix, written and read back, so that the steps of
    a job start from a table rather than the lineage."""
    path = new_work_path(spark, "cohort_feature_matrix")
    cohort_matrix_frame(_ctx(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def cohort_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = cohort_matrix(spark, base_dir)
    return encode.long_features(wide, [ID, Y], matrix_features()).select(ID, "feature", "ordinal", "value", Y)


def _scaled_features(wide: DataFrame, scaled: dict, name: str) -> DataFrame:
    """One row per client and feature, from wide rows that stay where they are."""
    value = lambda f: nan_to_null(F.col(f).cast("double")).alias("value")
    return wide.select(ID, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), value(f), column.alias(name)) for f, column in scaled.items()])))


def min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = cohort_matrix(spark, base_dir)
    return _scaled_features(wide, encode.min_max_columns(wide, matrix_features()), "scaled").select(ID, "feature", "value", "scaled")


def z_score(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = cohort_matrix(spark, base_dir)
    return _scaled_features(wide, encode.z_score_columns(wide, matrix_features()), "z").select(ID, "feature", "z")


# ---------------------------------------------------------------- corrections

def _merge(spark: SparkSession, base_dir: str):
    from ..sources import restatements
    c = _ctx(spark, base_dir)
    corrections = read_restatements(spark, base_dir)
    return restatements.merge_restatements(spark, c.raw, corrections, None, SPEC)


def read_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..sources.restatements import RESTATEMENT_SCHEMA
    return panel_source.read_table(spark, table_path(base_dir, "panel_restatements"), RESTATEMENT_SCHEMA,
                                   "panel_restatements")


def merge_panel_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corrected panel; report the winning correction of every corrected cell."""
    return _merge(spark, base_dir).winners


def restatement_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each correction: applied, superseded, or rejected with the reason."""
    from ..sources import restatements
    c = _ctx(spark, base_dir)
    classified = restatements.classify(c.raw, read_restatements(spark, base_dir), SPEC)
    return restatements.outcomes(classified, restatements.winners(classified, SPEC), SPEC)


def refresh_cohort_after_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients that enter or leave the cohort, or change their label, once the panel is corrected.

    Only corrections of the label and of the eligibility flags can move a client, so no other ones are applied."""
    from ..sources import restatements
    c = _ctx(spark, base_dir)
    deciding = [name.lower() for name in (Y, *SPEC.eligibility_flags)]
    corrections = read_restatements(spark, base_dir).filter(F.lower(F.trim(F.col("column_name"))).isin(deciding))
    cells = restatements.winners(restatements.classify(c.raw, corrections, SPEC), SPEC)
    corrected = panel_source.panel_rows(restatements.apply_winners(c.raw, cells, SPEC), SPEC)
    return cohort.cohort_changes(c.cohort, cohort.cohort_with_labels(corrected, c.windows, SPEC), SPEC)


def cross_sell_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly take-up of every product among the clients who hold another one, from the latest version of each client's month."""
    products = [flag for flag in SPEC.flags if flag not in ("Sex", "Mobile", "Email")]
    rows = _ctx(spark, base_dir).panel.select(ID, MONTH, SPEC.loaded_col, *products)
    return cross_sell.cross_sell_rates(latest_versions(rows, SPEC), products, SPEC)


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability index of every measure in the three months after the feature months, against these."""
    c = _ctx(spark, base_dir)
    rows = c.panel.join(cohort.complete_history(c.panel, SPEC), ID, "left_semi")
    moved = drift.population_stability(rows, SPEC.measures, F.col(MONTH).isin(*c.windows.feature_months),
                                       {month: F.col(MONTH) == month for month in (c.windows.gap, *c.windows.label_months)})
    return moved.select("measure", F.col("period").cast("date").alias("month"), F.col("period_rows").alias("month_rows"), "psi")
