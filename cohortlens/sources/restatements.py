"""Late single-cell corrections to the panel.

A correction names a panel cell by (client, Month as text, column). It is
usable when the column names a panel column other than the key and load
columns (trimmed, compared case-insensitively), the (client, Month) pair
exists in the panel, and the new value is null or reads as the column's type.
For each cell the usable correction with the latest ``restated_at`` wins,
ties going to the larger id. Applying the winners is idempotent: re-running
on the corrected table changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..spec import DEFAULT_SPEC, PanelSpec

RESTATEMENT_SCHEMA = [("restatement_id", "bigint"), ("client_id", "bigint"), ("Month", "string"),
                      ("column_name", "string"), ("new_value", "string"), ("restated_at", "timestamp"),
                      ("batch_file", "string"), ("reason", "string")]
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def correctable_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    protected = {spec.id_col, spec.month_col, spec.loaded_col}
    return [c for c in spec.columns if c not in protected]


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))])


def parses_as(value: Column, typ: Column) -> Column:
    """Null always parses; doubles need decimal text, bigints integer text in range;
    any text is a string."""
    return (F.when(value.isNull(), F.lit(True))
            .when(typ == "double", value.rlike(DECIMAL_TEXT))
            .when(typ == "bigint", value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull())
            .otherwise(F.lit(True)))


def classify(panel: DataFrame, restatements: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each distinct restatement with its target column (as spelled in the panel)
    and the first rejection reason, null when usable."""
    cols = correctable_columns(spec)
    names = _literal_map({c.lower(): c for c in cols})
    types = _literal_map({c: spec.type_of(c) for c in cols})
    r = restatements.dropDuplicates(["restatement_id"])
    r = r.withColumn("_col", F.try_element_at(names, F.lower(F.trim(F.col("column_name")))))
    r = r.withColumn("_type", F.try_element_at(types, F.col("_col")))
    # Only panel keys that some correction names are looked up, so the distinct
    # runs over the matched keys rather than the whole panel.
    key = [spec.id_col, spec.month_col]
    wanted = r.select(*key).distinct()
    keys = (panel.select(*key).join(wanted, key, "left_semi").distinct()
            .withColumn("_has_row", F.lit(True)))
    r = r.join(keys, key, "left")
    reason = (F.when(F.col("_col").isNull(), F.lit("unknown_column"))
              .when(F.col("_has_row").isNull(), F.lit("no_panel_row"))
              .when(~parses_as(F.col("new_value"), F.col("_type")), F.lit("unparsable_value")))
    return r.withColumn("rejected", reason).drop("_has_row")


def winners(classified: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per corrected cell: the latest usable correction (ties to the larger id)."""
    usable = classified.filter(F.col("rejected").isNull())
    best = usable.groupBy(spec.id_col, spec.month_col, "_col").agg(
        F.max(F.struct("restated_at", "restatement_id", "new_value")).alias("_w"))
    return best.select(spec.id_col, spec.month_col, F.col("_col").alias("column_name"),
                       F.col("_w.restatement_id").alias("restatement_id"),
                       F.col("_w.restated_at").alias("restated_at"), F.col("_w.new_value").alias("new_value"))


def outcomes(classified: DataFrame, cell_winners: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    won = cell_winners.select("restatement_id", F.lit(True).alias("_won"))
    return classified.join(won, "restatement_id", "left").select(
        "restatement_id",
        F.coalesce(F.col("rejected"), F.when(F.col("_won"), F.lit("applied")), F.lit("superseded")).alias("outcome"))


def apply_winners(panel: DataFrame, cell_winners: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row, same multiplicity, with the winning values of its (client, Month).

    Winners are gathered into one map per (client, Month) (bounded by the number
    of columns), so the join has at most one match per panel row; a key holding
    many panel rows is split by the adaptive skew-join handling."""
    updates = cell_winners.groupBy(spec.id_col, spec.month_col).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("_u"))
    joined = panel.join(updates, [spec.id_col, spec.month_col], "left")
    out = []
    for c in panel.columns:
        if c in correctable_columns(spec):
            has = F.coalesce(F.map_contains_key(F.col("_u"), F.lit(c)), F.lit(False))
            out.append(F.when(has, F.col("_u")[c].cast(spec.type_of(c))).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


@dataclass
class MergeResult:
    winners: DataFrame
    outcomes: DataFrame
    quarantine: DataFrame
    panel_path: str


def merge_restatements(spark: SparkSession, panel: DataFrame, restatements: DataFrame, out_path: str | None = None,
                       spec: PanelSpec = DEFAULT_SPEC) -> MergeResult:
    """Write the corrected panel, and beside it every correction with what became of it and the rejected ones with the reason."""
    out_path = out_path or new_work_path(spark, "panel_corrected")
    paths = {name: f"{out_path.rstrip('/')}_{name}" for name in ("corrections", "quarantine")}
    classify(panel, restatements, spec).write.mode("overwrite").parquet(paths["corrections"])
    classified = spark.read.parquet(paths["corrections"])
    cells = winners(classified, spec)
    apply_winners(panel, cells, spec).write.mode("overwrite").parquet(out_path)
    classified.filter(F.col("rejected").isNotNull()).drop("_col", "_type").write.mode("overwrite").parquet(paths["quarantine"])
    return MergeResult(cells, outcomes(classified, cells, spec), spark.read.parquet(paths["quarantine"]), out_path)
