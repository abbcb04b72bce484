"""Reading and validating the monthly panel.

``read_table`` reads any input table and checks it against a declared
schema: a missing column or a column of another type fails the read rather
than being coerced. ``panel_rows`` is the clean view every cohort job starts
from: rows whose Month is exactly a ``yyyy-MM-dd`` date, with NaN in double
columns turned into null. ``load_panel`` is the batch job that writes that
clean table and quarantines the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import ISO_DATE_PATTERN, nan_to_null, strict_date
from ..session import new_work_path
from ..spec import DEFAULT_SPEC, PanelSpec


class SchemaMismatch(ValueError):
    """The table does not carry the declared columns and types."""


def check_schema(schema: StructType, declared: list[tuple[str, str]], table: str = "table") -> None:
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    problems = []
    for name, typ in declared:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != typ:
            problems.append(f"column {name} is {actual[name]}, declared {typ}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: list[tuple[str, str]] | None = None,
               table: str = "table") -> DataFrame:
    df = spark.read.parquet(path)
    if declared is not None:
        check_schema(df.schema, declared, table)
    return df


def read_panel(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The raw extract, schema-checked, all rows and columns as stored."""
    return read_table(spark, path, list(spec.schema), "client_months")


def clean_doubles(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """NaN becomes null in every double column; nothing else changes."""
    doubles = set(spec.double_columns)
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def month_is_valid(spec: PanelSpec = DEFAULT_SPEC):
    return strict_date(spec.month_col).isNotNull()


def panel_rows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with a well-formed Month (kept as text), NaN as null."""
    return clean_doubles(raw.filter(F.col(spec.month_col).rlike(ISO_DATE_PATTERN) & month_is_valid(spec)), spec)


def null_doubles(spec: PanelSpec = DEFAULT_SPEC):
    """Number of double columns that are null in the row."""
    return sum(F.col(c).isNull().cast("int") for c in spec.double_columns).cast("int")


def month_problem(spec: PanelSpec = DEFAULT_SPEC):
    m = F.col(spec.month_col)
    return (
        F.when(m.isNull(), F.lit("month is null"))
        .when(m != F.trim(m), F.lit("month has surrounding spaces"))
        .when(m.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"), F.lit("month has a time part"))
        .when(~m.rlike(ISO_DATE_PATTERN), F.lit("month is not yyyy-MM-dd"))
        .when(strict_date(m).isNull(), F.lit("month is not a calendar date"))
    )


@dataclass
class LoadResult:
    panel: DataFrame          # the written clean table, read back
    quarantine: DataFrame     # rejected rows with their reason
    repeated_keys: DataFrame  # (id, Month) pairs held by more than one kept row
    counts: DataFrame         # rows read, kept and quarantined
    panel_path: str
    quarantine_path: str


def load_panel(spark: SparkSession, source_path: str, out_path: str | None = None,
               spec: PanelSpec = DEFAULT_SPEC) -> LoadResult:
    """Validate the extract and write the clean panel table.

    Kept rows keep their multiplicity; Month becomes a date and NaN becomes
    null. Rows with a malformed Month go to a quarantine table with the reason.
    The rows read, kept and quarantined are counted while the panel is written.
    """
    raw = read_panel(spark, source_path, spec)
    out_path = out_path or new_work_path(spark, "panel")
    quarantine_path = out_path.rstrip("/") + "_quarantine"
    tagged, observed = raw.withColumn("_problem", month_problem(spec)), Observation()
    stages = {"read": F.lit(True), "kept": F.col("_problem").isNull(), "quarantined": F.col("_problem").isNotNull()}
    seen = tagged.observe(observed, *[F.count_if(is_in).alias(stage) for stage, is_in in stages.items()])
    kept = clean_doubles(seen.filter(F.col("_problem").isNull()).drop("_problem"), spec)
    kept = kept.withColumn(spec.month_col, strict_date(spec.month_col))
    kept.write.mode("overwrite").parquet(out_path)
    (tagged.filter(F.col("_problem").isNotNull())
     .withColumnRenamed("_problem", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    panel = spark.read.parquet(out_path)
    repeated = (panel.groupBy(spec.id_col, spec.month_col).count().filter("count > 1")
                .withColumnRenamed("count", "rows"))
    counts = spark.createDataFrame([(stage, observed.get.get(stage, 0)) for stage in stages], "stage string, count bigint")
    return LoadResult(panel, spark.read.parquet(quarantine_path), repeated, counts, out_path, quarantine_path)


def loaded_rows_report(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per written row: id, Month, load time, label and its number of null doubles."""
    return panel.select(
        F.col(spec.id_col).alias("client_id"), F.col(spec.month_col).alias("Month"),
        F.col(spec.loaded_col).alias("loaded_at"), F.col(spec.label_col).alias("Target"),
        null_doubles(spec).alias("null_doubles"),
    )
