"""Profiling and data-quality reports, each a DataFrame.

Every report over many columns is one aggregation (one scan), reshaped to a
row per column afterwards; the number of scans does not grow with the
number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from ..functions.columns import nan_to_null
from .ordering import exact_quantiles


def _rows_from_struct_cols(agg_row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one aggregated row with a struct per column into a row per column."""
    arr = F.array(*[F.struct(F.lit(n).alias("column_name"), *[F.col(f"`{n}`.{f}").alias(f) for f in fields])
                    for n in names])
    return agg_row_df.select(F.inline(arr))


def numeric_columns(df: DataFrame, include_ids: bool = True) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (LongType, DoubleType))]


def table_health(df: DataFrame) -> DataFrame:
    """Per column: type, nulls (NaN counted as null), +-infinity, join-collision
    suffix, and the table's shape repeated on each row."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in fields:
        c = F.col(f"`{f.name}`")
        isnull = c.isNull() | F.isnan(c) if isinstance(f.dataType, DoubleType) else c.isNull()
        inf = (F.count_if(c.isin(float("inf"), float("-inf"))) if isinstance(f.dataType, DoubleType)
               else F.lit(0).cast("long"))
        aggs.append(F.struct(F.count_if(isnull).alias("null_count"), inf.alias("inf_count")).alias(f.name))
    one = df.agg(*aggs)
    meta = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"`{f.name}`.null_count").alias("null_count"),
                              F.col(f"`{f.name}`.inf_count").cast("long").alias("inf_count"))
                     for f in fields])
    return one.select(F.inline(meta), F.col("_n").alias("n_rows")).select(
        "column_name", "data_type", "null_count", "inf_count",
        (F.col("column_name").endswith("_x") | F.col("column_name").endswith("_y")).alias("join_suffix"),
        "n_rows", F.lit(len(fields)).alias("n_columns"))


def _long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v"))
                    for c in cols])
    return df.select(F.inline(arr))


def describe_all(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max for numbers;
    count, distinct values, most frequent value (ties to the smallest) and its
    frequency for text. Quartiles come from exact distributed ranking, not a
    single-buffer percentile."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    nums = [f.name for f in fields if isinstance(f.dataType, (LongType, DoubleType))]
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
    long = _long_numeric(df, nums)
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quarts = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in nums], "column_name string") if nums else None
    numeric = (names.join(moments, "column_name", "left").join(quarts, "column_name", "left")
               .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std",
                       "min", "p25", "p50", "p75", "max",
                       F.lit(None).cast("long").alias("n_distinct"), F.lit(None).cast("string").alias("top"),
                       F.lit(None).cast("long").alias("top_freq"))) if nums else None
    text_long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                             for c in texts]))).filter(F.col("v").isNotNull()) if texts else None
    text = None
    if texts:
        freq = text_long.groupBy("column_name", "v").count()
        per = freq.groupBy("column_name").agg(
            F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
            F.min(F.struct((-F.col("count")).alias("neg"), F.col("v").alias("v"))).alias("_top"))
        tnames = df.sparkSession.createDataFrame([(c,) for c in texts], "column_name string")
        text = tnames.join(per, "column_name", "left").select(
            "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
            F.col("n_distinct").cast("long").alias("n_distinct"),
            F.col("_top.v").alias("top"), (-F.col("_top.neg")).cast("long").alias("top_freq"))
    parts = [p for p in (numeric, text) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Frequency and share of every non-null value of string and bigint columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, LongType))]
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                        for c in columns]))).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "column_name").select(
        "column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share"))


def threshold_violations(df: DataFrame, rules: list[tuple[str, str, float]]) -> DataFrame:
    """Rows strictly below ('lt') or above ('gt') a threshold; null and NaN never violate."""
    aggs = []
    for column, rule, threshold in rules:
        if rule not in ("lt", "gt"):
            raise ValueError(f"unknown rule {rule!r}; use 'lt' or 'gt'")
        c = nan_to_null(F.col(column).cast("double"))
        cond = c < F.lit(threshold) if rule == "lt" else c > F.lit(threshold)
        aggs.append(F.count_if(cond).alias(f"{column}|{rule}"))
    one = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                             F.lit(float(t)).alias("threshold"), F.col(f"`{c}|{r}`").alias("violations"))
                    for c, r, t in rules])
    return one.select(F.inline(arr))


def violation_flag(rules: list[tuple[str, str, float]]):
    """True when a row breaks at least one rule."""
    cond = F.lit(False)
    for column, rule, threshold in rules:
        c = nan_to_null(F.col(column).cast("double"))
        cond = cond | F.coalesce(c < F.lit(threshold) if rule == "lt" else c > F.lit(threshold), F.lit(False))
    return cond


def near_zero_minima(df: DataFrame, low: float = -1.0, high: float = 1.0) -> DataFrame:
    """Numeric columns whose minimum is non-zero and strictly between low and high."""
    cols = numeric_columns(df)
    one = df.agg(*[F.min(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("min_value")) for c in cols])
    return one.select(F.inline(arr)).filter(
        F.col("min_value").isNotNull() & (F.col("min_value") != 0)
        & (F.col("min_value") > low) & (F.col("min_value") < high))


def zero_counts(df: DataFrame) -> DataFrame:
    cols = numeric_columns(df)
    one = df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("zeros")) for c in cols])
    return one.select(F.inline(arr)).filter(F.col("zeros") > 0)


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls (NaN included) per column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = columns or list(fields)
    aggs = []
    for c in columns:
        e = F.col(c).isNull()
        if isinstance(fields[c], DoubleType):
            e = e | F.isnan(F.col(c))
        aggs.append(F.count_if(e).alias(c))
    one = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
    return one.select(F.inline(arr))


def approx_describe(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and mean, approximate quartiles (rank error about 1/accuracy)."""
    cols = numeric_columns(df)
    long = _long_numeric(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
