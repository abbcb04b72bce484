"""Fitted column transforms: target rates, scaling and range binning.

Each transform has a fit step (one aggregation whose size depends on the
number of features or categories, not on the rows) and an apply step (a
join or a projection), so statistics can be learnt on training rows only.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, round_half_even
from .lookup import MAP_VALUES, value_map


def target_rates(rows: DataFrame, variables: list[str], label: str = "Target") -> DataFrame:
    """Per variable and non-null category: positives, negatives and
    100 x positives / (positives + negatives), rounded half-even to 3 decimals.
    Rows with a null label are left out."""
    long = rows.filter(F.col(label).isNotNull()).select(
        F.col(label).alias("_y"),
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("category"))
                           for v in variables])))
    agg = (long.filter(F.col("category").isNotNull()).groupBy("variable", "category")
           .agg(F.count_if(F.col("_y") == 1).alias("positives"), F.count_if(F.col("_y") == 0).alias("negatives")))
    den = F.col("positives") + F.col("negatives")
    return agg.withColumn("target_pct", F.when(den > 0, round_half_even(
        F.lit(100.0) * F.col("positives") / den, 3)))


def apply_target_rates(rows: DataFrame, rates: DataFrame, variables: list[str],
                       suffix: str = "_te", replace: bool = False) -> DataFrame:
    """Look each variable's value up in the fitted rates; unseen or null values give null.

    Rates of a few categories become constant maps, so the rows are not joined at all; larger ones are joined."""
    few = rates.filter(F.col("variable").isin(*variables)).select("variable", "category", "target_pct").limit(MAP_VALUES + 1).collect()
    out = rows
    for v in variables:
        name = v if replace else f"{v}{suffix}"
        if len(few) <= MAP_VALUES:
            rate = F.try_element_at(value_map({r.category: r.target_pct for r in few if r.variable == v}), F.col(v).cast("string"))
            out = (out.withColumn("_rate", rate).drop(name) if replace else out.withColumn("_rate", rate)).withColumnRenamed("_rate", name)
            continue
        r = rates.filter(F.col("variable") == v).select(
            F.col("category").alias(f"_cat_{v}"), F.col("target_pct").alias(f"_rate_{v}"))
        out = out.join(r, F.col(v).cast("string") == F.col(f"_cat_{v}"), "left").drop(f"_cat_{v}")
        if replace:
            out = out.drop(v)
        out = out.withColumnRenamed(f"_rate_{v}", name)
    return out


def long_features(wide: DataFrame, id_cols: list[str], features: list[str]) -> DataFrame:
    """(ids..., feature, ordinal, value) with one row per entity and feature."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("ordinal"),
                             nan_to_null(F.col(f).cast("double")).alias("value"))
                    for i, f in enumerate(features)])
    return wide.select(*id_cols, F.inline(arr))


def min_max_columns(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Min-max scaled versions of wide columns, fitted in one aggregation whose
    single row is collected (its size is the number of columns)."""
    return _scaled(df, columns, F.min, lambda x: F.max(x) - F.min(x))


def z_score_columns(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """(x - mean) / population std of wide columns, fitted in the same way."""
    return _scaled(df, columns, F.avg, F.stddev_pop)


def _scaled(df: DataFrame, columns: list[str], centre: Callable[[Column], Column], spread: Callable[[Column], Column]) -> dict[str, Column]:
    """(x - centre) / spread; a constant column gives 0, null stays null."""
    value = lambda x: nan_to_null(F.col(x).cast("double"))
    found = df.agg(F.array(*[centre(value(x)) for x in columns]), F.array(*[spread(value(x)) for x in columns])).first()
    out = {}
    for x, at, size in zip(columns, *found):
        if at is None:
            out[x] = F.lit(None).cast("double")
        elif size == 0:
            out[x] = F.when(value(x).isNotNull(), F.lit(0.0))
        else:
            out[x] = (value(x) - F.lit(at)) / F.lit(size)
    return out


def read_bin_rules(rules: DataFrame) -> dict[str, dict]:
    """Collect the range-binning configuration (a table of fixed size): per rule set
    its column, ranges in range order and default."""
    sets: dict[str, dict] = {}
    for r in rules.orderBy("rule_set", "range_no").toLocalIterator():
        s = sets.setdefault(r["rule_set"], {"column": r["column_name"], "ranges": [], "default": r["default_value"]})
        s["ranges"].append((r["lo"], r["hi"], r["bin_value"]))
    return sets


def bin_table(ranges: list[tuple[float, float, float]], default: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted range bounds, and the bin of every cell between and on them: cell 2i lies
    before bound i, cell 2i + 1 is the bound itself. The first range that holds a cell wins."""
    bounds = np.unique([x for lo, hi, _ in ranges for x in (lo, hi)])
    starts = defaultdict(list)
    for order, (lo, hi, _) in enumerate(ranges):
        if lo <= hi:
            starts[2 * int(np.searchsorted(bounds, lo)) + 1].append((order, 2 * int(np.searchsorted(bounds, hi)) + 1))
    bins = np.full(2 * len(bounds) + 1, np.nan if default is None else default)
    holding: list[tuple[int, int]] = []
    for cell in range(len(bins)):
        for found in starts.get(cell, ()):
            heapq.heappush(holding, found)
        while holding and holding[0][1] < cell:
            heapq.heappop(holding)
        if holding:
            bins[cell] = ranges[holding[0][0]][2]
    return bounds, bins


def bin_column(value: Column, ranges: list[tuple[float, float, float]], default: float) -> Column:
    """First range with lo <= value <= hi wins; null, NaN and gaps take the default."""
    expr = None
    for lo, hi, b in ranges:
        cond = value.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    base = F.lit(default).cast("double")
    return base if expr is None else expr.otherwise(base)


def range_binning(rows: DataFrame, rule_sets: dict[str, dict], keep: list[str]) -> DataFrame:
    """One output row per input row and rule set: kept columns, rule_set, value, bin.

    Bins are looked up in sorted bounds, so the plan is the same for any number of rules."""
    tables = rows.sparkSession.sparkContext.broadcast(
        {name: (*bin_table(s["ranges"], s["default"]), s["default"]) for name, s in rule_sets.items()})

    @F.arrow_udf("double")
    def bin_of(names: pa.Array, values: pa.Array) -> pa.Array:
        names, x = np.asarray(names.to_pylist(), object), values.to_numpy(zero_copy_only=False).astype("float64")
        out = np.full(len(x), np.nan)
        for name, (bounds, bins, default) in tables.value.items():
            mine = np.flatnonzero(names == name)
            at = np.searchsorted(bounds, x[mine])
            on = np.zeros(len(mine), bool)
            inside = at < len(bounds)
            on[inside] = bounds[at[inside]] == x[mine][inside]
            out[mine] = np.where(np.isnan(x[mine]), np.nan if default is None else default, bins[2 * at.clip(0, len(bounds)) + on])
        return pa.array(out, from_pandas=True)

    parts = [F.struct(F.lit(name).alias("rule_set"), nan_to_null(F.col(s["column"]).cast("double")).alias("value"))
             for name, s in rule_sets.items()]
    return rows.select(*keep, F.inline(F.array(*parts))).withColumn("bin", bin_of("rule_set", "value"))
