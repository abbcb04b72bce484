"""How far the distribution of each measure has moved from a baseline period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordering

#: Smallest share that a bin counts as, so that an empty one keeps the index finite.
LEAST_SHARE = 0.0001


def population_stability(rows: DataFrame, measures: list[str], baseline: Column, periods: dict[str, Column]) -> DataFrame:
    """Population stability index per measure and period: (measure, period, period_rows, psi).

    ``baseline`` and each of ``periods`` say which rows belong to them. Bins
    are the baseline's tenths, with nulls in one of their own; tenths that end
    at the same value are one bin. Periods without rows are left out.

    Values are counted once per measure, for all periods together; whatever
    follows works on these counts.
    """
    tenths, names = range(1, 10), list(periods)
    conditions = {"_base": baseline} | {f"_p{i}": periods[name] for i, name in enumerate(names)}
    long = rows.select(*[F.coalesce(c, F.lit(False)).cast("int").alias(k) for k, c in conditions.items()],
                       F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))
    counts = long.groupBy("measure", "value").agg(*[F.sum(k).alias(k) for k in conditions])
    known = F.when(F.col("value").isNotNull(), F.col("_base")).otherwise(0)
    ranked = ordering.running_totals(counts, ["measure"], ["value"], {"known": known})
    reached = (F.col("known_before") + F.col("_base")) * 10
    # One row per measure: small, however many rows there are.
    edges = ranked.filter(F.col("value").isNotNull() & (F.col("_base") > 0)).groupBy("measure").agg(F.array_distinct(F.array(*[
        F.min(F.when(reached >= F.col("known_total") * k, F.col("value"))) for k in tenths])).alias("edges"))
    value_bin = F.when(F.col("value").isNull(), -1).otherwise(
        F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("value"))))
    bins = ranked.join(F.broadcast(edges), "measure", "left").groupBy("measure", value_bin.alias("bin")).agg(
        *[F.sum(k).alias(k) for k in conditions])
    totals = bins.groupBy("measure").agg(*[F.sum(k).alias(f"{k}_rows") for k in conditions])
    shares = bins.join(F.broadcast(totals), "measure").select("measure", "_base", "_base_rows", F.inline(F.array(*[
        F.struct(F.lit(name).alias("period"), F.col(f"_p{i}").alias("n"), F.col(f"_p{i}_rows").alias("period_rows"))
        for i, name in enumerate(names)]))).filter(F.col("period_rows") > 0)
    p = F.greatest(F.try_divide("_base", "_base_rows"), F.lit(LEAST_SHARE))
    q = F.greatest(F.col("n") / F.col("period_rows"), F.lit(LEAST_SHARE))
    return shares.groupBy("measure", "period", "period_rows").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
