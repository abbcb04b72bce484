"""Exact positions in a global order without a single-task window.

A window with no partition key, or keyed by a binary label or a run name,
puts a whole population in one task. ``running_totals`` instead

1. range-partitions the rows on (group keys, order keys) so every partition
   holds a contiguous, balanced slice of the order, even when one group holds
   most of the rows;
2. takes running sums inside each (partition, group) slice with a window;
3. adds each slice's offset, from a table with one row per (group, slice).

The result is exact; the partition boundaries only affect balance. Callers
collapse ties to one row per distinct value first (with a weight), or add a
unique tiebreak when every row needs its own position.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                   weights: dict[str, Column | str], buckets: int | None = None) -> DataFrame:
    """For each row and weight ``w`` add ``w_before`` (sum of ``w`` over the rows of
    its group strictly before it) and ``w_total`` (sum over the group).

    Rows must be unique on (group, order); ties are the caller's to collapse.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = _buckets(df, buckets)
    wcols = {k: (F.col(v) if isinstance(v, str) else v) for k, v in weights.items()}
    base = df.withColumns({f"_w_{k}": c for k, c in wcols.items()})
    ranged = base.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_exprs) \
        .withColumn("_slice", F.spark_partition_id())
    inside = Window.partitionBy("_slice", *group_cols).orderBy(*order_exprs) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumns({f"_in_{k}": F.coalesce(F.sum(f"_w_{k}").over(inside), F.lit(0))
                                 for k in weights})
    # Range bounds come from sampling, and a recomputed shuffle may sample other
    # rows; both branches below must see one slice assignment, so it is written
    # once to the reliable checkpoint folder.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    slices = ranged.groupBy(*group_cols, "_slice").agg(*[F.sum(f"_w_{k}").alias(f"_s_{k}") for k in weights])
    before_slice = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    slices = slices.select(*group_cols, "_slice", *[
        c for k in weights for c in (
            F.coalesce(F.sum(f"_s_{k}").over(before_slice), F.lit(0)).alias(f"_o_{k}"),
            F.sum(f"_s_{k}").over(whole).alias(f"{k}_total"),
        )])
    out = ranged.join(slices, [*group_cols, "_slice"], "inner")
    out = out.withColumns({f"{k}_before": F.col(f"_o_{k}") + F.col(f"_in_{k}") for k in weights})
    drop = ["_slice"] + [f"_{p}_{k}" for k in weights for p in ("w", "in", "o")]
    return out.drop(*drop)


def value_counts_by_group(df: DataFrame, group_cols: list[str], value_col: str,
                          extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (group, distinct value) with its row count ``n`` (and extra sums)."""
    aggs = [F.count(F.lit(1)).alias("n")] + [c.alias(k) for k, c in (extra or {}).items()]
    return df.groupBy(*group_cols, value_col).agg(*aggs)


def average_ranks(df: DataFrame, group_cols: list[str], value_col: str, buckets: int | None = None) -> DataFrame:
    """Per (group, distinct non-null value): ``n``, ``group_n`` and the average
    1-based ascending rank of its tied rows."""
    counts = value_counts_by_group(df.filter(F.col(value_col).isNotNull()), group_cols, value_col)
    ranked = running_totals(counts, group_cols, [value_col], {"n": "n"}, buckets)
    return ranked.select(*group_cols, value_col, "n", F.col("n_total").alias("group_n"),
                         (F.col("n_before") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias("avg_rank"))


def percentile_rank(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "porc",
                    buckets: int | None = None) -> DataFrame:
    """Adds 100 x average rank / group size; tied values share their average rank.
    Rows with a null value get null."""
    ranks = average_ranks(df, group_cols, value_col, buckets).select(
        *group_cols, value_col, (F.lit(100.0) * F.col("avg_rank") / F.col("group_n")).alias(out_col))
    return df.join(ranks, [*group_cols, value_col], "left")


def row_positions(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str = "seq",
                  buckets: int | None = None) -> DataFrame:
    """1-based position of every row in its group's order; rows tied on the order
    take consecutive positions in no particular order.

    The tiebreak is fixed right at this step so a recomputed partition keeps it.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranked = running_totals(tagged, group_cols, [*order_cols, "_tie"], {"_one": F.lit(1)}, buckets)
    return ranked.withColumn(out_col, (F.col("_one_before") + F.lit(1)).cast("long")).drop(
        "_tie", "_one_before", "_one_total")


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles at position q(n-1) of the sorted non-null values.

    One row per group with ``n`` and an array ``q`` aligned with ``probs``. Only
    the distinct values next to each target position reach the final
    aggregate, so no task holds a whole group.
    """
    counts = value_counts_by_group(df.filter(F.col(value_col).isNotNull()), group_cols, value_col)
    ranked = running_totals(counts, group_cols, [value_col], {"n": "n"}, buckets)
    k = len(probs)
    # Positions q(n-1) in whole numbers: 0.7 x 90 is just below 63 in floating point.
    shares = [Fraction(p).limit_denominator(10**6) for p in probs]
    over = F.array(*[F.lit(s.numerator).cast("long") for s in shares])
    under = F.array(*[F.lit(s.denominator).cast("long") for s in shares])
    # 0-based positions held by this distinct value: [n_before, n_before + n - 1].
    lo, hi = F.col("n_before"), F.col("n_before") + F.col("n") - F.lit(1)

    def pos(i: Column) -> tuple[Column, Column, Column]:
        """Position before, position after, and how far it lies between the two."""
        scaled, unit = over[i] * (F.col("n_total") - F.lit(1)), under[i]
        rest = F.pmod(scaled, unit)
        below = ((scaled - rest) / unit).cast("long")
        return below, below + (rest > 0).cast("long"), rest / unit

    hits = ranked.select(
        *group_cols, value_col, F.col("n_total"),
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: (
            pos(i)[0].between(lo, hi) | pos(i)[1].between(lo, hi)))).alias("_k"),
        lo.alias("_lo"), hi.alias("_hi"))
    below, above, frac = pos(F.col("_k"))
    hits = hits.select(*group_cols, "_k", "n_total",
                       F.when(below.between(F.col("_lo"), F.col("_hi")), F.col(value_col)).alias("_a"),
                       F.when(above.between(F.col("_lo"), F.col("_hi")), F.col(value_col)).alias("_b"),
                       frac.alias("_frac"))
    per_k = hits.groupBy(*group_cols, "_k").agg(
        F.first("n_total").alias("n"), F.max("_a").alias("_a"), F.max("_b").alias("_b"), F.first("_frac").alias("_frac"))
    per_k = per_k.withColumn("_q", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac"))
    return per_k.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("_k", "_q"))), lambda s: s["_q"]).alias("q"))
