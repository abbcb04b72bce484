"""Sampling: stratified split, stratified folds and minority oversampling.

Membership is decided by hashing (seed, id), so it does not depend on how
the data is partitioned or ordered; exact class quotas come from
distributed running positions within each class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ordering


def _hash_order(seed: int, id_col: str, salt: str = "") -> F.Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(id_col))


def split_quotas(class_sizes: dict, test_tenths: int = 3) -> dict:
    """Largest-remainder test counts per class: they add up to ceil(share x n) and
    each differs from share x n_c by less than one. Integer arithmetic throughout."""
    n = sum(class_sizes.values())
    total = (test_tenths * n + 9) // 10
    base = {c: (test_tenths * k) // 10 for c, k in class_sizes.items()}
    rest = total - sum(base.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-((test_tenths * class_sizes[c]) % 10), str(c)))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base


def stratified_split(clients: DataFrame, id_col: str = "client_id", label: str = "Target", seed: int = 42,
                     test_tenths: int = 3) -> DataFrame:
    """Adds ``sample`` = 'test' or 'train'. Class sizes (one row per class) are the
    only thing collected."""
    sizes = {r[label]: r["count"] for r in clients.groupBy(label).count().collect()}
    quotas = split_quotas(sizes, test_tenths)
    ranked = ordering.running_totals(clients.withColumn("_h", _hash_order(seed, id_col, "split")), [label],
                                     ["_h", id_col], {"_one": F.lit(1)})
    quota = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn("sample", F.when(F.col("_one_before") < quota, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_h", "_one_before", "_one_total")


def stratified_folds(clients: DataFrame, k: int = 3, id_col: str = "client_id", label: str = "Target",
                     seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = ordering.running_totals(clients.withColumn("_h", _hash_order(seed, id_col, "fold")), [label],
                                     ["_h", id_col], {"_one": F.lit(1)})
    return ranked.withColumn("fold", F.pmod(F.col("_one_before"), F.lit(k)).cast("int")).drop(
        "_h", "_one_before", "_one_total")


def oversample_minority(rows: DataFrame, id_col: str = "client_id", month_col: str = "Month",
                        label: str = "Target") -> DataFrame:
    """All rows, plus one copy of every positive row under a new id.

    With M the largest id, copies ordered by (id, month) of the original get
    M+1, M+2, ...; the only value collected is M."""
    top = rows.agg(F.max(id_col).alias("m")).first()["m"]
    copies = rows.filter(F.col(label) == 1)
    numbered = ordering.row_positions(copies, [], [id_col, month_col], "_pos")
    copies = numbered.select(*[F.col(c) for c in rows.columns],
                             (F.lit(top) + F.col("_pos")).cast("long").alias("_new_id"))
    base = rows.withColumns({"source_client_id": F.col(id_col), "is_copy": F.lit(False)})
    copies = copies.withColumns({"source_client_id": F.col(id_col), "is_copy": F.lit(True)}) \
        .withColumn(id_col, F.col("_new_id")).drop("_new_id")
    return base.unionByName(copies)
