"""Keyed Parquet tables that streaming jobs upsert into, one bucket at a time.

Rows are spread over hash buckets of their key. A micro-batch rewrites only
the buckets it touches: it reads their current rows, resolves them together
with the batch, writes the result to a staging folder of its own and swaps
the buckets in with dynamic partition overwrite. Rewriting a bucket from
its own current content plus the batch is idempotent, so a micro-batch that
is retried after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


def bucket_of(key_cols: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (a staging folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class BucketedTable:
    """``lead`` columns (for example the month) partition the table ahead of the
    hash bucket, so a batch of one month rewrites only that month's buckets."""

    def __init__(self, spark: SparkSession, path: str, key_cols: list[str], buckets: int = 16,
                 lead: list[str] | None = None):
        self.spark, self.path, self.key_cols, self.buckets = spark, path.rstrip("/"), key_cols, buckets
        self.lead = list(lead or [])
        self.partitions = self.lead + [BUCKET]

    def tag(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, bucket_of(self.key_cols, self.buckets))

    def read(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def initialise(self, rows: DataFrame) -> None:
        self.tag(rows).write.mode("overwrite").partitionBy(*self.partitions).parquet(self.path)

    def upsert(self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Replace the touched partitions by ``resolve(their current rows ∪ batch)``."""
        staging = f"{self.path}_staging/batch={batch_id}"
        if self.swap_in(staging):  # an earlier try of this batch stopped while its result was being moved in
            return
        tagged = self.tag(batch)
        # One row per touched partition: at most (lead values x buckets) rows.
        touched = tagged.select(*self.partitions).distinct().collect()
        if not touched:
            return
        current = self.read()
        if current is not None:
            cond = F.lit(True)
            for c in self.partitions:
                cond = cond & F.col(c).isin(*sorted({r[c] for r in touched}))
            current = current.filter(cond)
            merged = current.unionByName(tagged, allowMissingColumns=False)
        else:
            merged = tagged
        resolve(merged).write.mode("overwrite").parquet(staging)
        self.swap_in(staging)

    def swap_in(self, staging: str) -> bool:
        """Replace the partitions that a completely written staging folder holds; false if there is none.

        The folder goes last, so a stop in between is made good by calling this again."""
        if not path_exists(self.spark, f"{staging}/_SUCCESS"):
            return False
        (self.spark.read.parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partitions).parquet(self.path))
        remove_own_path(self.spark, staging)
        return True
