"""Structured Streaming jobs: panel ingest, correction upserts, score and quality monitors.

Each job reads its source folder as a file stream with the declared schema,
keeps its progress in a checkpoint folder and writes through
``foreachBatch`` in a way that is idempotent per micro-batch, so a stop and
a restart on the same checkpoint neither lose nor repeat rows, and the final
table does not depend on how files were split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import ISO_DATE_PATTERN, strict_date
from ..operators.profile import violation_flag
from ..sources import restatements as rs
from ..sources.panel import clean_doubles, loaded_rows_report, month_problem
from ..spec import DEFAULT_SPEC, PANEL_RANGE_RULES, PanelSpec
from .tables import BucketedTable, path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def schema_of(declared: list[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in declared))


def file_stream(spark: SparkSession, folder: str, declared: list[tuple[str, str]], glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(declared))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass
class StreamPaths:
    checkpoint: str
    table: str
    quarantine: str


def _run(query_writer, checkpoint: str, available_now: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


# ---------------------------------------------------------------- panel ingest

def latest_versions(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (client, Month): the rows with the greatest load time, exact copies once.

    The maximum is an aggregate joined back rather than a window, so a key with
    a huge number of rows is combined map-side instead of sorted in one task."""
    key = [spec.id_col, spec.month_col]
    newest = rows.groupBy(*key).agg(F.max(spec.loaded_col).alias("_newest"))
    return (rows.join(newest, key, "inner").filter(F.col(spec.loaded_col) == F.col("_newest"))
            .drop("_newest").dropDuplicates())


def ingest_panel_stream(spark: SparkSession, source_folder: str, paths: StreamPaths, glob: str | None = None,
                        files_per_batch: int | None = None, spec: PanelSpec = DEFAULT_SPEC,
                        available_now: bool = True):
    """Upsert arriving extract files into the panel table keyed by (client, Month)."""
    stream = file_stream(spark, source_folder, list(spec.schema), glob, files_per_batch)
    table = BucketedTable(spark, paths.table, [spec.id_col, spec.month_col], lead=[spec.month_col])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_problem", month_problem(spec))
        (tagged.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
         .write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}"))
        good = clean_doubles(tagged.filter(F.col("_problem").isNull()).drop("_problem"), spec)
        good = good.withColumn(spec.month_col, strict_date(spec.month_col))
        table.upsert(good, lambda rows: latest_versions(rows, spec), batch_id)

    return _run(stream.writeStream.foreachBatch(on_batch), paths.checkpoint, available_now)


def ingested_panel(spark: SparkSession, paths: StreamPaths, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    table = spark.read.parquet(paths.table).drop("_bucket")
    return loaded_rows_report(table, spec)


# ---------------------------------------------------------------- correction upserts

def upsert_restatement_stream(spark: SparkSession, source_folder: str, panel: DataFrame, paths: StreamPaths,
                              glob: str | None = None, files_per_batch: int | None = None,
                              spec: PanelSpec = DEFAULT_SPEC, available_now: bool = True):
    """Keep the winning correction per cell as corrections arrive, and apply the
    winners of touched buckets to the panel table.

    ``panel`` is the target extract; it is copied into the panel table once."""
    key = [spec.id_col, spec.month_col]
    cells = BucketedTable(spark, paths.table + "/cells", key)
    target = BucketedTable(spark, paths.table + "/panel", key)
    if not path_exists(spark, f"{target.path}/_SUCCESS"):  # also after a stop during the first copy
        target.initialise(panel)
    keys = panel.select(*key).distinct()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = rs.classify(keys, batch, spec)
        (classified.filter(F.col("rejected").isNotNull()).drop("_col", "_type")
         .write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}"))
        usable = classified.filter(F.col("rejected").isNull()).select(
            *key, F.col("_col").alias("column_name"), "restatement_id", "restated_at", "new_value")
        if usable.isEmpty():
            return

        def best(rows: DataFrame) -> DataFrame:
            w = rows.groupBy(*key, "column_name", "_bucket").agg(
                F.max(F.struct("restated_at", "restatement_id", "new_value")).alias("_w"))
            return w.select(*key, "column_name", F.col("_w.restatement_id").alias("restatement_id"),
                            F.col("_w.restated_at").alias("restated_at"), F.col("_w.new_value").alias("new_value"),
                            "_bucket")

        cells.upsert(usable, best, batch_id)
        touched = [r["_bucket"] for r in cells.tag(usable).select("_bucket").distinct().collect()]
        winners_now = cells.read().filter(F.col("_bucket").isin(*touched)).drop("_bucket")
        current = target.read().filter(F.col("_bucket").isin(*touched)).drop("_bucket")
        staging = f"{target.path}_staging/batch={batch_id}"
        if not target.swap_in(staging):
            target.tag(rs.apply_winners(current, winners_now, spec)).write.mode("overwrite").parquet(staging)
            target.swap_in(staging)

    stream = file_stream(spark, source_folder, rs.RESTATEMENT_SCHEMA, glob, files_per_batch)
    return _run(stream.writeStream.foreachBatch(on_batch), paths.checkpoint, available_now)


def upserted_cells(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Winning correction per cell; no rows if no correction was usable."""
    if not path_exists(spark, paths.table + "/cells"):
        return spark.createDataFrame([], "client_id bigint, Month string, column_name string, restatement_id bigint, "
                                         "restated_at timestamp, new_value string")
    return spark.read.parquet(paths.table + "/cells").drop("_bucket")


# ---------------------------------------------------------------- score monitor

SCORE_DECLARED = [("run_id", "string"), ("sample", "string"), ("client_id", "bigint"), ("score", "double"),
                  ("outcome", "double"), ("scored_at", "timestamp")]


def monitor_score_stream(spark: SparkSession, source_folder: str, paths: StreamPaths, glob: str | None = None,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Running clients, scored, positives and mean score per run and sample.

    Redelivered copies are dropped by the streaming deduplication state (kept in
    RocksDB when the session does not choose another store); the aggregate is
    rewritten whole at every trigger, which makes each batch idempotent."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = file_stream(spark, source_folder, SCORE_DECLARED, glob, files_per_batch)
    agg = (stream.dropDuplicates(["run_id", "client_id"])
           .groupBy("run_id", "sample")
           .agg(F.count(F.lit(1)).alias("clients"), F.count("score").alias("scored"),
                F.count_if(F.col("outcome") == 1).alias("positives"), F.avg("score").alias("mean_score")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.table)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(on_batch), paths.checkpoint, available_now)


# ---------------------------------------------------------------- panel quality monitor

def monitor_panel_quality_stream(spark: SparkSession, source_folder: str, paths: StreamPaths,
                                 glob: str | None = None, files_per_batch: int | None = None,
                                 spec: PanelSpec = DEFAULT_SPEC, available_now: bool = True):
    """Per micro-batch, counts per (month, client) are written under the batch id
    (overwritten if the batch is retried); the report adds the batches up."""
    stream = file_stream(spark, source_folder, list(spec.schema), glob, files_per_batch)
    month_ok = F.col(spec.month_col).rlike(ISO_DATE_PATTERN) & strict_date(spec.month_col).isNotNull()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = clean_doubles(batch, spec).select(
            F.when(month_ok, strict_date(spec.month_col)).alias("month"), F.col(spec.id_col).alias("client_id"),
            violation_flag(PANEL_RANGE_RULES).alias("_v"))
        (rows.groupBy("month", "client_id").agg(F.count(F.lit(1)).alias("rows"),
                                                F.count_if("_v").alias("violations"))
         .write.mode("overwrite").parquet(f"{paths.table}/batch={batch_id}"))

    return _run(stream.writeStream.foreachBatch(on_batch), paths.checkpoint, available_now)


def panel_quality_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    log = spark.read.parquet(paths.table)
    per = log.groupBy("month").agg(F.sum("rows").alias("rows"), F.count_distinct("client_id").alias("clients"),
                                   F.sum("violations").alias("violations"))
    return per.select("month", F.col("rows").cast("long"), F.col("clients").cast("long"),
                      F.when(F.col("month").isNotNull(), F.col("violations")).cast("long").alias("violations"))
