"""From raw documents to training tokens, in stages that each work on what the stage before kept.

run(spark, folder) applies all stages to the documents table of a folder. Each
stage's result is written to the shared working folder and read again, so that
a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import byte_bpe
from cohortlens.llm.decontaminate import find_contamination
from cohortlens.llm.pii import redact
from cohortlens.llm.queries import contaminated
from cohortlens.llm.simhash import near_duplicates
from cohortlens.llm.site_quality import rate_documents
from cohortlens.session import new_work_path, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their text and their site speak for."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return rate_documents(docs, labels, F.col("source"), F.col("lang")).where("quality.good").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    A document is told by its id and text together, so that different texts
    under one id, or without an id, are documents of their own. One without an
    id stays only if no near-duplicate of it has one.
    """
    keyed = docs.withColumn("document_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash")))
    groups = near_duplicates(keyed, "document_key", shingle_words=3, max_bits=3)
    copies = groups.where("document_key > component_id").select("document_key").distinct()
    return keyed.dropDuplicates(["document_key"]).join(copies, "document_key", "left_anti").select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return find_contamination(docs, benchmark).where(~contaminated()).select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encode, _ = byte_bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = docs.select("doc_id", "lang", "source", encode(F.col("text")).alias("ids"))
    return coded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
