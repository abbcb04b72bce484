"""Named corpus jobs over a folder of input tables, each a function (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .byte_bpe import byte_bpe
from .decontaminate import find_contamination
from .exact_copies import exact_copies
from .html_text import extract_main_text
from .language import identify, language_samples, train
from .lexical_search import search
from .phrases import collocations
from .pii import personal_data, spans_as_text
from .quality_rules import BASE_RULES, apply_quality_rules
from .repeats import remove_repeats
from .simhash import near_duplicates
from .site_quality import rate_documents


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words in benchmark passages of 13 words, the items they come from, and whether these make it unfit."""
    found = find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hits = F.col("contamination")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["item_ids"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(hits["item_ids"], ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def contaminated():
    """Whether at least one word in twenty belongs to benchmark passages."""
    hits = F.col("contamination")
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and offsets of personal data."""
    base = ("email", "ip", "card", "phone")
    found = _table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("pii"))
    counts = [(F.size("pii") - F.size(F.array_remove(F.col("pii.kind"), kind))).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans_as_text(F.col("pii"), base), 256).alias("base_sha256"),
                        spans_as_text(F.col("pii")).alias("spans"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id among its near-duplicates."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts behind the quality rules and their verdict."""
    rated = apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    rules = F.col("quality_rules")
    return rated.select("doc_id", *[rules[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        F.arrays_overlap(rules["failed"], F.array(*map(F.lit, BASE_RULES))).alias("base_failed"),
                        (F.size(rules["failed"]) == 0).alias("kept"), rules["failed"].alias("failed_rules"))


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality by its text and by its source and the source's part in its language."""
    rated = rate_documents(_table(spark, folder, "documents").select("doc_id", "text", "source", "lang"),
                           _table(spark, folder, "labels"), F.col("source"), F.col("lang"))
    return rated.select("doc_id", "quality.*")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number and digest of its token ids, and the digest of the text decoded from them."""
    encode, decode = byte_bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = _table(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: the text of its article."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in passages of 35 words that occur elsewhere too, and the digest of the others."""
    kept = F.col("repeats")
    return remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", kept["n_words"].alias("n_words"), kept["n_removed"].alias("n_removed"), F.sha2(kept["kept"], 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by a model that has seen no document of the held-out third."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(language_samples(documents.where(~held_out).select("text", "lang")))
    found = documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases whose words occur together more than apart."""
    return collocations(_table(spark, folder, "documents").select("text", "lang"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the one that stays of all with the same text, white space aside."""
    return exact_copies(_table(spark, folder, "documents").select("doc_id", "text"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
