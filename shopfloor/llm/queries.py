"""The operators applied to whole tables of a folder, with compact results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from shopfloor.llm.decontamination import benchmark_hits, covered
from shopfloor.llm.jaccard_join import near_duplicate_groups
from shopfloor.llm.license_rules import scan_licenses
from shopfloor.llm.line_templates import drop_boilerplate_lines
from shopfloor.llm.quality_rules import quality_verdicts
from shopfloor.llm.source_mixing import TARGETS, domain_posteriors, fit_rates
from shopfloor.llm.surrogates import anonymize
from shopfloor.runtime import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark windows and the items they come from."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    return hits.select(
        "row.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered("hits").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return drop_boilerplate_lines(_table(spark, folder, "documents"))


def domain_sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens, domain probabilities and the sampling rate that meets the target mix."""
    posteriors = materialize(domain_posteriors(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
    return fit_rates(posteriors, TARGETS).drop("text_hash")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text statistics, scores, the rules it fails and whether it is kept."""
    verdicts = quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, "low_quality_score", "toxic_score", "low_quality_failed", "toxic_failed")


def anonymized_documents(spark: SparkSession, folder: str, key: bytes = b"corpus surrogates") -> DataFrame:
    """Documents with personal data replaced by surrogates. Pass a secret key of your own."""
    return anonymize(_table(spark, folder, "documents"), key)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of the fixed licence phrases, and all licences found."""
    found = scan_licenses(_table(spark, folder, "documents"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")

    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        labels("base.label").alias("base_labels"),
        labels("base.label", "detections.label").alias("labels"),
        F.coalesce(F.array_max(F.concat("base.confidence", "detections.confidence")), F.lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its 4-word shingle set and its group at a Jaccard similarity of 0.85."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=85).drop("text_hash", "component")


def byte_pair_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its BPE token ids, and a digest of the bytes they decode to.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = decode_tokens(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
