"""Preparing a corpus for training: one pass from raw documents to a weighted mix.

Every stage takes what the stage before it kept. ``run`` writes each result to
the shared folder as Parquet and reads it back, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.decontamination import drop_contaminated
from shopfloor.llm.jaccard_join import keep_one_of_each_group
from shopfloor.llm.line_templates import drop_boilerplate_lines
from shopfloor.llm.quality_rules import drop_rejected
from shopfloor.llm.source_mixing import mix_documents
from shopfloor.runtime import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents; ``n_chars`` follows the text."""
    return drop_boilerplate_lines(docs).selectExpr(
        *[f"cast(length(text) as {kind}) as n_chars" if name == "n_chars" else f"`{name}`" for name, kind in docs.dtypes]
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document the sampling rate that meets the target mix; drop those never sampled."""
    return mix_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
