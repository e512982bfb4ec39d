"""From raw documents to a training mix: quality, copies, benchmark passages, personal data, source weights.

Each stage takes the documents that the one before it kept and returns what it keeps, with the
columns of the documents table; the last one adds how often each document is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_overlaps
from tidemark.llm.joins import counted
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import ngram_components
from tidemark.llm.outliers import quality_verdicts
from tidemark.llm.pseudonyms import pseudonymised
from tidemark.llm.queries import MIX_DOMAINS, MIX_SHARE, MIX_WEIGHTS, pseudonym_key
from tidemark.llm.words import words
from tidemark.session import checkpoint_dir

LEAST_ITEM_WORDS = 8


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the dropped ones."""
    checkpoint_dir(docs.sparkSession)
    dropped = dropped.select("doc_id").distinct().checkpoint()
    return docs.join(counted(dropped), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, quality_verdicts(docs).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word n-grams, 80 percent)."""
    return _without(docs, ngram_components(docs, size=5, percent=80).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words, such as answers of one word, are in texts that never saw the benchmark.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(words(F.col("text"))) >= LEAST_ITEM_WORDS)
    return _without(docs, benchmark_overlaps(docs, benchmark))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; n_chars follows the new text."""
    return pseudonymised(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that their sources meet the target weights."""
    return mix_sources(docs, MIX_WEIGHTS, MIX_SHARE, domains=MIX_DOMAINS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("private data", replace_private_data),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
