"""The corpus operators applied to whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.clusters import cluster_vectors
from tidemark.llm.decontamination import benchmark_overlaps
from tidemark.llm.language import held_out, predict_language, train
from tidemark.llm.main_text import main_text
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import ngram_components
from tidemark.llm.outliers import quality_verdicts
from tidemark.llm.pseudonyms import pseudonymised
from tidemark.llm.repeats import repeat_digests
from tidemark.llm.secret_spans import PATTERNS, learn_tagger, secret_spans
from tidemark.llm.token_counts import default_model, token_counts
from tidemark.llm.urls import judge_urls, page_links

MIX_DOMAINS = {"src0": "crawl"}
MIX_WEIGHTS = {("crawl",): 1.0, ("other",): 3.0, ("crawl", "en"): 3.0, ("other", "en"): 3.0}
MIX_SHARE = 0.6
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the session's settings."""
    return spark.conf.get("spark.tidemark.pseudonymKey", "tidemark")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs, unseen = _table(spark, tables_dir, "documents"), held_out(F.col("doc_id"))
    predicted = predict_language(docs, train(docs.where(~unseen)))
    return predicted.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen to meet the target weights, with the number of times that each is used."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, domains=MIX_DOMAINS)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "copies")


def near_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word n-grams agree to 90 percent."""
    return ngram_components(_table(spark, tables_dir, "documents"), size=3, percent=90)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts(_table(spark, tables_dir, "documents"), default_model())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(_table(spark, tables_dir, "pages"))


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms."""
    return pseudonymised(_table(spark, tables_dir, "documents"), pseudonym_key(spark)).select("doc_id", "text", "n_replaced")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items that they come from."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's address."""
    pages = _table(spark, tables_dir, "pages")
    return judge_urls(pages, URL_RULES, page_links(pages))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return quality_verdicts(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses to passages of 35 words found elsewhere, and a digest of the rest."""
    return repeat_digests(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components, among 40 that are refined five times."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, scale=256, seed=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' matches, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return secret_spans(docs, learn_tagger(docs)).select(
        "doc_id", *counts, F.sha2(joined(of(*PATTERNS)).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
