"""Release of a sentiment model: learn from readers' labels, check, save, and score from the saved copy."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.learned_sentiment import LABELS, ModelScorer, train_sentiment_model
from tidemark.operators.sentiment import signed_sentiment
from tidemark.plans.common import Tables
from tidemark.session import checkpoint_dir

log = logging.getLogger("tidemark.sentiment")


def labelled_texts(rows: DataFrame) -> DataFrame:
    """Rows that can be learned from, each counting by the share of readers who agreed, and whether it is held out.

    Repeats of a text, also in another case or spacing, are all held out or all learned from.
    """
    plain = F.lower(F.regexp_replace(F.trim("text"), r"\s+", " "))
    return (rows.withColumn("label", F.lower(F.trim("label"))).filter(F.col("label").isin(*LABELS) & (F.trim("text") != ""))
            .select(F.col("text").alias("headline"), F.lit("").alias("summary"), "label",
                    F.greatest(F.coalesce("agreement", F.lit(0.0)), F.lit(0.1)).alias("weight"),
                    (F.pmod(F.xxhash64(plain), F.lit(5)) == 0).alias("held_out")))


def label_quality(scorer: ModelScorer, labelled: DataFrame) -> DataFrame:
    """Precision and recall of each label."""
    scored = scorer.score(labelled, "headline")
    pairs = scored.select(F.explode(F.array_distinct(F.array("label", "sentiment_label"))).alias("of"), "label", "sentiment_label")
    right = F.count_if(F.col("label") == F.col("sentiment_label"))
    return pairs.groupBy(F.col("of").alias("label")).agg(
        F.try_divide(right, F.count_if(F.col("sentiment_label") == F.col("of"))).alias("precision"),
        F.try_divide(right, F.count_if(F.col("label") == F.col("of"))).alias("recall"))


def release_model(labels: DataFrame, model_dir: str) -> ModelScorer:
    """Train on labelled texts, log the quality on those held out, save the model and return its saved copy.

    The result also scores news: pass it to ``nightly.build_news`` as the scorer.
    """
    rows = labelled_texts(labels)
    model = train_sentiment_model(rows.filter(~F.col("held_out")), weight="weight")
    model.save(model_dir)
    scorer = ModelScorer(PipelineModel.load(model_dir))
    for row in label_quality(scorer, rows.filter("held_out")).collect():
        log.info("%s: precision %s, recall %s", row.label, row.precision, row.recall)
    return scorer


def sentiment_model_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, confidence and signed score of every text that no reader has labelled; NULL for blank texts."""
    labels = Tables(spark, tables_dir).sentiment_labels
    scorer = release_model(labels, f"{checkpoint_dir(spark)}/sentiment-model-{uuid.uuid4().hex}")
    scored = scorer.score(labels.filter(F.col("label").isNull()).select("text_id", "text"), "text")
    told = F.regexp_replace("text", r"\s+", "") != ""
    return scored.select("text_id", F.when(told, F.col("sentiment_label")).alias("label"), F.when(told, F.col("__confidence")).alias("confidence"),
                         F.when(told, signed_sentiment(F.col("sentiment_label"), F.col("__confidence"), F.col("text"))).alias("score"))
