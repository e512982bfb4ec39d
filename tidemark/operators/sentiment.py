"""Sentiment scoring of news rows behind one pluggable scorer contract.

A scorer turns text into ``(label, confidence)``; ``signed_sentiment`` maps
that pair to one score: the confidence negated for negative labels, 0 for
neutral, kept for anything else.  Scorers run row-wise (a projection or an
Arrow-batched ``mapInPandas``), so scoring never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.functions.text import joined_text, keyword_score, phrase_hits

TEXT_LIMIT = 512
ALARM_LEVEL = -0.7  # scores strictly below it are alarming


def scoring_text(headline: Column, summary: Column, limit: int | None = TEXT_LIMIT) -> Column:
    """Text handed to a scorer: headline and summary, cut at ``limit`` characters if given."""
    text = F.concat_ws(" ", headline, summary)
    return text if limit is None else F.substring(text, 1, limit)


def signed_sentiment(label: Column, confidence: Column, text: Column) -> Column:
    """Signed score from a scorer's label and confidence; NULL for blank text."""
    lab = F.lower(F.coalesce(label, F.lit("neutral")))
    score = (F.when(lab == "negative", -confidence)
             .when(lab == "neutral", F.lit(0.0))
             .otherwise(confidence))
    return F.when(F.length(F.trim(F.coalesce(text, F.lit("")))) > 0, score.cast("double"))


class KeywordScorer:
    """Lexicon scorer: negative when a negative finance phrase occurs, else neutral.

    Confidence is the magnitude of the keyword score (0.4 for one phrase,
    0.75 for two or more).  Pure column expressions.
    """

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        hits = phrase_hits(F.lower(F.col(text_col)))
        return (df.withColumn("__hits", hits)
                .withColumn("sentiment_label",
                            F.when(F.col("__hits") > 0, F.lit("negative")).otherwise(F.lit("neutral")))
                .withColumn("__confidence", F.abs(keyword_score(F.col("__hits"))))
                .drop("__hits"))


class PandasScorer:
    """Wrap a batch function ``texts -> DataFrame(label, confidence)`` as a scorer.

    It runs in ``mapInPandas`` over Arrow batches.  A batch whose call fails
    gets NULL label and confidence instead of failing the run.
    """

    def __init__(self, fn: Callable[[pd.Series], pd.DataFrame]):
        self.fn = fn

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        fn = self.fn
        out_schema = StructType([*df.schema.fields, StructField("sentiment_label", StringType()),
                                 StructField("__confidence", DoubleType())])

        def run(batches):
            for pdf in batches:
                try:
                    res = fn(pdf[text_col])
                    pdf["sentiment_label"] = res["label"].astype("object").values
                    pdf["__confidence"] = pd.to_numeric(res["confidence"], errors="coerce").values
                except Exception:
                    pdf["sentiment_label"] = None
                    pdf["__confidence"] = float("nan")
                yield pdf

        return df.mapInPandas(run, out_schema)


def add_sentiment(news: DataFrame, scorer=None, limit: int | None = TEXT_LIMIT) -> DataFrame:
    """Append ``sentiment_score`` and ``sentiment_label`` to news rows.

    Rows that the scorer failed on (neither label nor confidence) get a NULL score.
    """
    scorer = scorer or KeywordScorer()
    text = scoring_text(F.col("headline"), F.col("summary"), limit)
    scored = scorer.score(news.withColumn("__text", text), "__text")
    return (scored
            .withColumn("sentiment_score",
                        F.when(F.coalesce("sentiment_label", F.col("__confidence").cast("string")).isNotNull(),
                               signed_sentiment(F.col("sentiment_label"), F.col("__confidence"), F.col("__text"))))
            .withColumn("sentiment_label",
                        F.lower(F.coalesce(F.col("sentiment_label"), F.lit("neutral"))))
            .drop("__text", "__confidence"))


def keyword_sentiment(news: DataFrame) -> DataFrame:
    """Per row: number of negative phrases in headline + summary and the keyword score."""
    hits = phrase_hits(joined_text(F.col("headline"), F.col("summary")))
    return (news.select("id", "landed_at", hits.alias("hits"))
            .withColumn("score", keyword_score(F.col("hits"))))


def alarming(scored: DataFrame, threshold: float = ALARM_LEVEL) -> DataFrame:
    """Rows whose score is strictly below ``threshold``; a missing score counts as 0."""
    return scored.filter(F.coalesce(F.col("score"), F.lit(0.0)) < threshold)
