"""A learned news-sentiment scorer, trained with Spark ML on labels derived from the tables.

No labelled sentiment data ships with the landings, so the label of an
article is the market's reaction: the return of its ticker from the last
close on or before the publication day to the first close after it
(positive / negative, neutral inside a small band).  Features are hashed
word counts of headline and summary with IDF weights; the model is a
multinomial logistic regression.  Training and scoring run on the cluster
(Spark ML), and the fitted model plugs into the same scorer contract as the
keyword scorer: (label, confidence) in, signed score out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import joined_text, word_set
from tidemark.operators.asof import asof_latest

LABELS = ("negative", "neutral", "positive")


def reaction_labels(news: DataFrame, price_bars: DataFrame, neutral_band: float = 0.005) -> DataFrame:
    """News rows with ``label`` from the ticker's return across the publication day.

    p0 = close of the last bar on or before the publication day, p1 = close
    of the first bar after it (an as-of lookup on a reversed day axis).
    The lookups run on distinct (ticker, day) pairs, bounded by the calendar
    per ticker, and are joined back to the articles on (ticker, day), so a
    ticker with a large share of the news never fills one window partition.
    Articles without both prices get no label.
    """
    bars = price_bars.select("ticker", F.unix_date("date").alias("d"), "close")
    art = news.withColumn("__d", F.unix_date(F.to_date("published_at")))
    days = art.select("ticker", "__d").distinct()
    before = asof_latest(days, bars.withColumnRenamed("close", "p0"), ["ticker"], F.col("__d"),
                         F.col("d"), ["p0"])
    after = asof_latest(before, bars.withColumnRenamed("close", "p1"), ["ticker"], -F.col("__d"),
                        -F.col("d"), ["p1"], strict=True)
    r = F.col("p1") / F.col("p0") - 1
    label = (F.when(r > neutral_band, F.lit("positive"))
             .when(r < -neutral_band, F.lit("negative")).otherwise(F.lit("neutral")))
    labelled_days = (after.filter(F.col("p0").isNotNull() & F.col("p1").isNotNull()
                                  & (F.col("p0") > 0))
                     .select("ticker", "__d", label.alias("label")))
    return art.join(labelled_days, ["ticker", "__d"]).drop("__d")


def _words(df: DataFrame) -> DataFrame:
    return df.withColumn("__words", word_set(joined_text(F.col("headline"), F.col("summary"))))


def train_sentiment_model(labeled: DataFrame, features: int = 1 << 18, reg: float = 0.02,
                          iterations: int = 30, weight: str | None = None) -> PipelineModel:
    """Fit hashed word counts -> IDF -> multinomial logistic regression on ``label``.

    ``weight`` names a column that says how much each row counts.
    """
    weighted = {"weightCol": weight} if weight else {}
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="__y", stringOrderType="alphabetAsc",
                      handleInvalid="skip"),
        HashingTF(inputCol="__words", outputCol="__tf", numFeatures=features),
        IDF(inputCol="__tf", outputCol="__x"),
        LogisticRegression(featuresCol="__x", labelCol="__y", family="multinomial",
                           regParam=reg, maxIter=iterations, predictionCol="__pred",
                           probabilityCol="__prob", rawPredictionCol="__raw", **weighted),
    ])
    return pipeline.fit(_words(labeled))


class ModelScorer:
    """Scorer contract over a fitted sentiment pipeline: label and its probability."""

    def __init__(self, model: PipelineModel):
        self.model = model
        self.labels = model.stages[0].labels

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        scored = df.withColumn("__words", word_set(F.lower(F.col(text_col))))
        for stage in self.model.stages[1:]:        # the label indexer is for training only
            scored = stage.transform(scored)
        to_label = IndexToString(inputCol="__pred", outputCol="sentiment_label", labels=self.labels)
        out = to_label.transform(scored)
        return (out.withColumn("__confidence", F.array_max(vector_to_array("__prob")))
                .drop("__words", "__tf", "__x", "__raw", "__prob", "__pred"))
