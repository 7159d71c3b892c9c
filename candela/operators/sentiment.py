"""Scoring how good or bad a news text is for the company it is about.

A few words of plain meaning mark some articles as good or bad news.  All other words get
their weight from the company they keep: the log ratio of their share among good and among
bad news.  A text's score is the mean weight of its distinct words, pressed into -1 to 1.
So a text without any marking word is scored too, and new words are learned with each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that mark good and bad news by themselves.
GOOD = ("rise", "climb", "jump", "surge", "gain", "profit", "upgrade", "growth")
BAD = ("fall", "drop", "slide", "slip", "loss", "losses", "downgrade", "fraud")
#: Articles that a word's counts start with on either side, so that rare words weigh little.
PRIOR = 5


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))


def word_weights(texts: DataFrame) -> DataFrame:
    """``weight`` of every ``word`` of ``texts`` (one row per text, with its distinct ``words``)."""
    hits = lambda names: F.size(F.array_intersect("words", F.array(*map(F.lit, names))))
    side = F.signum(hits(GOOD) - hits(BAD))
    marked = texts.select("words", (side > 0).cast("int").alias("good"), (side < 0).cast("int").alias("bad"))
    totals = marked.agg(F.sum("good"), F.sum("bad")).first()
    good, bad = ((n or 0) + 2 * PRIOR for n in totals)
    share = lambda column, total: (F.sum(column) + PRIOR) / total
    return (marked.select(F.explode("words").alias("word"), "good", "bad").groupBy("word")
            .agg(F.log(share("good", good) / share("bad", bad)).alias("weight")))


def sentiment_scores(articles: DataFrame, text: str = "sentiment_text") -> DataFrame:
    """``articles`` with ``sentiment_score`` and ``sentiment_label``.

    Every distinct text is scored once, so equal texts have equal scores.  A text that is
    NULL or has no letters scores 0.
    """
    keyed = articles.withColumn("_text", F.md5(F.lower(F.coalesce(F.col(text), F.lit(""))).cast("binary")))
    texts = keyed.groupBy("_text").agg(F.first(_words(F.coalesce(F.col(text), F.lit("")))).alias("words"))
    scores = (texts.select("_text", F.explode("words").alias("word")).join(word_weights(texts), "word")
              .groupBy("_text").agg(F.tanh(F.avg("weight")).alias("_score")))
    score = F.coalesce("_score", F.lit(0.0))
    return (keyed.join(scores, "_text", "left").withColumn("sentiment_score", score)
            .withColumn("sentiment_label", F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral"))
            .drop("_text", "_score"))


def daily_sentiment(mentions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per symbol and day, the mean and deviation of its articles' scores, and how many are
    positive, negative and neutral."""
    count = lambda label: F.count_if(F.col("sentiment_label") == label).alias(f"{label}_count")
    return (mentions.select("url", "symbol", "sentiment_date").join(scores.select("url", "sentiment_score", "sentiment_label"), "url")
            .groupBy("symbol", "sentiment_date")
            .agg(F.count("*").alias("article_count"), F.avg("sentiment_score").alias("avg_sentiment_score"),
                 F.stddev("sentiment_score").alias("sentiment_std"), count("positive"), count("negative"), count("neutral")))
