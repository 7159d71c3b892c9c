"""Combined signals and the three marts built on them.

combined_signals joins price features, indicators and daily news per
(symbol, trade_date), adds trend flags and the next row's close and return.
The training mart keeps complete rows with a time split; the live snapshot is
one inference row per symbol; the news mart publishes daily mention counts
with the same-day price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.prices import INDICATOR_COLUMNS, with_indicators

FEATURES = ("open_price", "high_price", "low_price", "close_price", "vwap", "volume", "log_return",
            "daily_return", "overnight_gap", "intraday_range_pct", "delivery_ratio",
            "volume_zscore_20d", "rsi_14", "macd_line", "macd_signal", "macd_histogram", "ema_20",
            "ema_50", "ema_200", "bb_pct_b", "price_above_ema20", "price_above_ema50",
            "price_above_ema200", "golden_cross_20_50", "news_article_count")
FEATURE_COLUMNS = ("symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
                   "vwap", "volume", "turnover_cr", "pct_deliverable", "daily_return",
                   "overnight_gap", "intraday_range_pct", "log_return", "delivery_ratio",
                   "volume_zscore_20d")
VAL_FROM = "2020-01-01"
TEST_FROM = "2022-01-01"
DATA_END = "2024-01-31"


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def combined_signals(features: DataFrame, daily_news: DataFrame) -> DataFrame:
    """One row per price-feature row with indicators, news counts, flags and labels.

    Indicators, the next row's close and return are window columns over the
    same per-symbol partitioning as the features, so the price side is
    shuffled once; only the daily news is joined, on (symbol, trade_date).
    Flags compare the close with the rounded averages; NULL gives 0.  The
    golden-cross flag is a state (ema_20 > ema_50), not a crossing event.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    priced = (with_indicators(features.select(*FEATURE_COLUMNS))
              .withColumn("next_close", F.lead("close_price").over(w))
              .withColumn("next_daily_return", F.lead("daily_return").over(w)))
    news = daily_news.select("symbol", F.col("sentiment_date").alias("trade_date"),
                             "article_count", "avg_sentiment_score", "positive_count",
                             "negative_count", "sample_headline")
    joined = priced.join(news, ["symbol", "trade_date"], "left")
    return joined.select(
        *FEATURE_COLUMNS, *INDICATOR_COLUMNS,
        _flag(F.col("close_price") > F.col("ema_20")).alias("price_above_ema20"),
        _flag(F.col("close_price") > F.col("ema_50")).alias("price_above_ema50"),
        _flag(F.col("close_price") > F.col("ema_200")).alias("price_above_ema200"),
        _flag(F.col("ema_20") > F.col("ema_50")).alias("golden_cross_20_50"),
        F.coalesce(F.col("article_count"), F.lit(0)).cast("bigint").alias("news_article_count"),
        "avg_sentiment_score", "positive_count", "negative_count", "sample_headline",
        "next_close", "next_daily_return")


def time_split(trade_date: F.Column, val_from: str = VAL_FROM, test_from: str = TEST_FROM) -> F.Column:
    """'train' before ``val_from``, 'val' before ``test_from``, else 'test'."""
    return (F.when(trade_date < F.lit(val_from).cast("date"), "train")
            .when(trade_date < F.lit(test_from).cast("date"), "val").otherwise("test"))


def training_mart(signals: DataFrame, val_from: str = VAL_FROM, test_from: str = TEST_FROM) -> DataFrame:
    """Complete signal rows as the 25-feature training table with a next-close target."""
    kept = signals.filter(F.col("close_price").isNotNull() & F.col("ema_200").isNotNull()
                          & F.col("rsi_14").isNotNull() & F.col("next_close").isNotNull())
    return kept.select("symbol", "trade_date",
                       time_split(F.col("trade_date"), val_from, test_from).alias("split"),
                       *FEATURES, F.col("next_close").alias("target_close"))


def latest_per_symbol(df: DataFrame, order_col: str = "trade_date") -> DataFrame:
    """The newest row per symbol, however old.

    An aggregation (max_by over the row), so each task keeps one row per
    symbol before the shuffle.
    """
    cols = [c for c in df.columns if c != "symbol"]
    latest = df.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("r"))
    return latest.select("symbol", *[F.col(f"r.{c}").alias(c) for c in cols])


SNAPSHOT_PREFERRED = ("open_price", "high_price", "low_price", "close_price", "vwap", "volume",
                      "daily_return")
SNAPSHOT_BASE = ("log_return", "rsi_14", "macd_line", "macd_signal", "macd_histogram", "ema_20",
                 "ema_50", "ema_200", "bb_pct_b", "price_above_ema20", "price_above_ema50",
                 "price_above_ema200", "golden_cross_20_50", "news_article_count",
                 "avg_sentiment_score", "sample_headline")


def live_snapshot(signals: DataFrame, sessions: DataFrame, as_of: str = DATA_END) -> DataFrame:
    """One inference row per symbol: its latest signals, with today's live session
    prices preferred column by column where the session has them."""
    base = latest_per_symbol(signals.select("symbol", "trade_date", *SNAPSHOT_PREFERRED,
                                            *SNAPSHOT_BASE)).alias("b")
    live = (sessions.filter(F.col("trade_date") == F.lit(as_of).cast("date"))
            .select("symbol", "trade_date", *SNAPSHOT_PREFERRED,
                    F.lit(True).alias("_live")).alias("l"))
    joined = base.join(live, "symbol", "left")
    return joined.select(
        "symbol",
        F.coalesce(F.col("l.trade_date"), F.col("b.trade_date")).alias("as_of_date"),
        *[F.coalesce(F.col(f"l.{c}"), F.col(f"b.{c}")).alias(c) for c in SNAPSHOT_PREFERRED],
        *[F.col(f"b.{c}").alias(c) for c in SNAPSHOT_BASE],
        F.when(F.col("l._live").isNotNull(), "yfinance_live").otherwise("kaggle").alias("data_source"))


def news_sentiment_mart(daily_news: DataFrame, features: DataFrame) -> DataFrame:
    """Daily mention counts with the close and return of the same date (no carry-forward)."""
    prices = features.select("symbol", F.col("trade_date").alias("sentiment_date"),
                             "close_price", "daily_return")
    return daily_news.join(prices, ["symbol", "sentiment_date"], "left").select(
        "symbol", "sentiment_date", "article_count",
        F.lit(None).cast("double").alias("avg_sentiment_score"),
        F.lit(None).cast("double").alias("sentiment_std"),
        F.lit(None).cast("bigint").alias("positive_count"),
        F.lit(None).cast("bigint").alias("negative_count"),
        F.lit(None).cast("bigint").alias("neutral_count"),
        "sample_headline", "close_price", "daily_return")
