"""Structured Streaming upsert of news search responses into the article table.

Each response is one load.  A micro-batch may carry several responses, which are applied in
the order of their ids.  A batch logs only the articles it changes (see ``ArticleTable``),
under the number of its epoch, so a replay after a crash writes the same changes
again from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.operators import news as N
from candela.sources.articles import ArticleTable
from candela.sources.raw import stream_table
from candela.sources.tables import VersionedTable

POLL_INTERVAL = "300 seconds"


def payload_stream(spark: SparkSession, folder: str, name: str = "news_payloads",
                   max_files: int | None = None) -> DataFrame:
    """The search responses in ``folder`` as a stream (see ``stream_table``)."""
    return stream_table(spark, folder, name, max_files)


def start_news_stream(payloads: DataFrame, archive: DataFrame, table_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Continuously upsert streamed responses into the article table, which starts as ``archive``."""
    table = ArticleTable(archive.sparkSession, table_root).start(archive)

    def apply(batch: DataFrame, epoch: int) -> None:
        table.apply(batch, epoch)

    return (payloads.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": POLL_INTERVAL}))
            .start())


def daily_mentions_of(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Daily mention counts of stored articles (staged, then matched to symbols)."""
    return N.daily_mentions(N.symbol_mentions(N.stage_news(articles), symbols))


def start_news_mentions_stream(payloads: DataFrame, archive: DataFrame, symbols: DataFrame,
                               table_root: str, mentions_root: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Upsert streamed responses into the article table and keep the daily
    mention counts per symbol current.

    An article keeps its publication time when it is updated, so a load can
    change only the days of the articles it changes.  Each batch recomputes
    the counts of those days from the new article table and keeps every
    other day from the previous counts; the first batch starts from the counts
    of ``archive``.  Both tables are versioned by epoch, so a replayed epoch
    rewrites the same versions from the same inputs.
    """
    spark = archive.sparkSession
    table, counts = ArticleTable(spark, table_root).start(archive), VersionedTable(spark, mentions_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        days = (table.apply(batch, epoch).select(F.to_date("published_at").alias("sentiment_date"))
                .filter(F.col("sentiment_date").isNotNull()).distinct())
        previous = counts.read(before=epoch)
        if previous is None:
            previous = daily_mentions_of(archive, symbols)
        on_days = table.read(epoch + 1).join(days.select(F.col("sentiment_date").alias("_day")),
                                             F.to_date("published_at") == F.col("_day"), "left_semi")
        fresh = daily_mentions_of(on_days, symbols)
        counts.commit(previous.join(days, "sentiment_date", "left_anti").unionByName(fresh), epoch)

    return (payloads.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": POLL_INTERVAL}))
            .start())
