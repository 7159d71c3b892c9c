"""Jobs that write tables: the loads, the stream runs and the full refresh.

A warehouse is a folder of stored tables:

    history/          the daily history table (keys symbol, trade_date)
    history_rejects/  quarantined history lines (keys source_file, line_no)
    rejects/<table>/  bars, watchlist quotes and articles that their table can't take
    watchlist/        ten-year watchlist bars (keys ticker, date)
    bars/             the intraday bar table (keys ticker, bar_time)
    news/             the article table: a base and a log of changes (key url)
    layers/<name>/    intermediate and mart tables of the last refresh

Loads append only absent keys, and a news load logs only the articles it changes,
so running any load twice leaves the tables as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.operators import news as N
from candela.operators import signals as S
from candela.operators import vendor as V
from candela.operators.bars import clean_polls, first_bar_versions, refused_bars
from candela.operators.sentiment import daily_sentiment, sentiment_scores
from candela.plans import queries as Qy
from candela.plans.layers import DATA_END, MarketLayers
from candela.session import checkpoint_root, materialize
from candela.sources.articles import ArticleTable
from candela.sources.raw import read_table
from candela.sources.tables import VersionedTable, append_absent, append_new, read_if_exists
from candela.streaming import bars as SB
from candela.streaming import news as SN

HISTORY_KEY = ["symbol", "trade_date"]


#: What names a refused item of each table, and the columns of all refused items together.
REJECT_KEYS = {"bars": ["source_id", "bar_time"], "watchlist": ["source_id"], "news": ["source_id", "position"]}
REJECTS = "target string, source_id bigint, bar_time timestamp, position int, reason string"


def quarantine(refused: DataFrame, warehouse: str, table: str) -> int:
    """Store items that ``table`` can't take beside it, each once; how many are new."""
    return append_absent(refused, f"{warehouse}/rejects/{table}", REJECT_KEYS[table])


def stored_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """All items that loads of bars, watchlist quotes and news have refused."""
    rejects = spark.createDataFrame([], REJECTS)
    for table in REJECT_KEYS:
        refused = read_if_exists(spark, f"{warehouse}/rejects/{table}")
        if refused is not None:
            rejects = rejects.unionByName(refused.withColumn("target", F.lit(table)), allowMissingColumns=True)
    return rejects


def load_history(spark: SparkSession, lines: DataFrame, warehouse: str, source_file: str = "equity_history") -> dict[str, int]:
    """Land the parsed lines of a history file: new keys go to the history table and every
    line that is not stored goes to the rejects beside it, under the file's name."""
    classified = H.classify_history_lines(lines)
    stored = H.history_table_rows(lines)
    rejects = classified.filter(F.col("reason").isNotNull()).select(
        F.lit(source_file).alias("source_file"), "line_no", "symbol", "date", "reason")
    inserted = append_absent(stored, f"{warehouse}/history", HISTORY_KEY, prune_on="trade_date")
    rejected = append_absent(rejects, f"{warehouse}/history_rejects", ["source_file", "line_no"])
    return {"history_inserted": inserted, "history_rejected": rejected}


def backfill_history(spark: SparkSession, vendor: DataFrame, directory: DataFrame,
                     warehouse: str, end: str | None = None) -> dict[str, int]:
    """Insert vendor backfill rows for history keys the stored table lacks, up to
    ``end`` or else to the last day quoted."""
    history = spark.read.parquet(f"{warehouse}/history")
    candidates = V.backfill_candidates(vendor, directory, H.history_symbols(history),
                                       end=end or V.last_quoted(vendor, "backfill"))
    rows = V.backfill_rows(candidates, history).withColumn(
        "id", F.xxhash64("symbol", "trade_date")).withColumn(
        "ingested_at", F.current_timestamp().cast("timestamp_ntz"))
    return {"backfill_inserted": append_absent(rows, f"{warehouse}/history", HISTORY_KEY,
                                               prune_on="trade_date")}


def load_watchlist(spark: SparkSession, vendor: DataFrame, directory: DataFrame,
                   warehouse: str, as_of: str | None = None) -> dict[str, int]:
    """Insert the watchlist's bars of the ten years up to ``as_of``, or else to the last day quoted."""
    as_of = as_of or V.last_quoted(vendor, "watchlist")
    return {"watchlist_inserted": append_absent(V.watchlist_history(vendor, directory, as_of), f"{warehouse}/watchlist",
                                                ["ticker", "date"], prune_on="date"),
            "watchlist_rejected": quarantine(V.refused_quotes(vendor, directory, as_of), warehouse, "watchlist")}


def load_bars(spark: SparkSession, polls: DataFrame, warehouse: str) -> dict[str, int]:
    return {"bars_inserted": append_absent(first_bar_versions(polls), f"{warehouse}/bars",
                                           ["ticker", "bar_time"], prune_on="bar_time"),
            "bars_rejected": quarantine(refused_bars(polls), warehouse, "bars")}


def load_news(spark: SparkSession, payloads: DataFrame, archive: DataFrame,
              warehouse: str) -> dict[str, int]:
    """Upsert search responses as one load into the article table, which starts as ``archive``."""
    table = ArticleTable(spark, f"{warehouse}/news").start(archive)
    changed = table.apply(payloads, load=F.lit(0))
    return {"news_changed": changed.count(), "news_rejected": quarantine(N.refused_articles(payloads), warehouse, "news")}


STAGING_VIEWS = {"stg_history": "staged_history", "stg_bars": "staged_bars",
                 "stg_sessions": "sessions", "stg_news": "staged_news"}
STORED_LAYERS = ("merged", "features", "indicators", "daily_news", "signals", "training_mart",
                 "live_snapshot", "news_mart")


def refresh_layers(layers: MarketLayers, out: str) -> DataFrame:
    """Full refresh in dependency order: staging layers as temporary views,
    intermediates and marts written as tables under ``out``.

    Each stored layer is read back from its files before the next one is
    built, so later layers never recompute earlier ones.
    """
    spark = layers.spark
    report = []
    for view, attr in STAGING_VIEWS.items():
        getattr(layers, attr).createOrReplaceTempView(view)
        report.append((view, "view", None, None))
    for name in STORED_LAYERS:
        path = f"{out}/{name}"
        df = getattr(layers, name)
        writer = df.write.mode("overwrite")
        if name == "training_mart":
            df = df.repartitionByRange("symbol", "trade_date").sortWithinPartitions(
                "symbol", "trade_date")
            writer = df.write.mode("overwrite")
        writer.parquet(path)
        stored = spark.read.parquet(path)
        layers.__dict__[name] = stored
        report.append((name, "table", path, stored.count()))
    return spark.createDataFrame(report, "layer string, kind string, path string, rows bigint")


def run_folder(spark: SparkSession, tag: str) -> str:
    return f"{checkpoint_root(spark)}/{tag}-{uuid.uuid4().hex}"


# -- registered jobs -------------------------------------------------------------

def refresh_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the raw tables in ``folder`` into a fresh run folder."""
    return refresh_layers(MarketLayers(spark, folder), run_folder(spark, "layers"))


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load history, backfill, watchlist, bars and news into a warehouse, refresh
    all layers from the stored tables and run the quality tests."""
    warehouse = run_folder(spark, "warehouse")
    raw = {n: read_table(spark, folder, n) for n in
           ("equity_history", "vendor_daily", "symbol_directory", "bar_polls", "news_payloads",
            "news_archive")}
    counts: dict[str, int] = {}
    counts.update(load_history(spark, raw["equity_history"], warehouse))
    counts.update(backfill_history(spark, raw["vendor_daily"], raw["symbol_directory"], warehouse, DATA_END))
    counts.update(load_watchlist(spark, raw["vendor_daily"], raw["symbol_directory"], warehouse, DATA_END))
    counts.update(load_bars(spark, raw["bar_polls"], warehouse))
    counts.update(load_news(spark, raw["news_payloads"], raw["news_archive"], warehouse))
    stored = {"history": spark.read.parquet(f"{warehouse}/history"),
              "bars": spark.read.parquet(f"{warehouse}/bars"),
              "news": ArticleTable(spark, f"{warehouse}/news").read()}
    layers = MarketLayers(spark, folder, stored=stored)
    refresh_layers(layers, f"{warehouse}/layers")
    tests = Qy.quality_results(layers)
    loads = spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                  "step string, value bigint")
    return tests.select(F.lit("test").alias("kind"), "model", "column_name", "test", "failures",
                        "status").unionByName(
        loads.select(F.lit("load").alias("kind"), F.lit(None).cast("string").alias("model"),
                     F.col("step").alias("column_name"), F.lit(None).cast("string").alias("test"),
                     F.col("value").alias("failures"), F.lit(None).cast("string").alias("status")))


def stream_ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bar ingest stream over the polls in ``folder`` to the end; the stored bar table."""
    run = run_folder(spark, "bar-stream")
    q = SB.start_bar_ingest(SB.poll_stream(spark, folder), f"{run}/bars", f"{run}/checkpoint",
                            trigger={"availableNow": True})
    SB.run_to_end(q)
    return spark.read.parquet(f"{run}/bars")


def stream_live_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the session stream to the end; the live session table."""
    run = run_folder(spark, "session-stream")
    q = SB.start_session_stream(SB.poll_stream(spark, folder), f"{run}/sessions", f"{run}/checkpoint", trigger={"availableNow": True})
    SB.run_to_end(q)
    return SB.session_columns(VersionedTable(spark, f"{run}/sessions").read())


def stream_live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build signals, stream the bars to the end and return the last snapshot.

    The signals do not change while the bars stream, so each symbol's latest
    signal row is stored once; every trigger joins the current sessions to
    that one row per symbol instead of re-reading the whole signal history.
    """
    run = run_folder(spark, "snapshot-stream")
    layers = MarketLayers(spark, folder)
    S.latest_per_symbol(layers.signals).write.parquet(f"{run}/signals")
    signals = spark.read.parquet(f"{run}/signals")
    q = SB.start_snapshot_stream(SB.poll_stream(spark, folder), f"{run}/sessions",
                                 f"{run}/snapshot", signals, f"{run}/checkpoint",
                                 as_of=layers.as_of, trigger={"availableNow": True})
    SB.run_to_end(q)
    return VersionedTable(spark, f"{run}/snapshot").read()


def stream_ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Run the news upsert stream to the end; the article table."""
    run = run_folder(spark, "news-stream")
    archive = read_table(spark, folder, "news_archive")
    q = SN.start_news_stream(SN.payload_stream(spark, folder), archive, f"{run}/news",
                             f"{run}/checkpoint", trigger={"availableNow": True})
    SB.run_to_end(q)
    return ArticleTable(spark, f"{run}/news").read().select(*Qy.NEWS_OUT)


def news_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the search responses one by one to the stored articles; the log of what changed."""
    table = ArticleTable(spark, run_folder(spark, "news-changes")).start(read_table(spark, folder, "news_archive"))
    changes = table.apply(read_table(spark, folder, "news_payloads"))
    return changes.drop("batch", "logged_at").withColumnRenamed("load", "response_id")


def stream_daily_news_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the news stream with its daily mention counts to the end; the counts.

    The mention symbols (those of the staged history) are stored once before
    the stream starts, so no micro-batch recomputes the history layers.
    """
    run = run_folder(spark, "news-mentions-stream")
    layers = MarketLayers(spark, folder)
    symbols = layers.mention_symbols
    archive = read_table(spark, folder, "news_archive")
    q = SN.start_news_mentions_stream(SN.payload_stream(spark, folder), archive, symbols,
                                      f"{run}/news", f"{run}/mentions", f"{run}/checkpoint",
                                      trigger={"availableNow": True})
    SB.run_to_end(q)
    counts = VersionedTable(spark, f"{run}/mentions").read()
    if counts is None:
        counts = SN.daily_mentions_of(archive, symbols)
    return counts.select(*layers.daily_news.columns)


def load_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed history lines into a history table; the stored rows."""
    run = run_folder(spark, "history-load")
    load_history(spark, read_table(spark, folder, "equity_history"), run)
    return spark.read.parquet(f"{run}/history").select(*Qy.HISTORY_OUT)


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history lines that a load rejects; the stored rejects."""
    return materialize(Qy.history_rejects(spark, folder), "history-rejects")


def backfill_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history, then append the vendor's rows for the days it lacks; the new rows."""
    run = run_folder(spark, "backfill-load")
    load_history(spark, read_table(spark, folder, "equity_history"), run)
    rows = materialize(Qy.backfill_history_gaps(spark, folder), "backfill-rows")
    append_absent(rows.withColumn("id", F.xxhash64("symbol", "trade_date")).withColumn(
        "ingested_at", F.current_timestamp().cast("timestamp_ntz")), f"{run}/history", HISTORY_KEY, prune_on="trade_date")
    return rows


def load_watchlist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the watchlist's ten-year quotes into their table; the stored rows."""
    run, rows = run_folder(spark, "watchlist-load"), Qy.load_watchlist_history(spark, folder)
    append_absent(rows, f"{run}/watchlist", ["ticker", "date"], prune_on="date")
    return spark.read.schema(rows.schema).parquet(f"{run}/watchlist")


def append_watchlist(vendor: DataFrame, directory: DataFrame, warehouse: str, as_of: str | None = None) -> DataFrame:
    """Append watchlist quotes to the stored watchlist table, in that table's own types;
    per ticker what was offered, inserted and skipped.  Quotes count for the ten years up
    to ``as_of``, or else to the last day quoted."""
    spark, as_of = vendor.sparkSession, as_of or V.last_quoted(vendor, "watchlist")
    table = spark.read.parquet(f"{warehouse}/watchlist").schema
    rows = (V.watchlist_history(vendor, directory, as_of).withColumn("id", F.xxhash64("ticker", "date"))
            .withColumn("ingested_at", F.current_timestamp()))
    inserted = append_new(rows.select(*[F.col(f.name).cast(f.dataType) for f in table]),
                          f"{warehouse}/watchlist", ["ticker", "date"], prune_on="date")
    return V.load_report(V.watchlist_tickers(directory), V.watchlist_quotes(vendor, directory, as_of), inserted)


def watchlist_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the watchlist's quotes into a copy of its stored table; the load's report."""
    run = run_folder(spark, "watchlist-report")
    read_table(spark, folder, "watchlist_stored").write.parquet(f"{run}/watchlist")
    return append_watchlist(read_table(spark, folder, "vendor_daily"), read_table(spark, folder, "symbol_directory"), run, DATA_END)


def without_repeats(polls: DataFrame) -> DataFrame:
    """Polled rows with exact repeats once.

    Hardly any row repeats, so each task holds nearly all rows that it gets.  Polled rows compress
    so well that tasks sized by bytes would get very many: the number of tasks is given instead.
    """
    tasks = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return polls.repartition(tasks, "poll_id", "bar_time").distinct()


def append_bars(polls: DataFrame, requested: DataFrame, warehouse: str) -> DataFrame:
    """Append polled bars to the bar table; per ticker, requested or polled, what was
    offered, inserted and skipped.  Exact repeats of a polled row are offered once."""
    inserted = append_new(first_bar_versions(polls), f"{warehouse}/bars", ["ticker", "bar_time"], prune_on="bar_time")
    tickers = requested.select("ticker").union(polls.select("ticker"))
    return V.load_report(tickers, clean_polls(without_repeats(polls)), inserted)


def live_bar_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the polled bars into a bar table; the load's report."""
    return append_bars(read_table(spark, folder, "bar_polls"), Qy.live_fetch_tickers(spark, folder), run_folder(spark, "bar-report"))


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load bars, watchlist quotes and news; the items that their tables refused."""
    run = run_folder(spark, "load-rejects")
    load_bars(spark, read_table(spark, folder, "bar_polls"), run)
    load_watchlist(spark, read_table(spark, folder, "vendor_daily"), read_table(spark, folder, "symbol_directory"), run, DATA_END)
    load_news(spark, read_table(spark, folder, "news_payloads"), read_table(spark, folder, "news_archive"), run)
    return stored_rejects(spark, run)


def ingest_live_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Load the polled bars' first versions into the bar table; the stored rows."""
    run, rows = run_folder(spark, "bar-load"), Qy.ingest_live_bars(spark, folder)
    append_absent(rows, f"{run}/bars", ["ticker", "bar_time"], prune_on="bar_time")
    return spark.read.schema(rows.schema).parquet(f"{run}/bars")


def ingest_news_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the search responses into the article table; the stored rows."""
    run = run_folder(spark, "news-load")
    load_news(spark, read_table(spark, folder, "news_payloads"), read_table(spark, folder, "news_archive"), run)
    return ArticleTable(spark, f"{run}/news").read().select(*Qy.NEWS_OUT)


def score_news(layers: MarketLayers, warehouse: str) -> DataFrame:
    """Store the articles of ``layers`` with their sentiment, and each symbol's daily
    sentiment, under ``warehouse``; the scores by url."""
    spark, columns = layers.spark, ["url", "sentiment_score", "sentiment_label"]
    layers.keep("news")
    scores = materialize(sentiment_scores(layers.staged_news).select(*columns), "news-scores")
    layers.news.join(scores, "url", "left").write.parquet(f"{warehouse}/scored_news")
    daily_sentiment(layers.mentions, scores).write.parquet(f"{warehouse}/daily_sentiment")
    return spark.read.parquet(f"{warehouse}/scored_news").filter(F.col("sentiment_score").isNotNull()).select(*columns)


def score_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored news and the symbols' days; the scores by url."""
    return score_news(MarketLayers(spark, folder), run_folder(spark, "sentiment"))


def merge_price_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged daily prices as a table; its rows."""
    return materialize(Qy.merge_price_sources(spark, folder), "merged-prices")


def split_adjusted_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the split-adjusted history as a table; its rows."""
    return materialize(Qy.split_adjusted_history(spark, folder), "adjusted-history")


def combined_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the combined signals as a table; its rows."""
    return materialize(Qy.combined_signals(spark, folder), "combined-signals")


def live_prediction_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the live inference snapshot as a table; its rows."""
    return materialize(Qy.live_prediction_snapshot(spark, folder), "live-snapshot")


def training_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training mart ordered by symbol and date; its rows."""
    rows = Qy.training_mart(spark, folder).repartitionByRange("symbol", "trade_date").sortWithinPartitions("symbol", "trade_date")
    return materialize(rows, "training-mart")
