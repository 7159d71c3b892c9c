"""Reports over the price panel, the signals and the watchlist history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.session import materialize


def signal_screen(signals: DataFrame) -> DataFrame:
    """Latest signal row per symbol screened for overbought, oversold and band breaks.

    One output row per condition that holds; NULL comparisons hold nothing.
    """
    from candela.operators.signals import latest_per_symbol
    latest = latest_per_symbol(signals.select("symbol", "trade_date", "close_price", "rsi_14",
                                              "bb_upper", "bb_lower"))
    checks = F.array(
        F.when(F.col("rsi_14") > 70, F.lit("overbought")),
        F.when(F.col("rsi_14") < 30, F.lit("oversold")),
        F.when(F.col("close_price") > F.col("bb_upper"), F.lit("above_band")),
        F.when(F.col("close_price") < F.col("bb_lower"), F.lit("below_band")))
    return (latest.select("symbol", "trade_date", "close_price", "rsi_14",
                          F.explode(F.filter(checks, lambda s: s.isNotNull())).alias("signal"))
            .select("symbol", "signal", "trade_date", "close_price", "rsi_14"))


def golden_cross_events(signals: DataFrame) -> DataFrame:
    """Rows where the golden-cross state flips: 'golden' for 0 to 1, 'death' for 1 to 0."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("golden_cross_20_50").over(w)
    flagged = signals.select("symbol", "trade_date", "close_price", "ema_20", "ema_50",
                             "golden_cross_20_50", prev.alias("_prev"))
    return (flagged.filter(F.col("_prev").isNotNull()
                           & (F.col("_prev") != F.col("golden_cross_20_50")))
            .select("symbol", "trade_date",
                    F.when(F.col("golden_cross_20_50") == 1, "golden").otherwise("death")
                    .alias("event"), "close_price", "ema_20", "ema_50"))


def sector_daily_returns(features: DataFrame, directory: DataFrame) -> DataFrame:
    """Equal-weight mean daily return per sector and date; unlisted symbols and
    NULL sectors form the NULL sector."""
    sectors = directory.select("symbol", "sector").dropDuplicates(["symbol"])
    rows = features.filter(F.col("daily_return").isNotNull()).select(
        "symbol", "trade_date", "daily_return").join(sectors, "symbol", "left")
    return rows.groupBy("sector", "trade_date").agg(
        F.count("*").alias("n_symbols"), F.avg("daily_return").alias("avg_return"))


def news_return_correlation(signals: DataFrame) -> DataFrame:
    """Pearson correlation of daily news count with the next row's return per symbol."""
    rows = signals.filter(F.col("next_daily_return").isNotNull())
    x = F.col("news_article_count").cast("double")
    # covariance over the product of deviations; try_divide keeps a zero
    # variance from raising under ANSI mode (the guard below nulls it anyway).
    agg = rows.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.try_divide(F.covar_samp(x, "next_daily_return"),
                     F.stddev_samp(x) * F.stddev_samp("next_daily_return")).alias("_corr"),
        F.var_samp(x).alias("_vx"),
        F.var_samp("next_daily_return").alias("_vy"))
    ok = (F.col("n_rows") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("symbol", "n_rows", F.when(ok, F.col("_corr")).alias("corr"))


def watchlist_yearly_returns(watchlist: DataFrame) -> DataFrame:
    """Calendar-year return per watchlist ticker from its first and last adjusted close."""
    agg = watchlist.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count("*").alias("trading_days"),
        F.min_by("adj_close", "date").alias("first_close"),
        F.max_by("adj_close", "date").alias("last_close"))
    return agg.select("ticker", "year", "trading_days", "first_close", "last_close",
                      (F.try_divide(F.col("last_close").cast("double"),
                                    F.col("first_close").cast("double")) - 1).alias("year_return"))


def symbol_history_coverage(merged: DataFrame) -> DataFrame:
    """Span, rows per source and the longest calendar gap of each symbol's prices."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    gaps = merged.select("symbol", "trade_date", "price_source",
                         F.datediff("trade_date", F.lag("trade_date").over(w)).alias("_gap"))
    return gaps.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("price_source") == "kaggle").alias("kaggle_rows"),
        F.count_if(F.col("price_source") == "yfinance").alias("live_rows"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"))


def daily_top_movers(features: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest gainers and losers by daily return per trading date."""
    rows = features.filter(F.col("daily_return").isNotNull()).select(
        "trade_date", "symbol", "daily_return", "close_price")
    up = Window.partitionBy("trade_date").orderBy(F.col("daily_return").desc(), F.col("symbol"))
    down = Window.partitionBy("trade_date").orderBy(F.col("daily_return").asc(), F.col("symbol"))
    gainers = rows.withColumn("rank", F.row_number().over(up)).filter(F.col("rank") <= k) \
        .withColumn("side", F.lit("gainer"))
    losers = rows.withColumn("rank", F.row_number().over(down)).filter(F.col("rank") <= k) \
        .withColumn("side", F.lit("loser"))
    return gainers.unionByName(losers).select("trade_date", "side", "rank", "symbol",
                                              "daily_return", "close_price")


def live_history_conflicts(staged_history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Symbol-dates held by both staged history and live sessions, with both closes."""
    h = staged_history.select("symbol", "trade_date", F.col("close_price").alias("history_close"),
                              F.col("volume").alias("history_volume"))
    live = sessions.select("symbol", "trade_date", F.col("close_price").alias("live_close"),
                           F.col("volume").alias("live_volume"))
    return h.join(live, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "history_close", "live_close", "history_volume", "live_volume",
        (F.col("live_close") - F.col("history_close")).alias("close_diff"))


def weekly_bars(merged: DataFrame) -> DataFrame:
    """Merged daily prices rolled up to ISO weeks (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("trade_date")).cast("date")
    return merged.groupBy("symbol", week.alias("week_start")).agg(
        F.min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count("*").alias("trading_days"),
        F.count_if(F.col("price_source") == "yfinance").alias("live_days"))


def return_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily returns per calendar year.

    percentile_approx returns input values; with ``accuracy`` 10,000 the rank
    error is at most n / 10,000.
    """
    rows = features.filter(F.col("daily_return").isNotNull())
    agg = rows.groupBy(F.year("trade_date").alias("year")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy).alias("_q"))
    return agg.select("year", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))



def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` per ``group``; the mean of the middle two of an even number.

    Equal values are counted together, then sorted by ranges, so a group may spread over
    many tasks.  The counts of earlier ranges tell which of a range's values
    stand in the middle.  NULLs don't count.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    placed = materialize(counts.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()), "value-counts")
    by_range = Window.partitionBy("_group").orderBy("_range")
    ranges = placed.groupBy("_group", "_range").agg(F.sum("_n").alias("_held")).select(
        "_group", "_range", (F.sum("_held").over(by_range) - F.col("_held")).alias("_earlier"),
        F.sum("_held").over(Window.partitionBy("_group")).alias("_all"))
    upto = F.col("_earlier") + F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_value"))
    middle = (placed.join(ranges, ["_group", "_range"]).withColumn("_upto", upto)
              .filter((F.col("_upto") >= F.floor((F.col("_all") + 1) / 2)) & (F.col("_upto") - F.col("_n") < F.floor(F.col("_all") / 2) + 1)))
    return middle.groupBy(F.col("_group").alias(group)).agg(((F.min("_value") + F.max("_value")) / 2).alias("median"))


SCREENS = {"overbought": "rsi_14 > 70", "oversold": "rsi_14 < 30", "above_band": "close_price > bb_upper", "below_band": "close_price < bb_lower"}
TREND_FLAGS = ("price_above_ema20", "price_above_ema50", "price_above_ema200", "golden_cross_20_50")


def signal_forward_returns(signals: DataFrame) -> DataFrame:
    """For each trading signal, the returns of the sessions that follow the rows where it holds."""
    tests = {f: f"{f} = 1" for f in TREND_FLAGS} | SCREENS | {"all": "true"}
    holding = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(name)) for name, test in tests.items()]))
    held = signals.filter(F.col("next_daily_return").isNotNull()).select(F.explode(holding).alias("signal"), "next_daily_return")
    found = held.groupBy("signal").agg(F.count("*").alias("n_rows"), F.avg("next_daily_return").alias("mean_return"),
                                       F.avg((F.col("next_daily_return") > 0).cast("double")).alias("up_share"))
    names = signals.sparkSession.createDataFrame([(name,) for name in tests], "signal string")
    return (names.join(found, "signal", "left").join(exact_medians(held, "signal", "next_daily_return"), "signal", "left")
            .select("signal", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "mean_return", F.col("median").alias("median_return"), "up_share"))
