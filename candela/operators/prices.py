"""Daily price panel: staging, merging history with live sessions, and price features.

The panel has one row per (symbol, trade_date).  Per-symbol windows count rows,
not calendar days, so gaps are ignored.  A symbol has at most one row per
trading day, so a per-symbol window is bounded by the length of its history
whatever the size of the data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import rounded

TURNOVER_DIVISOR = 1e10

MERGED_COLUMNS = ("symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
                  "vwap", "volume", "turnover_cr", "pct_deliverable", "deliverable_vol", "trades",
                  "price_source")


def stage_history(history: DataFrame) -> DataFrame:
    """Stored daily history as staged prices.

    Keeps rows with a symbol, a date, close > 0 and open > 0 (a NULL open
    drops the row); prices become doubles; NULL liquidity fields become 0;
    turnover_cr = turnover (NULL as 0) / 1e10, as the source model divides.
    """
    kept = history.filter(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()
                          & (F.col("close") > 0) & (F.col("open") > 0))
    return kept.select(
        "symbol", "series", "trade_date",
        F.col("prev_close").cast("double").alias("prev_close"),
        F.col("open").cast("double").alias("open_price"),
        F.col("high").cast("double").alias("high_price"),
        F.col("low").cast("double").alias("low_price"),
        F.col("close").cast("double").alias("close_price"),
        F.col("vwap").cast("double").alias("vwap"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("volume"),
        (F.coalesce(F.col("turnover"), F.lit(0)).cast("double") / TURNOVER_DIVISOR).alias("turnover_cr"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce(F.col("deliverable_vol"), F.lit(0)).cast("bigint").alias("deliverable_vol"),
        F.coalesce(F.col("pct_deliverable"), F.lit(0)).cast("double").alias("pct_deliverable"))


def merge_price_sources(staged_history: DataFrame, sessions: DataFrame) -> DataFrame:
    """One price row per (symbol, trade_date); where a live session exists its whole
    row wins, including its NULL delivery and trade fields.

    Both sources hold one row per key.  Their union is ranked in a window
    partitioned by symbol and ordered by (trade_date, live first), and a row
    whose predecessor has the same date is the history row that lost.  The
    price features need exactly this partitioning, so the merge adds no
    shuffle of its own and each source is read once.
    """
    live = sessions.select(
        "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "vwap",
        F.col("volume").cast("bigint").alias("volume"),
        F.lit(None).cast("double").alias("turnover_cr"),
        F.lit(None).cast("double").alias("pct_deliverable"),
        F.lit(None).cast("bigint").alias("deliverable_vol"),
        F.lit(None).cast("bigint").alias("trades"),
        F.lit("yfinance").alias("price_source"), F.lit(0).alias("_prio"))
    hist = staged_history.select(*MERGED_COLUMNS[:-1], F.lit("kaggle").alias("price_source"),
                                 F.lit(1).alias("_prio"))
    w = Window.partitionBy("symbol").orderBy("trade_date", "_prio")
    replaced = F.lag("trade_date").over(w).eqNullSafe(F.col("trade_date"))
    return (hist.unionByName(live).withColumn("_replaced", replaced)
            .filter(~F.col("_replaced")).select(*MERGED_COLUMNS))


def price_features(merged: DataFrame) -> DataFrame:
    """Add return, gap, range, delivery and volume z-score features.

    daily_return, overnight_gap and log_return use the previous row's close
    and are NULL unless it is positive.  The "20-day" z-score uses the 19
    preceding rows and needs at least 10 of them and a non-zero deviation.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prior19 = w.rowsBetween(-19, -1)
    prev = F.lag("close_price").over(w)
    n = F.count("volume").over(prior19)
    mean = F.avg("volume").over(prior19)
    sd = F.stddev_samp("volume").over(prior19)
    return (merged
            .withColumn("_prev", prev)
            .withColumn("daily_return", F.when(F.col("_prev") > 0, rounded(
                (F.col("close_price") - F.col("_prev")) / F.col("_prev"), 6)))
            .withColumn("overnight_gap", F.when(F.col("_prev") > 0, rounded(
                (F.col("open_price") - F.col("_prev")) / F.col("_prev"), 6)))
            .withColumn("intraday_range_pct", rounded(F.try_divide(
                F.col("high_price") - F.col("low_price"), F.col("open_price")), 6))
            .withColumn("log_return", F.when(F.col("_prev") > 0, rounded(
                F.ln(F.col("close_price") / F.col("_prev")), 8)))
            .withColumn("delivery_ratio", rounded(F.try_divide(
                F.col("deliverable_vol"), F.col("volume")), 6))
            .withColumn("volume_zscore_20d", F.when(
                (n >= 10) & (sd != 0), rounded((F.col("volume") - mean) / sd, 4)))
            .drop("_prev"))


INDICATOR_COLUMNS = ("rsi_14", "macd_line", "macd_signal", "macd_histogram", "ema_20", "ema_50",
                     "ema_200", "bb_middle", "bb_upper", "bb_lower", "bb_pct_b")


def with_indicators(features: DataFrame) -> DataFrame:
    """Every price-feature row with RSI, moving-average MACD, simple moving
    averages and Bollinger bands added; NULL on rows without a daily return.

    Frames count only the rows with a daily return, per symbol by date, so a
    row without one never enters an average.  The window is partitioned by
    (symbol, has no return): the rows with a return form their own frames in
    the same pass that already sorts each symbol by date, and no join back to
    the features is needed.  A hash partitioning on symbol satisfies this
    window, so it adds a sort but no shuffle after the feature windows.

    As in the source models, every "EMA" (those inside MACD too) is a plain
    moving average, and RSI uses plain means of the 14 preceding returns.
    """
    has_return = F.col("daily_return").isNotNull()
    w = Window.partitionBy(F.col("symbol"), ~has_return).orderBy("trade_date")

    def last(n: int):
        return w.rowsBetween(-(n - 1), Window.currentRow)

    # Closes have four places.  Summed as whole numbers they give exact means, so a mean
    # that lies between two roundings is rounded up, whatever the order of the sum.
    # For the same reason, a frame's sum is the difference of two running sums: each row takes the
    # same few steps, however long the frame.
    units = F.round(F.col("close_price") * 10_000).cast("bigint")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def mean_close(n: int):
        total, count = (F.col(c) - F.lag(c, n, 0).over(w) for c in ("_total", "_count"))
        return F.try_divide(total, count * 10_000)

    prior14 = w.rowsBetween(-14, -1)
    gain = F.avg(F.greatest(F.col("daily_return"), F.lit(0.0))).over(prior14)
    loss = F.avg(F.greatest(-F.col("daily_return"), F.lit(0.0))).over(prior14)
    staged = (features
              .withColumn("_total", F.coalesce(F.sum(units).over(so_far), F.lit(0)))
              .withColumn("_count", F.count(units).over(so_far))
              .withColumn("_g", gain).withColumn("_l", loss)
              .withColumn("_m12", mean_close(12))
              .withColumn("_m26", mean_close(26))
              .withColumn("_m20", mean_close(20))
              .withColumn("_sd20", F.stddev_samp("close_price").over(last(20)))
              .withColumn("_m50", mean_close(50))
              .withColumn("_m200", mean_close(200))
              .withColumn("_line", F.col("_m12") - F.col("_m26")))
    staged = staged.withColumn("_signal", F.avg("_line").over(last(9)))
    rsi = (F.when(F.col("_g").isNull(), F.lit(None).cast("double"))
           .when(F.col("_l") == 0, F.lit(100.0))
           .otherwise(rounded(100 - 100 / (1 + F.col("_g") / F.col("_l")), 4)))
    lower_raw = F.col("_m20") - 2 * F.col("_sd20")
    values = {
        "rsi_14": rsi,
        "macd_line": rounded(F.col("_line"), 6),
        "macd_signal": rounded(F.col("_signal"), 6),
        "macd_histogram": rounded(F.col("_line") - F.col("_signal"), 6),
        "ema_20": rounded(F.col("_m20"), 4),
        "ema_50": rounded(F.col("_m50"), 4),
        "ema_200": rounded(F.col("_m200"), 4),
        "bb_middle": rounded(F.col("_m20"), 4),
        "bb_upper": rounded(F.col("_m20") + 2 * F.col("_sd20"), 4),
        "bb_lower": rounded(lower_raw, 4),
        "bb_pct_b": rounded(F.try_divide(F.col("close_price") - lower_raw, 4 * F.col("_sd20")), 6),
    }
    return staged.select(*features.columns,
                         *[F.when(has_return, values[c]).alias(c) for c in INDICATOR_COLUMNS])


def technical_indicators(features: DataFrame) -> DataFrame:
    """The indicator rows: one per price-feature row with a daily return."""
    return (with_indicators(features).filter(F.col("daily_return").isNotNull())
            .select("symbol", "trade_date", "close_price", "daily_return", "log_return",
                    *INDICATOR_COLUMNS))
