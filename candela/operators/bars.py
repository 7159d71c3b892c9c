"""Intraday 5-minute bars: storing polls, staging, session roll-ups and reports.

Polls return every bar of a day, so one bar arrives many times.  The stored bar
is its first version with a close: later versions, even corrected ones, never
replace it.  Sessions are (symbol, IST trade date); every window here is
partitioned by session, so its size is bounded by the bars of one day no
matter how many rows a single ticker holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import nan_to_null, price_refusal, rounded, rounded_decimal
from candela.functions.timefn import (MARKET_ZONE, clock_seconds, in_market_hours,
                                      local_date, local_wall_time, seconds_of_day)

BAR_PRICES = ("open", "high", "low", "close")
DATA_END = "2024-01-31"
LOOKBACK_DAYS = 7
REGULAR_FIRST_BAR = "09:15:00"
REGULAR_LAST_BAR = "15:25:00"
BAR_SECONDS = 300


def clean_polls(polls: DataFrame) -> DataFrame:
    """Polled rows that the bar table can take, with NaN prices as NULL."""
    return (polls.filter(price_refusal(BAR_PRICES).isNull()).select("poll_id", "ticker", "bar_time", "polled_at", "volume",
                         *[nan_to_null(F.col(c)).alias(c) for c in BAR_PRICES]))


def refused_bars(polls: DataFrame) -> DataFrame:
    """Polled rows that the bar table can't take, exact repeats once, with the reason."""
    return (polls.select(F.col("poll_id").alias("source_id"), "bar_time", price_refusal(BAR_PRICES).alias("reason"))
            .filter(F.col("reason").isNotNull()).distinct())


def first_bar_versions(polls: DataFrame) -> DataFrame:
    """One stored bar per (ticker, bar_time): the first version by (polled_at, poll_id)
    that the table can take.

    An aggregation rather than a ranking window, so repeated polls of a bar
    are combined map-side before the shuffle.
    """
    order = F.struct("polled_at", "poll_id")
    version = F.struct(*BAR_PRICES, "volume", "polled_at")
    first = (clean_polls(polls).groupBy("ticker", "bar_time")
             .agg(F.min_by(version, order).alias("v")))
    return first.select(
        "ticker", "bar_time",
        *[rounded_decimal(F.col(f"v.{c}"), 12, 4).alias(c) for c in BAR_PRICES],
        F.col("v.volume").cast("bigint").alias("volume"),
        F.col("v.polled_at").alias("ingested_at"))


def _session_columns(bars: DataFrame, zone: str) -> DataFrame:
    wall = local_wall_time(F.col("bar_time"), zone)
    return bars.select(
        F.replace(F.col("ticker"), F.lit(".NS"), F.lit("")).alias("symbol"),
        F.col("ticker").alias("yf_ticker"),
        F.col("bar_time").alias("bar_time_utc"),
        wall.alias("bar_time_ist"),
        F.to_date(wall).alias("trade_date"),
        F.hour(wall).alias("bar_hour_ist"),
        *[F.col(c).cast("double").alias(f"{c}_price") for c in BAR_PRICES],
        F.col("volume"), F.col("ingested_at"))


def stage_bars(bars: DataFrame, as_of: str = DATA_END, days: int = LOOKBACK_DAYS,
               zone: str = MARKET_ZONE) -> DataFrame:
    """Stage the recent stored bars with market-time fields and session positions.

    Keeps close > 0, volume > 0 and bar_time on or after midnight UTC of
    ``as_of`` minus ``days`` (no upper bound).  Adds bar_seq_asc/desc,
    cumulative_volume and bar_return (r6, NULL on a session's first bar).
    """
    start = dt.datetime.combine(dt.date.fromisoformat(as_of) - dt.timedelta(days=days),
                                dt.time(0, 0), tzinfo=dt.timezone.utc)
    kept = bars.filter((F.col("close") > 0) & (F.col("volume") > 0)
                       & (F.col("bar_time") >= F.lit(start)))
    staged = _session_columns(kept, zone)
    session = Window.partitionBy("symbol", "trade_date")
    ordered = session.orderBy("bar_time_utc", "yf_ticker")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("close_price").over(ordered)
    return (staged
            .withColumn("bar_seq_asc", F.row_number().over(ordered))
            .withColumn("bar_seq_desc",
                        (F.count("*").over(session) - F.col("bar_seq_asc") + 1).cast("int"))
            .withColumn("cumulative_volume", F.sum("volume").over(running).cast("bigint"))
            .withColumn("bar_return",
                        rounded(F.try_divide(F.col("close_price") - prev, prev), 6)))


def intraday_bar_returns(bars: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Bar-to-bar returns and session positions over every stored bar, any date."""
    kept = bars.filter((F.col("close") > 0) & (F.col("volume") > 0))
    staged = _session_columns(kept, zone)
    ordered = Window.partitionBy("symbol", "trade_date").orderBy("bar_time_utc", "yf_ticker")
    prev = F.lag("close_price").over(ordered)
    return staged.select(
        "yf_ticker", "bar_time_utc", "symbol", "trade_date", "close_price",
        F.row_number().over(ordered).alias("bar_seq_asc"),
        rounded(F.try_divide(F.col("close_price") - prev, prev), 6).alias("bar_return"))


def roll_up_sessions(bars: DataFrame) -> DataFrame:
    """Bars in session form rolled up to one row per (symbol, trade_date).

    Open of the first bar and close of the last (by bar time, then ticker),
    extremes, summed volume, bar count, VWAP weighting each bar's close (r4,
    NULL on zero volume) and the latest ingest time.  A plain aggregation, so
    every task combines its bars before the shuffle.
    """
    order = F.struct("bar_time_utc", "yf_ticker")
    return bars.groupBy("symbol", "trade_date").agg(
        F.min_by("open_price", order).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order).alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count("*").alias("bar_count"),
        rounded(F.try_divide(F.sum(F.col("close_price") * F.col("volume")),
                             F.sum("volume")), 4).alias("vwap"),
        F.max("ingested_at").alias("ingested_at"))


def session_bars(bars: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Every stored bar with close > 0 and volume > 0 in session form, any date."""
    return _session_columns(bars.filter((F.col("close") > 0) & (F.col("volume") > 0)), zone)


def daily_sessions(staged: DataFrame) -> DataFrame:
    """One daily row per (symbol, trade_date) with VWAP and the return against the
    previous live session."""
    return with_previous_close(roll_up_sessions(staged))


def with_previous_close(sessions: DataFrame) -> DataFrame:
    """Sessions with the close of the symbol's previous one and the return against it."""
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close_price").over(by_date)
    return (sessions.withColumn("prev_close", prev)
            .withColumn("daily_return",
                        rounded(F.try_divide(F.col("close_price") - F.col("prev_close"),
                                             F.col("prev_close")), 6)))


def market_hours_flags(bars: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Each stored bar with whether it opened during regular market hours."""
    return bars.select("ticker", "bar_time",
                       in_market_hours(F.col("bar_time"), zone).alias("is_market_open"))


def bar_revisions(polls: DataFrame) -> DataFrame:
    """Bars polled in two or more versions, with the first (stored) and last versions.

    ``revised`` is true when any version's close or volume differs from the
    first's; that is the case exactly when the smallest and largest
    (close, volume) pairs differ, so one aggregation answers it.
    """
    order = F.struct("polled_at", "poll_id")
    value = F.struct("close", "volume")
    agg = clean_polls(polls).groupBy("ticker", "bar_time").agg(
        F.count_distinct("poll_id").alias("n_versions"),
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("last"),
        F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return agg.filter(F.col("n_versions") >= 2).select(
        "ticker", "bar_time", "n_versions",
        F.col("first.close").alias("first_close"), F.col("last.close").alias("last_close"),
        F.col("first.volume").alias("first_volume"), F.col("last.volume").alias("last_volume"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("revised"))


def late_bars(bars: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Per (ticker, IST trade date), bars first stored after their trading day ended."""
    trade_date = local_date(F.col("bar_time"), zone)
    late = bars.filter(local_date(F.col("ingested_at"), zone) > trade_date)
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros("bar_time")) / 1_000_000)
    return (late.groupBy("ticker", trade_date.alias("trade_date"))
            .agg(F.count("*").alias("late_bars"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds")))


def session_completeness(bars: DataFrame, zone: str = MARKET_ZONE,
                         first_bar: str = REGULAR_FIRST_BAR, last_bar: str = REGULAR_LAST_BAR,
                         bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Regular five-minute slots filled per stored session, and the bars outside them."""
    lo, hi = clock_seconds(first_bar), clock_seconds(last_bar)
    slots = (hi - lo) // bar_seconds + 1
    wall = local_wall_time(F.col("bar_time"), zone)
    secs = seconds_of_day(wall)
    regular = secs.between(lo, hi) & (((secs - lo) % bar_seconds) == 0)
    agg = bars.groupBy("ticker", F.to_date(wall).alias("trade_date")).agg(
        F.count_if(regular).alias("regular_bars"),
        F.count_if(~regular).alias("other_bars"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_bars"))
    return agg.select("ticker", "trade_date", "regular_bars",
                      (F.lit(slots) - F.col("regular_bars")).cast("bigint").alias("missing_bars"),
                      "other_bars", "zero_volume_bars")


def running_vwap(staged: DataFrame) -> DataFrame:
    """Session VWAP up to and including each staged bar."""
    running = (Window.partitionBy("symbol", "trade_date").orderBy("bar_seq_asc")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turnover = F.sum(F.col("close_price") * F.col("volume")).over(running)
    return staged.select("symbol", "yf_ticker", "bar_time_utc", "trade_date", "cumulative_volume",
                         rounded(F.try_divide(turnover, F.col("cumulative_volume")), 4)
                         .alias("running_vwap"))


def session_volatility(staged: DataFrame) -> DataFrame:
    """Realised volatility per staged session from its bar returns."""
    agg = staged.groupBy("symbol", "trade_date").agg(
        F.count("bar_return").alias("n_returns"),
        F.sum(F.col("bar_return") * F.col("bar_return")).alias("_ss"),
        F.max(F.abs("bar_return")).alias("max_abs_return"))
    return agg.select("symbol", "trade_date", "n_returns",
                      F.when(F.col("n_returns") > 0, F.sqrt("_ss")).alias("realized_vol"),
                      "max_abs_return")
