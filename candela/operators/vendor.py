"""Vendor daily quotes: ticker mapping, history backfill, watchlist history, unpivot.

A listed symbol's vendor ticker is its override when it has one, else the
symbol with the exchange suffix.  Joins against the symbol directory are left
to Spark's size-checked automatic broadcast: the directory is one row per
listed symbol, and beyond the broadcast threshold Spark falls back to a
shuffle join by itself.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import nan_to_null, price_refusal, rounded_decimal

EXCHANGE_SUFFIX = ".NS"
BACKFILL_START = "2021-05-01"
DATA_END = "2024-01-31"
QUOTE_PRICES = ("open", "high", "low", "close")


def vendor_ticker(symbol: F.Column, override: F.Column, suffix: str = EXCHANGE_SUFFIX) -> F.Column:
    return F.coalesce(override, F.concat(symbol, F.lit(suffix)))


def tickers_for_symbols(symbols: DataFrame, directory: DataFrame,
                        suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """(symbol, ticker) for each given symbol: the listed override, else symbol + suffix."""
    overrides = directory.filter(F.col("ticker_override").isNotNull()).select(
        "symbol", "ticker_override").dropDuplicates(["symbol"])
    return (symbols.select("symbol").distinct().join(overrides, "symbol", "left")
            .select("symbol", vendor_ticker(F.col("symbol"), F.col("ticker_override"), suffix)
                    .alias("ticker")))


def listed_tickers(directory: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """(symbol, ticker) for every listed symbol."""
    return directory.select("symbol", vendor_ticker(F.col("symbol"), F.col("ticker_override"),
                                                    suffix).alias("ticker")).distinct()


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """NaN prices become NULL."""
    return quotes.select(*[nan_to_null(F.col(c)).alias(c) if c in QUOTE_PRICES else F.col(c)
                           for c in quotes.columns])


def backfill_candidates(vendor: DataFrame, directory: DataFrame,
                        history_symbols: DataFrame | None,
                        start: str = BACKFILL_START, end: str = DATA_END) -> DataFrame:
    """Backfill quotes conformed to history rows, one per (symbol, trade_date).

    prev_close is the previous date's close within the same (ticker, batch), or NULL if
    that date has none; of several, the lowest quote's counts.  It is taken before any row
    is dropped, as the batch came back.  Tickers map
    to listed symbols that already have history (all listed symbols when
    ``history_symbols`` is None, for callers that apply that rule themselves);
    others are skipped.  Dates are kept in [start, end], quotes dropped that
    have no close or a price that the table can't take, and the lowest batch wins a key.
    """
    quotes = clean_quotes(vendor.filter(F.col("feed") == "backfill"))
    day = F.unix_date("date")
    earlier = (Window.partitionBy("ticker", "batch_no").orderBy(day)
               .rangeBetween(Window.unboundedPreceding, -1))
    latest = F.max(F.struct(day, F.col("close").isNotNull(), -F.col("quote_id"), "close")).over(earlier)
    quotes = quotes.withColumn("prev_close", latest["close"])
    mapping = listed_tickers(directory)
    if history_symbols is not None:
        mapping = mapping.join(history_symbols.select("symbol").distinct(), "symbol", "left_semi")
    kept = (quotes.join(mapping, "ticker")
            .filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .filter(price_refusal(QUOTE_PRICES).isNull()))
    first = Window.partitionBy("symbol", "date").orderBy("batch_no", "quote_id")
    return (kept.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
            .select("symbol", "ticker", F.col("date").alias("trade_date"), "batch_no",
                    "prev_close", *QUOTE_PRICES, "volume"))


def conform_backfill(candidates: DataFrame) -> DataFrame:
    """Candidates typed as history table rows: series EQ, prices decimal(12,4),
    and the fields the vendor does not supply as typed NULLs."""
    return candidates.select(
        "symbol", "trade_date", F.lit("EQ").alias("series"),
        *[rounded_decimal(F.col(c), 12, 4).alias(c) for c in ("prev_close",) + QUOTE_PRICES],
        F.lit(None).cast("decimal(12,4)").alias("vwap"),
        F.col("volume").cast("bigint").alias("volume"),
        F.lit(None).cast("decimal(20,4)").alias("turnover"),
        F.lit(None).cast("bigint").alias("trades"),
        F.lit(None).cast("bigint").alias("deliverable_vol"),
        F.lit(None).cast("decimal(8,4)").alias("pct_deliverable"))


def backfill_rows(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Conformed backfill rows for the keys that history lacks (stored rows win)."""
    missing = candidates.join(history.select("symbol", "trade_date"),
                              ["symbol", "trade_date"], "left_anti")
    return conform_backfill(missing)


def history_with_backfill(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """The history table after the backfill: every stored row, plus the conformed
    candidate of each key the table lacks, for symbols the table already holds.

    One union shuffled once by symbol: a symbol-wide window tells whether the
    symbol has stored rows, and a (symbol, trade_date) ranking lets the stored
    row win its key.  Both windows run on the same partitioning, and a key
    holds at most one stored row and one candidate, so no group grows with
    the data beyond one symbol's trading days.
    """
    from candela.operators.history import HISTORY_COLUMNS
    cols = list(HISTORY_COLUMNS)
    both = (history.select(*cols, F.lit(0).alias("_src"))
            .unionByName(conform_backfill(candidates).select(*cols, F.lit(1).alias("_src"))))
    by_symbol = Window.partitionBy("symbol")
    by_key = Window.partitionBy("symbol", "trade_date").orderBy("_src")
    ranked = (both.withColumn("_held", F.min("_src").over(by_symbol) == 0)
              .withColumn("_rank", F.row_number().over(by_key)))
    return ranked.filter(F.col("_held") & (F.col("_rank") == 1)).select(*cols)


def backfill_load_report(candidates: DataFrame, inserted: DataFrame, history_symbols: DataFrame,
                         directory: DataFrame) -> DataFrame:
    """Offered, inserted and skipped backfill quotes per requested ticker, plus a total row.

    Requested tickers are the vendor tickers of the history symbols; a ticker
    that offered nothing has status 'empty'.
    """
    requested = tickers_for_symbols(history_symbols, directory)
    offered = candidates.groupBy("symbol").agg(F.count("*").alias("offered"))
    added = inserted.groupBy("symbol").agg(F.count("*").alias("inserted"))
    per_ticker = (requested.join(offered, "symbol", "left").join(added, "symbol", "left")
                  .select("ticker",
                          F.coalesce("offered", F.lit(0)).cast("bigint").alias("offered"),
                          F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted")))
    rolled = (per_ticker.rollup("ticker")
              .agg(F.sum("offered").cast("bigint").alias("offered"),
                   F.sum("inserted").cast("bigint").alias("inserted"),
                   F.grouping("ticker").alias("_total")))
    return rolled.select(
        "ticker", "offered", "inserted",
        (F.col("offered") - F.col("inserted")).alias("skipped"),
        F.when(F.col("_total") == 1, F.lit(None).cast("string"))
        .when(F.col("offered") == 0, "empty").otherwise("ok").alias("status"))


def load_report(requested: DataFrame, offered: DataFrame, inserted: DataFrame) -> DataFrame:
    """Rows offered to a table, inserted and skipped, per requested ticker, plus a total row.

    ``offered`` and ``inserted`` hold one row per item with its ``ticker``.  A requested
    ticker that offered nothing has status 'empty'.  The total row, which has no ticker
    and no status, is there even when nothing was requested.  Items without a ticker
    aren't counted.
    """
    def counts(df: DataFrame, offers: int, inserts: int) -> DataFrame:
        return df.filter(F.col("ticker").isNotNull()).select(
            "ticker", F.lit(offers).cast("bigint").alias("offered"), F.lit(inserts).cast("bigint").alias("inserted"))

    items = counts(offered, 1, 0).unionByName(counts(inserted, 0, 1))
    known = requested.select("ticker").distinct()
    items = counts(known, 0, 0).unionByName(items.join(known, "ticker", "left_semi"))
    total = known.sparkSession.range(1).select(F.lit(None).cast("string").alias("ticker"),
                                               F.lit(0).cast("bigint").alias("offered"), F.lit(0).cast("bigint").alias("inserted"))
    per_ticker = items.groupBy("ticker").agg(F.sum("offered").alias("offered"), F.sum("inserted").alias("inserted"))
    both = per_ticker.withColumn("ticker", F.explode(F.array("ticker", F.lit(None)))).unionByName(total)
    return (both.groupBy("ticker").agg(F.sum("offered").alias("offered"), F.sum("inserted").alias("inserted"))
            .select("ticker", "offered", "inserted", (F.col("offered") - F.col("inserted")).alias("skipped"),
                    F.when(F.col("ticker").isNotNull(), F.when(F.col("offered") == 0, "empty").otherwise("ok")).alias("status")))


def last_quoted(vendor: DataFrame, feed: str) -> str:
    """The last day that a feed has quotes for; today if it has none."""
    return str(vendor.filter(F.col("feed") == feed).agg(F.max(F.col("date").cast("date"))).first()[0] or dt.date.today())


def watchlist_tickers(directory: DataFrame) -> DataFrame:
    """The vendor tickers of the symbols on the watchlist."""
    return listed_tickers(directory.filter(F.col("on_watchlist"))).select("ticker").distinct()


def judged_watchlist_quotes(vendor: DataFrame, directory: DataFrame, as_of: str = DATA_END,
                            years: int = 10) -> DataFrame:
    """All quotes that the watchlist's tickers have in the years up to ``as_of``, with the
    ``reason`` why the watchlist table can't take one."""
    end = dt.date.fromisoformat(as_of)
    start = (pd.Timestamp(end) - pd.DateOffset(years=years)).date()
    return (clean_quotes(vendor.filter(F.col("feed") == "watchlist"))
            .join(watchlist_tickers(directory), "ticker", "left_semi")
            .filter(F.col("date").between(F.lit(start), F.lit(end)))
            .withColumn("reason", price_refusal(QUOTE_PRICES)))


def watchlist_quotes(vendor: DataFrame, directory: DataFrame, as_of: str = DATA_END,
                     years: int = 10) -> DataFrame:
    """The watchlist's quotes in the years up to ``as_of`` that its table can take."""
    return judged_watchlist_quotes(vendor, directory, as_of, years).filter(F.col("reason").isNull()).drop("reason")


def refused_quotes(vendor: DataFrame, directory: DataFrame, as_of: str = DATA_END) -> DataFrame:
    """The watchlist's quotes that its table can't take, with the reason."""
    return (judged_watchlist_quotes(vendor, directory, as_of).filter(F.col("reason").isNotNull())
            .select(F.col("quote_id").alias("source_id"), "reason"))


def watchlist_history(vendor: DataFrame, directory: DataFrame, as_of: str = DATA_END,
                      years: int = 10) -> DataFrame:
    """Ten years of daily bars for watchlist tickers, one row per (ticker, date).

    The lowest quote_id wins a key; adj_close equals close.
    """
    quotes = watchlist_quotes(vendor, directory, as_of, years)
    first = Window.partitionBy("ticker", "date").orderBy("quote_id")
    kept = quotes.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
    return kept.select("ticker", "date",
                       *[rounded_decimal(F.col(c), 12, 4).alias(c) for c in QUOTE_PRICES],
                       F.col("volume").cast("bigint").alias("volume"),
                       rounded_decimal(F.col("close"), 12, 4).alias("adj_close"))


def history_vendor_divergence(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Vendor backfill close against stored history close on dates both hold."""
    vendor = candidates.select("symbol", "trade_date",
                               rounded_decimal(F.col("close"), 12, 4).alias("vendor_close"))
    both = history.select("symbol", "trade_date", F.col("close").alias("history_close")).join(
        vendor, ["symbol", "trade_date"])
    from candela.functions.numeric import rounded
    diff = F.try_divide((F.col("vendor_close") - F.col("history_close")) * 100,
                        F.col("history_close"))
    return both.select("symbol", "trade_date", "history_close", "vendor_close",
                       rounded(diff, 6).alias("close_diff_pct"))


def unpivot_quotes(wide: DataFrame, directory: DataFrame, id_column: str = "date") -> DataFrame:
    """Turn one struct column per ticker back into one row per (date, ticker).

    A NULL struct, or one whose fields are all NULL, gives no row (NaN is a
    value).  symbol is the listed symbol whose vendor ticker is the column
    name, NULL when none is.  The columns are exploded as one array, since an
    unpivot compiles a projection for each of them in every task.
    """
    tickers = [c for c in wide.columns if c != id_column]
    cells = F.array(*[F.struct(F.lit(t).alias("ticker"), F.col(f"`{t}`").alias("q")) for t in tickers])
    long = wide.select(id_column, F.explode(cells).alias("cell")).select(id_column, "cell.*")
    fields = ("open", "high", "low", "close", "volume")
    present = F.col("q").isNotNull()
    any_value = F.lit(False)
    for f in fields:
        any_value = any_value | F.col(f"q.{f}").isNotNull()
    rows = long.filter(present & any_value).select(
        id_column, "ticker", *[F.col(f"q.{f}").alias(f) for f in fields])
    mapping = listed_tickers(directory).dropDuplicates(["ticker"])
    return rows.join(mapping, "ticker", "left").select(
        id_column, "ticker", "symbol", "open", "high", "low", "close",
        F.col("volume").cast("bigint").alias("volume"))
