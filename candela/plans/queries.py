"""Jobs over a folder of raw tables, one function per published table or report.

Every function takes a session and the folder holding the raw tables and
returns a DataFrame built from those tables; nothing is computed until the
caller acts on it (except where a job must fit a model or write tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import analytics as A
from candela.operators import bars as B
from candela.operators import history as H
from candela.operators import news as N
from candela.operators import quality as Q
from candela.operators import vendor as V
from candela.plans.layers import MarketLayers
from candela.sources.raw import read_table

# The published columns of the stored tables; their surrogate id and load
# time are kept in storage but are not part of the published rows.
HISTORY_OUT = list(H.HISTORY_COLUMNS)
BACKFILL_OUT = ["symbol", "trade_date", "series", "prev_close", "open", "high", "low", "close",
                "volume"]
NEWS_OUT = ["url", "source", "title", "description", "published_at", "raw_text"]


def layers(spark: SparkSession, folder: str) -> MarketLayers:
    return MarketLayers(spark, folder)


# -- daily history --------------------------------------------------------------

def load_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, deduplicated history table loaded from the landed history file."""
    return layers(spark, folder).history.select(*HISTORY_OUT)


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every history line that does not reach the history table, with its reason."""
    return H.history_rejects(layers(spark, folder).history_lines)


def history_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(symbol, date) pairs on two or more complete lines of the history file."""
    return H.history_duplicate_keys(layers(spark, folder).history_lines)


def history_split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Likely splits and consolidations in the history file and in its restated copy."""
    found = [H.split_candidates(read_table(spark, folder, name)).select(F.lit(name).alias("source_table"), "*")
             for name in ("equity_history", "history_restated")]
    return found[0].unionByName(found[1])


def backfill_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor backfill rows inserted for history keys the table lacks."""
    return layers(spark, folder).backfill.select(*BACKFILL_OUT)


def backfill_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Offered, inserted and skipped backfill quotes per requested ticker, with a total."""
    L = layers(spark, folder)
    return V.backfill_load_report(L.backfill_candidates, L.backfill, L.history_symbols, L.directory)


def load_watchlist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ten years of daily bars for watchlist tickers."""
    return layers(spark, folder).watchlist


def split_adjusted_history(spark: SparkSession, folder: str) -> DataFrame:
    """The restated history on each symbol's latest share basis."""
    return H.split_adjusted(read_table(spark, folder, "history_restated"))


def missing_session_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of market sessions that a stored symbol lacks, with the ticker to request them by."""
    L = layers(spark, folder)
    missing = H.missing_sessions(L.history_filled)
    return missing.join(V.tickers_for_symbols(L.history_symbols, L.directory), "symbol").select(
        "symbol", "ticker", "from_date", "to_date", "n_sessions")


def live_fetch_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor ticker requested for each symbol of the history table."""
    L = layers(spark, folder)
    return V.tickers_for_symbols(L.history_symbols, L.directory)


def history_vendor_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor backfill close against stored close on dates both hold."""
    L = layers(spark, folder)
    return V.history_vendor_divergence(L.history, L.backfill_candidates)


def stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Staged daily history (after the backfill)."""
    return layers(spark, folder).staged_history


# -- intraday bars --------------------------------------------------------------

def ingest_live_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table: every polled bar once, as first seen."""
    return layers(spark, folder).bars


def stage_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The last week of stored bars with market-time fields and session positions."""
    return layers(spark, folder).staged_bars


def live_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows rolled up from the staged bars, with VWAP and session return."""
    return layers(spark, folder).sessions


def intraday_bar_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-to-bar returns over every stored bar, with no look-back limit."""
    return B.intraday_bar_returns(layers(spark, folder).bars)


def market_hours_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored bar flagged by whether it opened in regular market hours."""
    return B.market_hours_flags(layers(spark, folder).bars)


def bar_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose later polls disagree with the stored first version."""
    return B.bar_revisions(layers(spark, folder).polls)


def late_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bars first stored after their IST trading day ended, per ticker and session."""
    return B.late_bars(layers(spark, folder).bars)


def session_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Regular five-minute slots filled per stored session."""
    return B.session_completeness(layers(spark, folder).bars)


def intraday_vwap_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Running session VWAP at every staged bar."""
    return B.running_vwap(layers(spark, folder).staged_bars)


def session_realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Realised volatility per staged session."""
    return B.session_volatility(layers(spark, folder).staged_bars)


# -- price panel ----------------------------------------------------------------

def merge_price_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One price row per symbol and date; live sessions win whole."""
    return layers(spark, folder).merged


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Merged prices with return, gap, range, delivery and volume z-score features."""
    return layers(spark, folder).features


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """RSI, MACD, moving averages and Bollinger bands per symbol."""
    return layers(spark, folder).indicators


def live_history_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-dates held by both history and live sessions."""
    L = layers(spark, folder)
    return A.live_history_conflicts(L.staged_history, L.sessions)


def symbol_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span, rows per source and longest calendar gap per symbol."""
    return A.symbol_history_coverage(layers(spark, folder).merged)


def weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merged daily prices rolled up to ISO weeks."""
    return A.weekly_bars(layers(spark, folder).merged)


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest gainers and losers per trading date."""
    return A.daily_top_movers(layers(spark, folder).features)


def sector_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weight average daily return per sector and date."""
    L = layers(spark, folder)
    return A.sector_daily_returns(L.features, L.directory)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate yearly 5th, 50th and 95th percentiles of daily returns."""
    return A.return_quantiles(layers(spark, folder).features)


def watchlist_yearly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year return per watchlist ticker."""
    return A.watchlist_yearly_returns(layers(spark, folder).watchlist)


# -- news -----------------------------------------------------------------------

def ingest_news_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The article table after upserting the flattened search responses."""
    return layers(spark, folder).news.select(*NEWS_OUT)


def news_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Account of one news load: dropped, repeated, inserted and updated articles."""
    L = layers(spark, folder)
    return N.ingest_report(L.payloads, L.archive)


def stage_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored news normalised for symbol matching."""
    return layers(spark, folder).staged_news


def article_symbol_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every (article, symbol) pair where the symbol occurs in the article text."""
    return layers(spark, folder).mentions.drop("title_clean")


def daily_news_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles mentioning each symbol per day, with a sample headline."""
    return layers(spark, folder).daily_news


def top_mentioned_symbols_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The three most mentioned symbols per day."""
    return N.top_mentioned_daily(layers(spark, folder).daily_news)


def publisher_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per publisher and day in the stored news table."""
    return N.publisher_daily_counts(layers(spark, folder).news)


def approx_symbol_news_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct articles mentioning each symbol."""
    return N.news_reach(layers(spark, folder).mentions)


def approx_top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten publishers with the most flattened articles."""
    return N.top_publishers(layers(spark, folder).payloads)


def search_term_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate news search terms per symbol, validated."""
    return layers(spark, folder).search_terms


def news_search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted OR-queries of ten valid search terms."""
    return N.search_queries(layers(spark, folder).search_chunks)


def recent_articles_per_query(spark: SparkSession, folder: str) -> DataFrame:
    """Newest 100 articles of the last 72 hours per search query."""
    L = layers(spark, folder)
    return N.recent_articles(L.search_chunks, L.news, as_of=L.news_as_of)


# -- signals and marts ----------------------------------------------------------

def combined_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Price features, indicators and daily news per symbol and date."""
    return layers(spark, folder).signals


def training_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-feature training table with a time split and next-close target."""
    return layers(spark, folder).training_mart


def live_prediction_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One inference row per symbol."""
    return layers(spark, folder).live_snapshot


def news_sentiment_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mention counts with the same-day close and return."""
    return layers(spark, folder).news_mart


def signal_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest signal row per symbol screened for RSI and band extremes."""
    return A.signal_screen(layers(spark, folder).signals)


def signal_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The return of the session after each trading signal, beside that of all sessions."""
    return A.signal_forward_returns(layers(spark, folder).signals)


def golden_cross_events(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where the 20-row average crosses the 50-row average."""
    return A.golden_cross_events(layers(spark, folder).signals)


def news_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, correlation of daily news count with the next return."""
    return A.news_return_correlation(layers(spark, folder).signals)


# -- training data quality ------------------------------------------------------

def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, symbols, date range and first symbols of the training table."""
    return Q.dataset_profile(layers(spark, folder).training_mart)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULLs per column of the training table."""
    return Q.null_profile(layers(spark, folder).training_mart)


def data_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The declared not-null, unique, accepted-values and unique-combination tests.

    As in a warehouse, the tests run on built tables: the layers they read
    are stored first, so each layer is computed once for all the tests.
    """
    L = layers(spark, folder).keep("staged_history", "staged_news", "merged", "features",
                                   "training_mart")
    return quality_results(L)


def quality_results(L: MarketLayers) -> DataFrame:
    """The declared tests over the layers of ``L``, one row per test."""
    from candela.operators.dataset import direction_labels, fill_gaps
    labels = direction_labels(fill_gaps(L.training_mart))
    staged = L.staged_history
    results = (
        Q.check_not_null(staged, "stage_history", ["symbol", "trade_date", "close_price", "volume"])
        .unionByName(Q.check_not_null(L.staged_news, "stage_news_articles",
                                      ["article_id", "published_at"]))
        .unionByName(Q.check_unique(L.staged_news, "stage_news_articles", ["article_id"]))
        .unionByName(Q.check_not_null(L.features, "price_features", ["symbol", "trade_date"]))
        .unionByName(Q.check_not_null(L.training_mart, "training_mart", ["target_close"]))
        .unionByName(Q.check_accepted_values(L.training_mart, "training_mart", "split",
                                             ["train", "val", "test"]))
        .unionByName(Q.check_accepted_values(labels, "direction_labels", "label_name",
                                             ["UP", "DOWN", "NEUTRAL"]))
        .unionByName(Q.check_not_null(L.merged, "merge_price_sources",
                                      ["symbol", "trade_date", "close_price"]))
        .unionByName(Q.check_accepted_values(L.merged, "merge_price_sources", "price_source",
                                             ["kaggle", "yfinance"]))
        .unionByName(Q.check_unique(L.merged, "merge_price_sources", ["symbol", "trade_date"])))
    return Q.with_status(results)

