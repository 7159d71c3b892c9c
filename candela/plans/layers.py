"""The layered model of the market data, built lazily from a folder of raw tables.

Each property is one table of the layered model as a DataFrame, composed from
the operators; nothing runs until an action.  Properties are cached on the
instance, so one job that reads several layers composes them into a single
plan and Spark can reuse shared exchanges.

    raw tables -> history table (+ backfill) -> staged history -----------+
    bar polls  -> bar table -> staged bars -> live sessions -------------+-> merged prices
    merged prices -> price features -> indicators -> combined signals -> marts
    news payloads -> article table -> staged news -> mentions -> daily news
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candela.operators import bars as B
from candela.operators import history as H
from candela.operators import news as N
from candela.operators import prices as P
from candela.operators import signals as S
from candela.operators import vendor as V
from candela.session import materialize, prepare
from candela.sources.raw import read_table

DATA_END = "2024-01-31"
NEWS_AS_OF = "2024-02-01 00:00:00"


class MarketLayers:
    """All layers over the raw tables in ``folder``.

    ``as_of`` is the trading date treated as today (the live session date and
    the end of the look-back); ``news_as_of`` the instant that ends the news
    search window.  Neither reads the clock.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: str = DATA_END,
                 news_as_of: str = NEWS_AS_OF, stored: dict[str, DataFrame] | None = None):
        self.spark = prepare(spark)
        self.folder = folder
        self.as_of = as_of
        self.news_as_of = news_as_of
        # Stored tables that replace the in-memory load of the raw files:
        # "history" (after the backfill), "bars" and "news".
        self.stored = stored or {}
        self.kept: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def keep(self, *names: str) -> MarketLayers:
        """Write the named layers, in the order given, under the checkpoint
        folder and use the stored copies from then on.

        A job that reads several layers of one lineage (the quality tests
        read staging, the merged panel, the features and the mart) then
        computes each layer once, and later layers are built from the stored
        ones instead of from the raw files.  Name upstream layers first.
        """
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name), f"layer-{name}")
            self.kept.add(name)
        return self

    # -- daily history ---------------------------------------------------
    @cached_property
    def directory(self) -> DataFrame:
        return self.raw("symbol_directory")

    @cached_property
    def history_lines(self) -> DataFrame:
        return self.raw("equity_history")

    @cached_property
    def history(self) -> DataFrame:
        """The history table after loading the landed file into an empty table."""
        return H.history_table_rows(self.history_lines)

    @cached_property
    def history_symbols(self) -> DataFrame:
        return H.history_symbols(self.history)

    @cached_property
    def vendor(self) -> DataFrame:
        return self.raw("vendor_daily")

    @cached_property
    def backfill_candidates(self) -> DataFrame:
        return V.backfill_candidates(self.vendor, self.directory, self.history_symbols,
                                     end=self.as_of)

    @cached_property
    def backfill(self) -> DataFrame:
        """Backfill rows inserted for keys the history table lacks."""
        return V.backfill_rows(self.backfill_candidates, self.history)

    @cached_property
    def history_filled(self) -> DataFrame:
        """The history table after the backfill."""
        cols = list(H.HISTORY_COLUMNS)
        if "history" in self.stored:
            return self.stored["history"].select(*cols)
        candidates = V.backfill_candidates(self.vendor, self.directory, None, end=self.as_of)
        return V.history_with_backfill(self.history, candidates)

    @cached_property
    def staged_history(self) -> DataFrame:
        return P.stage_history(self.history_filled)

    @cached_property
    def watchlist(self) -> DataFrame:
        return V.watchlist_history(self.vendor, self.directory, as_of=self.as_of)

    # -- intraday bars ---------------------------------------------------
    @cached_property
    def polls(self) -> DataFrame:
        return self.raw("bar_polls")

    @cached_property
    def bars(self) -> DataFrame:
        """The bar table: the first version of every polled bar."""
        if "bars" in self.stored:
            return self.stored["bars"]
        return B.first_bar_versions(self.polls)

    @cached_property
    def staged_bars(self) -> DataFrame:
        return B.stage_bars(self.bars, as_of=self.as_of)

    @cached_property
    def sessions(self) -> DataFrame:
        return B.daily_sessions(self.staged_bars)

    # -- price panel -----------------------------------------------------
    @cached_property
    def merged(self) -> DataFrame:
        return P.merge_price_sources(self.staged_history, self.sessions)

    @cached_property
    def features(self) -> DataFrame:
        return P.price_features(self.merged)

    @cached_property
    def indicators(self) -> DataFrame:
        return P.technical_indicators(self.features)

    # -- news ------------------------------------------------------------
    @cached_property
    def payloads(self) -> DataFrame:
        return self.raw("news_payloads")

    @cached_property
    def archive(self) -> DataFrame:
        return self.raw("news_archive")

    @cached_property
    def articles(self) -> DataFrame:
        return N.flatten_articles(self.payloads)

    @cached_property
    def news(self) -> DataFrame:
        """The article table after upserting this load into the stored one."""
        if "news" in self.stored:
            return self.stored["news"]
        return N.upsert_articles(self.archive, N.first_per_url(self.articles))

    @cached_property
    def staged_news(self) -> DataFrame:
        return N.stage_news(self.news)

    @cached_property
    def mention_symbols(self) -> DataFrame:
        """The symbols of the staged history, stored since the mention join reads them repeatedly.

        The staged history is stored too, so that the prices read it and don't load the file again.
        """
        if "staged_history" not in self.kept:
            self.keep("staged_history")
        return materialize(self.staged_history.select("symbol").distinct(), "mention-symbols")

    @cached_property
    def mentions(self) -> DataFrame:
        return N.symbol_mentions(self.staged_news, self.mention_symbols)

    @cached_property
    def daily_news(self) -> DataFrame:
        return N.daily_mentions(self.mentions)

    @cached_property
    def search_terms(self) -> DataFrame:
        return N.search_terms(self.history_symbols, self.directory)

    @cached_property
    def search_chunks(self) -> DataFrame:
        return N.chunked_terms(self.search_terms)

    # -- signals and marts -----------------------------------------------
    @cached_property
    def signals(self) -> DataFrame:
        news = self.daily_news  # first, as it stores the staged history that the features read
        return S.combined_signals(self.features, news)

    @cached_property
    def training_mart(self) -> DataFrame:
        return S.training_mart(self.signals)

    @cached_property
    def live_snapshot(self) -> DataFrame:
        return S.live_snapshot(self.signals, self.sessions, as_of=self.as_of)

    @cached_property
    def news_mart(self) -> DataFrame:
        return S.news_sentiment_mart(self.daily_news, self.features)

