"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The tables are views named after the raw tables.  The statements restate
each job's rules independently of the DataFrame code, and the tests compare
the two.  Doubles are rounded from their fifteen significant digits.  Shared layers are common table expressions, composed below.
"""

from __future__ import annotations


def _r(expr: str, n: int) -> str:
    """Round half away from zero to n places, as a double."""
    return f"round(TRY_CAST(format('{{:.14e}}', ({expr})::DOUBLE) AS DECIMAL(38,21)), {n})::DOUBLE"


def _d(expr: str, p: int = 12, s: int = 4) -> str:
    """A double rounded half away from zero into decimal(p, s)."""
    return f"round(TRY_CAST(format('{{:.14e}}', ({expr})::DOUBLE) AS DECIMAL(38,21)), {s})::DECIMAL({p},{s})"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DECIMAL(38,16)) END"


def _fit(c: str, p: int, s: int) -> str:
    """The parsed value rounded into decimal(p, s), NULL when it does not fit."""
    return (f"CASE WHEN abs(round({c}, {s})) < 1e{p - s} "
            f"THEN round({c}, {s})::DECIMAL({p},{s}) END")


def _int(c: str) -> str:
    return (f"CASE WHEN {c} = floor({c}) AND abs({c}) < 9.2e18 THEN {c}::BIGINT END")


_PRICES = ("prev_close", "open", "high", "low", "close", "vwap")

PARSED_LINES = f"""
parsed_raw AS (
  SELECT line_no, symbol, date, series,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS trade_date,
    {", ".join(f"{_num(p)} AS {p}_n" for p in _PRICES)},
    {_num("turnover")} AS turnover_n, {_num("pct_deliverable")} AS pct_n,
    {_num("volume")} AS volume_n, {_num("trades")} AS trades_n,
    {_num("deliverable_volume")} AS dv_n
  FROM equity_history),
parsed AS (
  SELECT *,
    {", ".join(f"{_fit(p + '_n', 12, 4)} AS {p}" for p in _PRICES)},
    {_fit("turnover_n", 20, 4)} AS turnover, {_fit("pct_n", 8, 4)} AS pct_deliverable,
    {_int("volume_n")} AS volume, {_int("trades_n")} AS trades, {_int("dv_n")} AS deliverable_vol
  FROM parsed_raw),
fitted AS (
  SELECT *,
    coalesce(length(series) <= 10, true) AND coalesce(length(symbol) <= 30, true)
    AND {" AND ".join(f"({p}_n IS NULL OR {p} IS NOT NULL)" for p in _PRICES)}
    AND (turnover_n IS NULL OR turnover IS NOT NULL)
    AND (pct_n IS NULL OR pct_deliverable IS NOT NULL)
    AND (volume_n IS NULL OR volume_n <> floor(volume_n) OR volume IS NOT NULL)
    AND (trades_n IS NULL OR trades_n <> floor(trades_n) OR trades IS NOT NULL)
    AND (dv_n IS NULL OR dv_n <> floor(dv_n) OR deliverable_vol IS NOT NULL) AS fits,
    CASE WHEN symbol IS NULL THEN 'missing_symbol' WHEN trade_date IS NULL THEN 'missing_date'
         WHEN close_n IS NULL THEN 'missing_close' END AS missing
  FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN missing IS NOT NULL THEN missing
         WHEN row_number() OVER (PARTITION BY symbol, trade_date, missing IS NULL
                                 ORDER BY line_no) > 1 THEN 'duplicate_key'
         WHEN NOT fits THEN 'out_of_range' END AS reason
  FROM fitted),
history AS (
  SELECT symbol, trade_date, series, prev_close, open, high, low, close, vwap, volume, turnover,
         trades, deliverable_vol, pct_deliverable
  FROM classified WHERE reason IS NULL)"""

LOAD_HISTORY_CSV = f"WITH {PARSED_LINES}\nSELECT * FROM history"

HISTORY_REJECTS = (f"WITH {PARSED_LINES}\n"
                   "SELECT line_no, symbol, date, reason FROM classified WHERE reason IS NOT NULL")

HISTORY_DUPLICATE_KEYS = f"""WITH {PARSED_LINES}
SELECT symbol, trade_date, count(*)::BIGINT AS line_count, min(line_no) AS first_line_no,
       count(DISTINCT close_n)::BIGINT AS distinct_closes
FROM parsed WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_n IS NOT NULL
GROUP BY symbol, trade_date HAVING count(*) >= 2"""

BACKFILL = f"""{PARSED_LINES},
listed AS (SELECT DISTINCT symbol, coalesce(ticker_override, symbol || '.NS') AS ticker
           FROM symbol_directory),
bq AS (
  SELECT quote_id, batch_no, ticker, date, {_nan("open")} AS open, {_nan("high")} AS high,
         {_nan("low")} AS low, {_nan("close")} AS close, volume
  FROM vendor_daily WHERE feed = 'backfill'),
bq_days AS (
  SELECT ticker, batch_no, date,
         lag(arg_min(close, quote_id)) OVER (PARTITION BY ticker, batch_no ORDER BY date) AS prev_close
  FROM bq GROUP BY ticker, batch_no, date),
bq_prev AS (SELECT * FROM bq JOIN bq_days USING (ticker, batch_no, date)),
candidates AS (
  SELECT l.symbol, b.* FROM bq_prev b JOIN listed l USING (ticker)
  WHERE l.symbol IN (SELECT symbol FROM history)
    AND b.date BETWEEN DATE '2021-05-01' AND DATE '2024-01-31' AND b.close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.symbol, b.date ORDER BY b.batch_no, b.quote_id) = 1),
backfill AS (
  SELECT c.symbol, c.ticker, c.date AS trade_date, 'EQ' AS series,
         {_d("c.prev_close")} AS prev_close, {_d("c.open")} AS open, {_d("c.high")} AS high,
         {_d("c.low")} AS low, {_d("c.close")} AS close, NULL::DECIMAL(12,4) AS vwap,
         c.volume::BIGINT AS volume, NULL::DECIMAL(20,4) AS turnover, NULL::BIGINT AS trades,
         NULL::BIGINT AS deliverable_vol, NULL::DECIMAL(8,4) AS pct_deliverable
  FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM history h
                    WHERE h.symbol = c.symbol AND h.trade_date = c.date)),
history_all AS (
  SELECT symbol, trade_date, series, prev_close, open, high, low, close, vwap, volume, turnover,
         trades, deliverable_vol, pct_deliverable FROM history
  UNION ALL
  SELECT symbol, trade_date, series, prev_close, open, high, low, close, vwap, volume, turnover,
         trades, deliverable_vol, pct_deliverable FROM backfill)"""

BACKFILL_HISTORY_GAPS = f"""WITH {BACKFILL}
SELECT symbol, trade_date, series, prev_close, open, high, low, close, volume FROM backfill"""

def _refusal(prices: str = "open high low close") -> str:
    """Why the stored types can't take a row of double prices."""
    misfit = " OR ".join(f"isinf({p}) OR (NOT isnan({p}) AND abs({p}) >= 99999999.99995)" for p in prices.split())
    return f"CASE WHEN close IS NULL OR isnan(close) THEN 'missing_close' WHEN {misfit} THEN 'out_of_range' END"


LOAD_REJECTS = f"""
WITH listed AS (SELECT DISTINCT coalesce(ticker_override, symbol || '.NS') AS ticker
                FROM symbol_directory WHERE on_watchlist),
elements AS (
  SELECT response_id, i - 1 AS position, articles[i].url AS url
  FROM (SELECT response_id, articles, unnest(range(1, len(articles) + 1)) AS i
        FROM news_payloads WHERE coalesce(status <> 'error', true)))
SELECT * FROM (
  SELECT DISTINCT 'bars' AS target, poll_id AS source_id, bar_time, NULL::INT AS position, {_refusal()} AS reason FROM bar_polls
  UNION ALL
  SELECT 'watchlist', quote_id, NULL, NULL, {_refusal()} FROM vendor_daily
  WHERE feed = 'watchlist' AND ticker IN (SELECT ticker FROM listed) AND date BETWEEN DATE '2014-01-31' AND DATE '2024-01-31'
  UNION ALL
  SELECT 'news', response_id, NULL, position, 'missing_url' FROM elements
  WHERE url IS NULL OR regexp_full_match(url, '\\s*'))
WHERE reason IS NOT NULL"""

LIVE_FETCH_TICKERS = f"""WITH {PARSED_LINES}
SELECT h.symbol, coalesce(d.ticker_override, h.symbol || '.NS') AS ticker
FROM (SELECT DISTINCT symbol FROM history) h
LEFT JOIN (SELECT symbol, ticker_override FROM symbol_directory
           WHERE ticker_override IS NOT NULL) d USING (symbol)"""

LOAD_WATCHLIST_HISTORY = f"""
WITH listed AS (SELECT DISTINCT coalesce(ticker_override, symbol || '.NS') AS ticker
                FROM symbol_directory WHERE on_watchlist),
q AS (
  SELECT quote_id, ticker, date, {_nan("open")} AS open, {_nan("high")} AS high,
         {_nan("low")} AS low, {_nan("close")} AS close, volume
  FROM vendor_daily WHERE feed = 'watchlist' AND ticker IN (SELECT ticker FROM listed)
    AND date BETWEEN DATE '2014-01-31' AND DATE '2024-01-31')
SELECT ticker, date, {_d("open")} AS open, {_d("high")} AS high, {_d("low")} AS low,
       {_d("close")} AS close, volume::BIGINT AS volume, {_d("close")} AS adj_close
FROM q WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY quote_id) = 1"""

STAGED_HISTORY = f"""{BACKFILL},
staged_history AS (
  SELECT symbol, series, trade_date, prev_close::DOUBLE AS prev_close, open::DOUBLE AS open_price,
         high::DOUBLE AS high_price, low::DOUBLE AS low_price, close::DOUBLE AS close_price,
         vwap::DOUBLE AS vwap, coalesce(volume, 0)::BIGINT AS volume,
         coalesce(turnover, 0)::DOUBLE / 1e10 AS turnover_cr,
         coalesce(trades, 0)::BIGINT AS trades, coalesce(deliverable_vol, 0)::BIGINT AS deliverable_vol,
         coalesce(pct_deliverable, 0)::DOUBLE AS pct_deliverable
  FROM history_all
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0 AND open > 0)"""

STAGE_HISTORY = f"WITH {STAGED_HISTORY}\nSELECT * FROM staged_history"

BARS = f"""
clean_polls AS (
  SELECT poll_id, ticker, bar_time, polled_at, volume, {_nan("open")} AS open,
         {_nan("high")} AS high, {_nan("low")} AS low, {_nan("close")} AS close
  FROM bar_polls),
bars AS (
  SELECT ticker, bar_time, {_d("open")} AS open, {_d("high")} AS high, {_d("low")} AS low,
         {_d("close")} AS close, volume::BIGINT AS volume, polled_at AS ingested_at
  FROM clean_polls WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY polled_at, poll_id) = 1)"""

INGEST_LIVE_BARS = f"WITH {BARS}\nSELECT * FROM bars"

_SESSION_COLUMNS = """replace(ticker, '.NS', '') AS symbol, ticker AS yf_ticker, bar_time AS bar_time_utc,
         timezone('Asia/Kolkata', bar_time) AS bar_time_ist,
         CAST(timezone('Asia/Kolkata', bar_time) AS DATE) AS trade_date,
         hour(timezone('Asia/Kolkata', bar_time))::INT AS bar_hour_ist,
         open::DOUBLE AS open_price, high::DOUBLE AS high_price, low::DOUBLE AS low_price,
         close::DOUBLE AS close_price, volume, ingested_at"""

STAGED_BARS = f"""{BARS},
staged0 AS (
  SELECT {_SESSION_COLUMNS}
  FROM bars WHERE close > 0 AND volume > 0 AND bar_time >= TIMESTAMPTZ '2024-01-24 00:00:00+00'),
staged_bars AS (
  SELECT *,
    row_number() OVER s AS bar_seq_asc,
    (count(*) OVER (PARTITION BY symbol, trade_date) - row_number() OVER s + 1)::INT AS bar_seq_desc,
    sum(volume) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_volume,
    CASE WHEN lag(close_price) OVER s <> 0 THEN
      {_r("(close_price - lag(close_price) OVER s) / lag(close_price) OVER s", 6)} END AS bar_return
  FROM staged0
  WINDOW s AS (PARTITION BY symbol, trade_date ORDER BY bar_time_utc, yf_ticker)),
sessions0 AS (
  SELECT symbol, trade_date,
         arg_min({{'v': open_price}}, bar_seq_asc).v AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, arg_max({{'v': close_price}}, bar_seq_asc).v AS close_price,
         sum(volume)::BIGINT AS volume, count(*)::BIGINT AS bar_count,
         CASE WHEN sum(volume) <> 0 THEN {_r("sum(close_price * volume) / sum(volume)", 4)} END AS vwap,
         max(ingested_at) AS ingested_at
  FROM staged_bars GROUP BY symbol, trade_date),
sessions AS (
  SELECT *, lag(close_price) OVER w AS prev_close,
         CASE WHEN lag(close_price) OVER w <> 0 THEN
           {_r("(close_price - lag(close_price) OVER w) / lag(close_price) OVER w", 6)} END AS daily_return
  FROM sessions0 WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""

STAGE_INTRADAY_BARS = f"WITH {STAGED_BARS}\nSELECT * FROM staged_bars"
LIVE_DAILY_SESSIONS = f"WITH {STAGED_BARS}\nSELECT * FROM sessions"

MERGED = f"""{STAGED_HISTORY},
{STAGED_BARS},
merged AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, vwap, volume,
         turnover_cr, pct_deliverable, deliverable_vol, trades, 'kaggle' AS price_source
  FROM staged_history h
  WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.symbol = h.symbol AND s.trade_date = h.trade_date)
  UNION ALL
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, vwap, volume,
         NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT, NULL::BIGINT, 'yfinance' FROM sessions)"""

MERGE_PRICE_SOURCES = f"WITH {MERGED}\nSELECT * FROM merged"

FEATURES = f"""{MERGED},
features AS (
  SELECT *,
    CASE WHEN lag(close_price) OVER w > 0 THEN
      {_r("(close_price - lag(close_price) OVER w) / lag(close_price) OVER w", 6)} END AS daily_return,
    CASE WHEN lag(close_price) OVER w > 0 THEN
      {_r("(open_price - lag(close_price) OVER w) / lag(close_price) OVER w", 6)} END AS overnight_gap,
    CASE WHEN open_price <> 0 THEN {_r("(high_price - low_price) / open_price", 6)} END AS intraday_range_pct,
    CASE WHEN lag(close_price) OVER w > 0 THEN
      {_r("ln(close_price / lag(close_price) OVER w)", 8)} END AS log_return,
    CASE WHEN volume <> 0 THEN {_r("deliverable_vol / volume", 6)} END AS delivery_ratio,
    CASE WHEN count(volume) OVER p19 >= 10 AND stddev_samp(volume) OVER p19 <> 0 THEN
      {_r("(volume - avg(volume) OVER p19) / stddev_samp(volume) OVER p19", 4)} END AS volume_zscore_20d
  FROM merged
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         p19 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING))"""

PRICE_FEATURES = f"WITH {FEATURES}\nSELECT * FROM features"

INDICATORS = f"""{FEATURES},
ind_base AS (
  SELECT symbol, trade_date, close_price, daily_return, log_return,
    avg(greatest(daily_return, 0)) OVER p14 AS g, avg(greatest(-daily_return, 0)) OVER p14 AS l,
    avg(close_price) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
      - avg(close_price) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS line,
    avg(close_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m20,
    stddev_samp(close_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20,
    avg(close_price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS m50,
    avg(close_price) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS m200
  FROM features WHERE daily_return IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         p14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)),
ind_sig AS (
  SELECT *, avg(line) OVER (PARTITION BY symbol ORDER BY trade_date
                            ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS signal
  FROM ind_base),
indicators AS (
  SELECT symbol, trade_date, close_price, daily_return, log_return,
    CASE WHEN g IS NULL THEN NULL WHEN l = 0 THEN 100.0 ELSE {_r("100 - 100 / (1 + g / l)", 4)} END AS rsi_14,
    {_r("line", 6)} AS macd_line, {_r("signal", 6)} AS macd_signal,
    {_r("line - signal", 6)} AS macd_histogram,
    {_r("m20", 4)} AS ema_20, {_r("m50", 4)} AS ema_50, {_r("m200", 4)} AS ema_200,
    {_r("m20", 4)} AS bb_middle, {_r("m20 + 2 * sd20", 4)} AS bb_upper,
    {_r("m20 - 2 * sd20", 4)} AS bb_lower,
    CASE WHEN sd20 <> 0 THEN {_r("(close_price - (m20 - 2 * sd20)) / (4 * sd20)", 6)} END AS bb_pct_b
  FROM ind_sig)"""

TECHNICAL_INDICATORS = f"WITH {INDICATORS}\nSELECT * FROM indicators"

NEWS = f"""
elements AS (
  SELECT p.response_id, u.pos AS position,
         regexp_replace(u.a.url, '^\\s+|\\s+$', '', 'g') AS url, u.a.source.name AS source,
         u.a.title AS title, u.a.description AS description, u.a.content AS raw_text,
         u.a.publishedAt AS published_text,
         CASE WHEN regexp_full_match(u.a.publishedAt,
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
              THEN timezone('UTC', TRY_CAST(u.a.publishedAt AS TIMESTAMPTZ)) END AS published_at
  FROM news_payloads p,
       LATERAL (SELECT unnest(p.articles) AS a, generate_subscripts(p.articles, 1) - 1 AS pos) u
  WHERE p.status IS DISTINCT FROM 'error'),
batch AS (
  SELECT * FROM elements WHERE url IS NOT NULL AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id, position) = 1),
news AS (
  SELECT a.id, a.url, b.source, b.title, b.description, a.published_at, b.raw_text, a.ingested_at
  FROM news_archive a JOIN batch b ON a.url = b.url
  UNION ALL
  SELECT a.id, a.url, a.source, a.title, a.description, a.published_at, a.raw_text, a.ingested_at
  FROM news_archive a WHERE a.url NOT IN (SELECT url FROM batch)
  UNION ALL
  SELECT NULL::BIGINT, b.url, b.source, b.title, b.description, b.published_at, b.raw_text,
         NULL::TIMESTAMP
  FROM batch b WHERE b.url NOT IN (SELECT url FROM news_archive)),
staged_news AS (
  SELECT id AS article_id, source AS publisher, url,
         trim(lower(title)) AS title_clean, trim(coalesce(lower(description), '')) AS description_clean,
         trim(lower(title) || ' ' || coalesce(lower(description), '')) AS sentiment_text,
         raw_text, published_at, CAST(published_at AS DATE) AS article_date
  FROM news WHERE title IS NOT NULL AND published_at IS NOT NULL)"""

INGEST_NEWS_PAYLOADS = f"""WITH {NEWS}
SELECT url, source, title, description, published_at, raw_text FROM news"""

STAGE_NEWS_ARTICLES = f"""WITH {NEWS}
SELECT publisher, url, title_clean, description_clean, sentiment_text, raw_text, published_at,
       article_date FROM staged_news"""

MENTIONS = f"""{STAGED_HISTORY},
{NEWS},
mentions AS (
  SELECT n.url, s.symbol, n.article_id, n.article_date AS sentiment_date,
         CASE WHEN strpos(n.title_clean, lower(s.symbol)) > 0 THEN 'title' ELSE 'text' END AS matched_in,
         n.title_clean
  FROM staged_news n, (SELECT DISTINCT symbol FROM staged_history) s
  WHERE strpos(n.title_clean, lower(s.symbol)) > 0 OR strpos(n.sentiment_text, lower(s.symbol)) > 0),
daily_news AS (
  SELECT symbol, sentiment_date, count(*)::BIGINT AS article_count, max(title_clean) AS sample_headline,
         NULL::DOUBLE AS avg_sentiment_score, NULL::BIGINT AS positive_count,
         NULL::BIGINT AS negative_count
  FROM mentions GROUP BY symbol, sentiment_date)"""

ARTICLE_SYMBOL_MENTIONS = f"""WITH {MENTIONS}
SELECT url, symbol, sentiment_date, matched_in FROM mentions"""

DAILY_NEWS_MENTIONS = f"WITH {MENTIONS}\nSELECT * FROM daily_news"

SIGNALS = f"""{INDICATORS},
{NEWS},
mentions AS (
  SELECT n.url, s.symbol, n.article_date AS sentiment_date, n.title_clean
  FROM staged_news n, (SELECT DISTINCT symbol FROM staged_history) s
  WHERE strpos(n.title_clean, lower(s.symbol)) > 0 OR strpos(n.sentiment_text, lower(s.symbol)) > 0),
daily_news AS (
  SELECT symbol, sentiment_date, count(*)::BIGINT AS article_count, max(title_clean) AS sample_headline
  FROM mentions GROUP BY symbol, sentiment_date),
signals AS (
  SELECT f.symbol, f.trade_date, f.open_price, f.high_price, f.low_price, f.close_price, f.vwap,
         f.volume, f.turnover_cr, f.pct_deliverable, f.daily_return, f.overnight_gap,
         f.intraday_range_pct, f.log_return, f.delivery_ratio, f.volume_zscore_20d,
         i.rsi_14, i.macd_line, i.macd_signal, i.macd_histogram, i.ema_20, i.ema_50, i.ema_200,
         i.bb_middle, i.bb_upper, i.bb_lower, i.bb_pct_b,
         CASE WHEN f.close_price > i.ema_20 THEN 1 ELSE 0 END AS price_above_ema20,
         CASE WHEN f.close_price > i.ema_50 THEN 1 ELSE 0 END AS price_above_ema50,
         CASE WHEN f.close_price > i.ema_200 THEN 1 ELSE 0 END AS price_above_ema200,
         CASE WHEN i.ema_20 > i.ema_50 THEN 1 ELSE 0 END AS golden_cross_20_50,
         coalesce(d.article_count, 0)::BIGINT AS news_article_count,
         NULL::DOUBLE AS avg_sentiment_score, NULL::BIGINT AS positive_count,
         NULL::BIGINT AS negative_count, d.sample_headline,
         lead(f.close_price) OVER w AS next_close, lead(f.daily_return) OVER w AS next_daily_return
  FROM features f
  LEFT JOIN indicators i ON i.symbol = f.symbol AND i.trade_date = f.trade_date
  LEFT JOIN daily_news d ON d.symbol = f.symbol AND d.sentiment_date = f.trade_date
  WINDOW w AS (PARTITION BY f.symbol ORDER BY f.trade_date))"""

COMBINED_SIGNALS = f"WITH {SIGNALS}\nSELECT * FROM signals"

_FEATURE_LIST = ("open_price, high_price, low_price, close_price, vwap, volume, log_return, "
                 "daily_return, overnight_gap, intraday_range_pct, delivery_ratio, "
                 "volume_zscore_20d, rsi_14, macd_line, macd_signal, macd_histogram, ema_20, "
                 "ema_50, ema_200, bb_pct_b, price_above_ema20, price_above_ema50, "
                 "price_above_ema200, golden_cross_20_50, news_article_count")

TRAINING_MART = f"""WITH {SIGNALS}
SELECT symbol, trade_date,
       CASE WHEN trade_date < DATE '2020-01-01' THEN 'train'
            WHEN trade_date < DATE '2022-01-01' THEN 'val' ELSE 'test' END AS split,
       {_FEATURE_LIST}, next_close AS target_close
FROM signals
WHERE close_price IS NOT NULL AND ema_200 IS NOT NULL AND rsi_14 IS NOT NULL AND next_close IS NOT NULL"""

LIVE_PREDICTION_SNAPSHOT = f"""WITH {SIGNALS},
base AS (SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1),
live AS (SELECT * FROM sessions WHERE trade_date = DATE '2024-01-31')
SELECT b.symbol, coalesce(l.trade_date, b.trade_date) AS as_of_date,
       coalesce(l.open_price, b.open_price) AS open_price, coalesce(l.high_price, b.high_price) AS high_price,
       coalesce(l.low_price, b.low_price) AS low_price, coalesce(l.close_price, b.close_price) AS close_price,
       coalesce(l.vwap, b.vwap) AS vwap, coalesce(l.volume, b.volume) AS volume,
       coalesce(l.daily_return, b.daily_return) AS daily_return,
       b.log_return, b.rsi_14, b.macd_line, b.macd_signal, b.macd_histogram, b.ema_20, b.ema_50,
       b.ema_200, b.bb_pct_b, b.price_above_ema20, b.price_above_ema50, b.price_above_ema200,
       b.golden_cross_20_50, b.news_article_count, b.avg_sentiment_score, b.sample_headline,
       CASE WHEN l.symbol IS NOT NULL THEN 'yfinance_live' ELSE 'kaggle' END AS data_source
FROM base b LEFT JOIN live l ON l.symbol = b.symbol"""

NEWS_SENTIMENT_MART = f"""WITH {FEATURES},
{NEWS},
mentions AS (
  SELECT n.url, s.symbol, n.article_date AS sentiment_date, n.title_clean
  FROM staged_news n, (SELECT DISTINCT symbol FROM staged_history) s
  WHERE strpos(n.title_clean, lower(s.symbol)) > 0 OR strpos(n.sentiment_text, lower(s.symbol)) > 0),
daily_news AS (
  SELECT symbol, sentiment_date, count(*)::BIGINT AS article_count, max(title_clean) AS sample_headline
  FROM mentions GROUP BY symbol, sentiment_date)
SELECT d.symbol, d.sentiment_date, d.article_count, NULL::DOUBLE AS avg_sentiment_score,
       NULL::DOUBLE AS sentiment_std, NULL::BIGINT AS positive_count, NULL::BIGINT AS negative_count,
       NULL::BIGINT AS neutral_count, d.sample_headline, f.close_price, f.daily_return
FROM daily_news d LEFT JOIN features f ON f.symbol = d.symbol AND f.trade_date = d.sentiment_date"""

MARKET_HOURS_BARS = f"""WITH {BARS}
SELECT ticker, bar_time,
  isodow(timezone('Asia/Kolkata', bar_time)) <= 5
  AND CAST(timezone('Asia/Kolkata', bar_time) AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00'
  AS is_market_open
FROM bars"""

LATE_BAR_REPORT = f"""WITH {BARS}
SELECT ticker, CAST(timezone('Asia/Kolkata', bar_time) AS DATE) AS trade_date,
       count(*)::BIGINT AS late_bars,
       max(floor(epoch(ingested_at) - epoch(bar_time)))::BIGINT AS max_delay_seconds
FROM bars
WHERE CAST(timezone('Asia/Kolkata', ingested_at) AS DATE) > CAST(timezone('Asia/Kolkata', bar_time) AS DATE)
GROUP BY 1, 2"""

SESSION_COMPLETENESS = f"""WITH {BARS},
t AS (SELECT ticker, CAST(timezone('Asia/Kolkata', bar_time) AS DATE) AS trade_date, volume,
             epoch(CAST(timezone('Asia/Kolkata', bar_time) AS TIME)) AS secs FROM bars)
SELECT ticker, trade_date,
       count(*) FILTER (WHERE secs BETWEEN 33300 AND 55500 AND (secs - 33300) % 300 = 0)::BIGINT AS regular_bars,
       (75 - count(*) FILTER (WHERE secs BETWEEN 33300 AND 55500 AND (secs - 33300) % 300 = 0))::BIGINT AS missing_bars,
       count(*) FILTER (WHERE NOT (secs BETWEEN 33300 AND 55500 AND (secs - 33300) % 300 = 0))::BIGINT AS other_bars,
       count(*) FILTER (WHERE volume = 0)::BIGINT AS zero_volume_bars
FROM t GROUP BY 1, 2"""

BAR_REVISION_REPORT = f"""WITH {BARS},
versions AS (SELECT DISTINCT poll_id, ticker, bar_time, polled_at, close, volume
             FROM clean_polls WHERE close IS NOT NULL),
ranked AS (
  SELECT *, first_value(close) OVER w AS f_close, first_value(volume) OVER w AS f_volume
  FROM versions
  WINDOW w AS (PARTITION BY ticker, bar_time ORDER BY polled_at, poll_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT ticker, bar_time, count(*)::BIGINT AS n_versions,
       arg_min({{'v': close}}, (polled_at, poll_id)).v AS first_close,
       arg_max({{'v': close}}, (polled_at, poll_id)).v AS last_close,
       arg_min({{'v': volume}}, (polled_at, poll_id)).v AS first_volume,
       arg_max({{'v': volume}}, (polled_at, poll_id)).v AS last_volume,
       bool_or(close IS DISTINCT FROM f_close OR volume IS DISTINCT FROM f_volume) AS revised
FROM ranked GROUP BY 1, 2 HAVING count(*) >= 2"""

INTRADAY_BAR_RETURNS = f"""WITH {BARS},
s AS (SELECT {_SESSION_COLUMNS} FROM bars WHERE close > 0 AND volume > 0)
SELECT yf_ticker, bar_time_utc, symbol, trade_date, close_price,
       row_number() OVER w AS bar_seq_asc,
       CASE WHEN lag(close_price) OVER w <> 0 THEN
         {_r("(close_price - lag(close_price) OVER w) / lag(close_price) OVER w", 6)} END AS bar_return
FROM s WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY bar_time_utc, yf_ticker)"""

INTRADAY_VWAP_CURVE = f"""WITH {STAGED_BARS}
SELECT symbol, yf_ticker, bar_time_utc, trade_date, cumulative_volume,
       {_r("sum(close_price * volume) OVER (PARTITION BY symbol, trade_date ORDER BY bar_seq_asc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / cumulative_volume", 4)} AS running_vwap
FROM staged_bars"""

SESSION_REALIZED_VOLATILITY = f"""WITH {STAGED_BARS}
SELECT symbol, trade_date, count(bar_return)::BIGINT AS n_returns,
       CASE WHEN count(bar_return) > 0 THEN sqrt(sum(bar_return * bar_return)) END AS realized_vol,
       max(abs(bar_return)) AS max_abs_return
FROM staged_bars GROUP BY 1, 2"""

WEEKLY_BARS = f"""WITH {MERGED}
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min({{'v': open_price}}, trade_date).v AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max({{'v': close_price}}, trade_date).v AS close_price,
       sum(volume)::BIGINT AS volume, count(*)::BIGINT AS trading_days,
       count(*) FILTER (WHERE price_source = 'yfinance')::BIGINT AS live_days
FROM merged GROUP BY 1, 2"""

SYMBOL_HISTORY_COVERAGE = f"""WITH {MERGED},
g AS (SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap FROM merged)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE price_source = 'kaggle')::BIGINT AS kaggle_rows,
       count(*) FILTER (WHERE price_source = 'yfinance')::BIGINT AS live_rows,
       coalesce(max(gap), 0)::INT AS max_gap_days
FROM g GROUP BY 1"""

LIVE_HISTORY_CONFLICTS = f"""WITH {MERGED}
SELECT h.symbol, h.trade_date, h.close_price AS history_close, s.close_price AS live_close,
       h.volume AS history_volume, s.volume AS live_volume, s.close_price - h.close_price AS close_diff
FROM staged_history h JOIN sessions s ON s.symbol = h.symbol AND s.trade_date = h.trade_date"""

DAILY_TOP_MOVERS = f"""WITH {FEATURES},
r AS (SELECT trade_date, symbol, daily_return, close_price FROM features WHERE daily_return IS NOT NULL)
SELECT trade_date, 'gainer' AS side, row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, symbol)::INT AS rank,
       symbol, daily_return, close_price FROM r
QUALIFY rank <= 5
UNION ALL
SELECT trade_date, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, symbol)::INT,
       symbol, daily_return, close_price FROM r
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, symbol) <= 5"""

SECTOR_DAILY_RETURNS = f"""WITH {FEATURES}
SELECT d.sector, f.trade_date, count(*)::BIGINT AS n_symbols, avg(f.daily_return) AS avg_return
FROM features f LEFT JOIN symbol_directory d ON d.symbol = f.symbol
WHERE f.daily_return IS NOT NULL GROUP BY 1, 2"""

WATCHLIST_YEARLY_RETURNS = f"""WITH w AS ({LOAD_WATCHLIST_HISTORY})
SELECT ticker, year(date)::INT AS year, count(*)::BIGINT AS trading_days,
       arg_min(adj_close, date) AS first_close, arg_max(adj_close, date) AS last_close,
       CASE WHEN arg_min(adj_close, date) <> 0 THEN
         arg_max(adj_close, date)::DOUBLE / arg_min(adj_close, date)::DOUBLE - 1 END AS year_return
FROM w GROUP BY 1, 2"""

PUBLISHER_DAILY_COUNTS = f"""WITH {NEWS}
SELECT source AS publisher, CAST(published_at AS DATE) AS article_date, count(*)::BIGINT AS articles,
       count(*) FILTER (WHERE raw_text IS NOT NULL AND raw_text <> '')::BIGINT AS with_text
FROM news WHERE published_at IS NOT NULL GROUP BY 1, 2"""

NEWS_INGEST_REPORT = f"""WITH {NEWS},
kept AS (SELECT * FROM elements WHERE url IS NOT NULL AND url <> '')
SELECT (SELECT count(*) FROM news_payloads)::BIGINT AS responses,
       (SELECT count(*) FROM news_payloads WHERE status = 'error')::BIGINT AS error_responses,
       (SELECT count(*) FROM elements)::BIGINT AS articles,
       (SELECT count(*) FROM elements WHERE url IS NULL OR url = '')::BIGINT AS dropped_no_url,
       (SELECT count(*) FROM kept)::BIGINT - (SELECT count(*) FROM batch)::BIGINT AS repeated,
       (SELECT count(*) FROM batch WHERE url NOT IN (SELECT url FROM news_archive))::BIGINT AS inserted,
       (SELECT count(*) FROM batch WHERE url IN (SELECT url FROM news_archive))::BIGINT AS updated,
       (SELECT count(*) FROM batch WHERE published_at IS NULL)::BIGINT AS unparsed_dates"""

TOP_MENTIONED_SYMBOLS_DAILY = f"""WITH {MENTIONS}
SELECT sentiment_date, row_number() OVER (PARTITION BY sentiment_date ORDER BY article_count DESC, symbol)::INT AS rank,
       symbol, article_count
FROM daily_news QUALIFY rank <= 3"""

GOLDEN_CROSS_EVENTS = f"""WITH {SIGNALS},
g AS (SELECT symbol, trade_date, close_price, ema_20, ema_50, golden_cross_20_50,
             lag(golden_cross_20_50) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM signals)
SELECT symbol, trade_date, CASE WHEN golden_cross_20_50 = 1 THEN 'golden' ELSE 'death' END AS event,
       close_price, ema_20, ema_50
FROM g WHERE prev IS NOT NULL AND prev <> golden_cross_20_50"""

SIGNAL_SCREEN = f"""WITH {SIGNALS},
latest AS (SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1)
SELECT symbol, 'overbought' AS signal, trade_date, close_price, rsi_14 FROM latest WHERE rsi_14 > 70
UNION ALL SELECT symbol, 'oversold', trade_date, close_price, rsi_14 FROM latest WHERE rsi_14 < 30
UNION ALL SELECT symbol, 'above_band', trade_date, close_price, rsi_14 FROM latest WHERE close_price > bb_upper
UNION ALL SELECT symbol, 'below_band', trade_date, close_price, rsi_14 FROM latest WHERE close_price < bb_lower"""

NEWS_RETURN_CORRELATION = f"""WITH {SIGNALS},
r AS (SELECT * FROM signals WHERE next_daily_return IS NOT NULL)
SELECT symbol, count(*)::BIGINT AS n_rows,
       CASE WHEN count(*) >= 3 AND var_samp(news_article_count::DOUBLE) > 0 AND var_samp(next_daily_return) > 0
            THEN corr(news_article_count::DOUBLE, next_daily_return) END AS corr
FROM r GROUP BY 1"""

_TERMS = f"""{PARSED_LINES},
terms0 AS (
  SELECT h.symbol, regexp_replace(upper(split_part(h.symbol, '.', 1)), '^\\s+|\\s+$', '', 'g') AS base
  FROM (SELECT DISTINCT symbol FROM history) h),
terms AS (
  SELECT t.symbol, coalesce(regexp_replace(d.company_name, '^\\s+|\\s+$', '', 'g'), t.base) AS term
  FROM terms0 t LEFT JOIN symbol_directory d ON d.symbol = t.base),
validated AS (
  SELECT symbol, term,
    length(term) >= 3 AND (regexp_full_match(term, '[A-Z0-9&.\\-]{{4,}}') OR regexp_matches(term, '[A-Za-z]')) AS is_valid,
    regexp_full_match(term, '[A-Z0-9&.\\-]{{4,}}') AS ticker_like
  FROM terms),
chunks AS (
  SELECT symbol, term, (row_number() OVER (ORDER BY symbol) - 1) AS pos,
         ((row_number() OVER (ORDER BY symbol) - 1) // 10)::INT AS chunk_no
  FROM validated WHERE is_valid)"""

SEARCH_TERM_VALIDATION = f"WITH {_TERMS}\nSELECT * FROM validated"

NEWS_SEARCH_QUERIES = f"""WITH {_TERMS}
SELECT chunk_no, count(*)::INT AS n_terms,
       string_agg('"' || term || '"', ' OR ' ORDER BY pos) AS query
FROM chunks GROUP BY chunk_no"""

SPLIT_ADJUSTED_HISTORY = f"""WITH {PARSED_LINES.replace("FROM equity_history", "FROM history_restated")},
neighbours AS (
  SELECT line_no, symbol, prev_close, lag(close) OVER (PARTITION BY symbol ORDER BY line_no) AS before
  FROM parsed WHERE symbol IS NOT NULL),
ratios AS (
  SELECT *, greatest(before, prev_close) AS high, least(before, prev_close) AS low,
         round(greatest(before, prev_close)::DOUBLE / least(before, prev_close)::DOUBLE) AS whole
  FROM neighbours WHERE before > 0 AND prev_close > 0),
splits AS (
  SELECT symbol, line_no, CASE WHEN before < prev_close THEN 1 / whole ELSE whole END AS factor
  FROM ratios WHERE whole >= 2 AND abs(high - whole::BIGINT * low) * 100 <= whole::BIGINT * low),
adjusted AS (
  SELECT c.*, coalesce((SELECT product(factor) FROM splits s WHERE s.symbol = c.symbol AND s.line_no > c.line_no), 1) AS adjustment
  FROM classified c WHERE reason IS NULL)
SELECT symbol, trade_date, close, adjustment, open::DOUBLE / adjustment AS adj_open, high::DOUBLE / adjustment AS adj_high,
       low::DOUBLE / adjustment AS adj_low, close::DOUBLE / adjustment AS adj_close, volume * adjustment AS adj_volume
FROM adjusted"""

MISSING_SESSION_RANGES = f"""WITH {BACKFILL},
sessions AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number FROM (SELECT DISTINCT trade_date FROM history_all)),
firsts AS (SELECT symbol, min(trade_date) AS first_date FROM history_all GROUP BY symbol),
lacking AS (
  SELECT f.symbol, s.trade_date, s.number - row_number() OVER (PARTITION BY f.symbol ORDER BY s.trade_date) AS island
  FROM firsts f JOIN sessions s ON s.trade_date > f.first_date
  WHERE NOT EXISTS (SELECT 1 FROM history_all h WHERE h.symbol = f.symbol AND h.trade_date = s.trade_date))
SELECT l.symbol, coalesce(any_value(d.ticker_override), l.symbol || '.NS') AS ticker, min(trade_date) AS from_date,
       max(trade_date) AS to_date, count(DISTINCT trade_date)::BIGINT AS n_sessions
FROM lacking l LEFT JOIN symbol_directory d USING (symbol) GROUP BY l.symbol, island"""

_SIGNAL_TESTS = {
    "price_above_ema20": "price_above_ema20 = 1", "price_above_ema50": "price_above_ema50 = 1",
    "price_above_ema200": "price_above_ema200 = 1", "golden_cross_20_50": "golden_cross_20_50 = 1", "overbought": "rsi_14 > 70",
    "oversold": "rsi_14 < 30", "above_band": "close_price > bb_upper", "below_band": "close_price < bb_lower", "all": "true"}

SIGNAL_FORWARD_RETURNS = f"WITH {SIGNALS}\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS signal, count(*)::BIGINT AS n_rows, avg(next_daily_return) AS mean_return,
       median(next_daily_return) AS median_return, avg((next_daily_return > 0)::INT) AS up_share
FROM signals WHERE next_daily_return IS NOT NULL AND {test}""" for name, test in _SIGNAL_TESTS.items())

REFERENCE_SQL = {
    "split_adjusted_history": SPLIT_ADJUSTED_HISTORY,
    "missing_session_ranges": MISSING_SESSION_RANGES,
    "signal_forward_returns": SIGNAL_FORWARD_RETURNS,
    "load_history_csv": LOAD_HISTORY_CSV,
    "history_rejects": HISTORY_REJECTS,
    "history_duplicate_keys": HISTORY_DUPLICATE_KEYS,
    "backfill_history_gaps": BACKFILL_HISTORY_GAPS,
    "live_fetch_tickers": LIVE_FETCH_TICKERS,
    "load_watchlist_history": LOAD_WATCHLIST_HISTORY,
    "load_rejects": LOAD_REJECTS,
    "stage_history": STAGE_HISTORY,
    "ingest_live_bars": INGEST_LIVE_BARS,
    "stage_intraday_bars": STAGE_INTRADAY_BARS,
    "live_daily_sessions": LIVE_DAILY_SESSIONS,
    "merge_price_sources": MERGE_PRICE_SOURCES,
    "price_features": PRICE_FEATURES,
    "technical_indicators": TECHNICAL_INDICATORS,
    "ingest_news_payloads": INGEST_NEWS_PAYLOADS,
    "stage_news_articles": STAGE_NEWS_ARTICLES,
    "article_symbol_mentions": ARTICLE_SYMBOL_MENTIONS,
    "daily_news_mentions": DAILY_NEWS_MENTIONS,
    "combined_signals": COMBINED_SIGNALS,
    "training_mart": TRAINING_MART,
    "live_prediction_snapshot": LIVE_PREDICTION_SNAPSHOT,
    "news_sentiment_mart": NEWS_SENTIMENT_MART,
    "market_hours_bars": MARKET_HOURS_BARS,
    "late_bar_report": LATE_BAR_REPORT,
    "session_completeness": SESSION_COMPLETENESS,
    "bar_revision_report": BAR_REVISION_REPORT,
    "intraday_bar_returns": INTRADAY_BAR_RETURNS,
    "intraday_vwap_curve": INTRADAY_VWAP_CURVE,
    "session_realized_volatility": SESSION_REALIZED_VOLATILITY,
    "weekly_bars": WEEKLY_BARS,
    "symbol_history_coverage": SYMBOL_HISTORY_COVERAGE,
    "live_history_conflicts": LIVE_HISTORY_CONFLICTS,
    "daily_top_movers": DAILY_TOP_MOVERS,
    "sector_daily_returns": SECTOR_DAILY_RETURNS,
    "watchlist_yearly_returns": WATCHLIST_YEARLY_RETURNS,
    "publisher_daily_counts": PUBLISHER_DAILY_COUNTS,
    "news_ingest_report": NEWS_INGEST_REPORT,
    "top_mentioned_symbols_daily": TOP_MENTIONED_SYMBOLS_DAILY,
    "golden_cross_events": GOLDEN_CROSS_EVENTS,
    "signal_screen": SIGNAL_SCREEN,
    "news_return_correlation": NEWS_RETURN_CORRELATION,
    "search_term_validation": SEARCH_TERM_VALIDATION,
    "news_search_queries": NEWS_SEARCH_QUERIES,
}
