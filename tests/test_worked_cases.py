"""Small hand-built cases with values worked out from the rules by hand.

All rows here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candela.functions.timefn import in_market_hours
from candela.operators import bars as B
from candela.operators import dataset as D
from candela.operators import forecast as M
from candela.operators import history as H
from candela.operators import news as N
from candela.operators import prices as P
from candela.sources.tables import append_absent

MERGED_SCHEMA = ("symbol string, trade_date date, open_price double, high_price double, "
                 "low_price double, close_price double, vwap double, volume bigint, "
                 "turnover_cr double, pct_deliverable double, deliverable_vol bigint, "
                 "trades bigint, price_source string")


def panel(spark, closes, volumes=None, symbol="AAA"):
    start = dt.date(2023, 1, 2)
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes else 1000
        rows.append((symbol, start + dt.timedelta(days=i), c, c, c, c, c, v, 0.0, 0.0, 0, 0, "kaggle"))
    return spark.createDataFrame(rows, MERGED_SCHEMA)


def by_date(df):
    return [r.asDict() for r in df.orderBy("trade_date").collect()]


def test_indicator_warm_up(spark):
    feats = P.price_features(panel(spark, [100.0, 110.0, 99.0, 99.0, 108.9]))
    f = by_date(feats)
    assert f[0]["daily_return"] is None and f[0]["log_return"] is None
    assert [r["daily_return"] for r in f[1:]] == [0.1, -0.1, 0.0, 0.1]
    assert [r["log_return"] for r in f[1:]] == [0.09531018, -0.10536052, 0.0, 0.09531018]
    ind = by_date(P.technical_indicators(feats))
    assert len(ind) == 4
    assert ind[0]["rsi_14"] is None and ind[0]["ema_20"] == 110.0 and ind[0]["bb_upper"] is None
    assert [r["rsi_14"] for r in ind[1:]] == [100.0, 50.0, 50.0]
    assert [r["ema_20"] for r in ind] == [110.0, 104.5, 102.6667, 104.225]
    assert [r["bb_upper"] for r in ind[1:]] == [120.0563, 115.3684, 116.325]
    assert [r["bb_lower"] for r in ind[1:]] == [88.9437, 89.965, 92.125]
    assert [r["bb_pct_b"] for r in ind[1:]] == [0.323223, 0.355662, 0.693182]


def test_macd_on_a_ramp(spark):
    ind = by_date(P.technical_indicators(P.price_features(panel(spark, [float(i) for i in range(1, 41)]))))
    row = {r["close_price"]: r for r in ind}
    assert row[13.0]["macd_line"] == 0.0
    assert row[14.0]["macd_line"] == 0.5 and row[14.0]["macd_signal"] == 0.055556
    assert row[27.0]["macd_line"] == 7.0 and row[27.0]["macd_signal"] == 5.0
    assert all(row[float(c)]["macd_histogram"] == 0.0 for c in range(35, 41))


def test_constant_close(spark):
    feats = P.price_features(panel(spark, [100.0] * 30))
    ind = by_date(P.technical_indicators(feats))
    for r in ind[1:]:
        assert r["rsi_14"] == 100.0 and r["bb_upper"] == 100.0 and r["bb_lower"] == 100.0
        assert r["bb_pct_b"] is None
        assert not r["close_price"] > r["ema_20"]


def test_volume_zscore(spark):
    f = by_date(P.price_features(panel(spark, [10.0] * 11, volumes=list(range(1, 12)))))
    assert all(r["volume_zscore_20d"] is None for r in f[:10])
    assert f[10]["volume_zscore_20d"] == 1.8166


BAR_SCHEMA = ("ticker string, bar_time timestamp, open decimal(12,4), high decimal(12,4), "
              "low decimal(12,4), close decimal(12,4), volume bigint, ingested_at timestamp")


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_session_roll_up(spark):
    from decimal import Decimal as Dec
    rows = [("ABC.NS", utc(2024, 1, 30, 4, 0), Dec(9), Dec(9), Dec(9), Dec(9), 0, utc(2024, 1, 30, 5)),
            ("ABC.NS", utc(2024, 1, 30, 4, 5), Dec(10), Dec(12), Dec(9), Dec(11), 100, utc(2024, 1, 30, 5)),
            ("ABC.NS", utc(2024, 1, 30, 4, 10), Dec(11), Dec(14), Dec(10), Dec(13), 300, utc(2024, 1, 30, 5))]
    s = B.daily_sessions(B.stage_bars(spark.createDataFrame(rows, BAR_SCHEMA))).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.open_price, r.high_price, r.low_price, r.close_price) == (10.0, 14.0, 9.0, 13.0)
    assert (r.volume, r.bar_count, r.vwap) == (400, 2, 12.5)


def test_trade_date_in_market_time(spark):
    from decimal import Decimal as Dec
    rows = [("ABC.NS", utc(2024, 1, 29, 18, 25), Dec(1), Dec(1), Dec(1), Dec(1), 5, utc(2024, 1, 30)),
            ("ABC.NS", utc(2024, 1, 29, 18, 30), Dec(1), Dec(1), Dec(1), Dec(1), 5, utc(2024, 1, 30))]
    staged = B.stage_bars(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("bar_time_utc")
    assert [r.trade_date for r in staged.collect()] == [dt.date(2024, 1, 29), dt.date(2024, 1, 30)]


def test_market_hours_edges(spark):
    # 2024-01-31 is a Wednesday; IST is UTC+05:30.
    times = [utc(2024, 1, 31, 3, 44, 59), utc(2024, 1, 31, 3, 45), utc(2024, 1, 31, 10, 0),
             utc(2024, 1, 31, 10, 0, 1), utc(2024, 2, 3, 5, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r.o for r in df.select(in_market_hours(F.col("ts")).alias("o")).collect()]
    assert got == [False, True, True, False, False]


def test_mention_has_no_word_boundary(spark):
    arts = spark.createDataFrame(
        [(1, "u1", dt.date(2024, 1, 2), "quarterly results", "quarterly results")],
        "article_id bigint, url string, article_date date, title_clean string, sentiment_text string")
    syms = spark.createDataFrame([("LT",), ("ZZZZ",)], "symbol string")
    rows = N.symbol_mentions(arts, syms).collect()
    assert [(r.symbol, r.matched_in) for r in rows] == [("LT", "title")]


def test_search_terms_and_chunks(spark):
    syms = spark.createDataFrame([(s,) for s in ["MM", "123", "1234", "M&M", "$$$"]], "symbol string")
    directory = spark.createDataFrame([], "symbol string, company_name string")
    got = {r.symbol: r.is_valid for r in N.search_terms(syms, directory).collect()}
    assert got == {"MM": False, "123": False, "1234": True, "M&M": True, "$$$": False}
    many = spark.createDataFrame([(f"SYM{i:02d}",) for i in range(23)], "symbol string")
    terms = N.search_terms(many, directory)
    q = N.search_queries(N.chunked_terms(terms)).orderBy("chunk_no").collect()
    assert [r.n_terms for r in q] == [10, 10, 3]
    assert q[2].query == '"SYM20" OR "SYM21" OR "SYM22"'


def test_history_parsing(spark):
    cols = ["line_no", "date", "symbol", "series", "prev_close", "open", "high", "low", "close",
            "vwap", "volume", "turnover", "trades", "deliverable_volume", "pct_deliverable"]
    rows = [(1, "2020-01-02", "AAA", "EQ", "1", "1", "1", "1", "10.00", "1", "1234.0", "5.5", "3", "2", "0.5"),
            (2, "2020-01-03", "AAA", "EQ", "1", "1", "1", "1", "abc", "1", "10", "5.5", "3", "2", "0.5"),
            (3, "2020-01-02", "AAA", "EQ", "1", "1", "1", "1", "11.00", "1", "10", "5.5", "3", "2", "0.5"),
            (4, "2020-02-30", "AAA", "EQ", "1", "1", "1", "1", "11.00", "1", "10", "5.5", "3", "2", "0.5"),
            (5, "2020-01-06", "AAA", "EQ", "1", "1", "1", "1", "123456789.00", "1", "10", "5.5", "3", "2", "0.5")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    stored = H.history_table_rows(raw).collect()
    assert len(stored) == 1 and stored[0].volume == 1234 and float(stored[0].close) == 10.0
    reasons = {r.line_no: r.reason for r in H.history_rejects(raw).collect()}
    assert reasons == {2: "missing_close", 3: "duplicate_key", 4: "missing_date", 5: "out_of_range"}


def test_insert_if_absent_keeps_stored_rows(spark, scratch):
    path = f"{scratch}/t"
    append_absent(spark.createDataFrame([("a", 1)], "k string, v int"), path, ["k"])
    n = append_absent(spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int"), path, ["k"])
    assert n == 1
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 3)]


def test_upsert_overwrites_with_null_and_keeps_time(spark):
    stored = spark.createDataFrame(
        [(1, "u", "src", "old title", "d", dt.datetime(2024, 1, 1), "t", dt.datetime(2024, 1, 2))],
        "id bigint, url string, source string, title string, description string, "
        "published_at timestamp_ntz, raw_text string, ingested_at timestamp_ntz")
    batch = spark.createDataFrame(
        [("u", "src", None, "d", dt.datetime(2024, 1, 5), "t")],
        "url string, source string, title string, description string, published_at timestamp_ntz, "
        "raw_text string")
    r = N.upsert_articles(stored, batch).collect()
    assert len(r) == 1 and r[0].title is None and r[0].published_at == dt.datetime(2024, 1, 1)
    # Both plans (broadcast batch, full outer join) with an untouched, an updated and a new url.
    stored2 = stored.unionByName(spark.createDataFrame(
        [(2, "v", "s2", "kept", None, None, None, dt.datetime(2024, 1, 3))], stored.schema))
    batch2 = batch.unionByName(spark.createDataFrame(
        [("w", None, "new", None, dt.datetime(2024, 1, 6), None)], batch.schema))
    loaded = F.lit(dt.datetime(2024, 2, 1))
    results = []
    for limit in (N.UPSERT_BROADCAST_LIMIT, 0):
        rows = N.upsert_articles(stored2, batch2, loaded_at=loaded, broadcast_limit=limit).collect()
        results.append(sorted((r.url, r.id, r.title, r.published_at, r.ingested_at) for r in rows))
    assert results[0] == results[1]
    by_url = {row[0]: row for row in results[0]}
    assert by_url["v"][1:] == (2, "kept", None, dt.datetime(2024, 1, 3))
    assert by_url["u"][1:] == (1, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))
    assert by_url["w"][2:] == ("new", dt.datetime(2024, 1, 6), dt.datetime(2024, 2, 1))


def test_fill_gaps(spark):
    rows = [("A", dt.date(2020, 1, d), "train", v) for d, v in zip(range(1, 6), [None, 2.0, None, 5.0, None])]
    rows += [("B", dt.date(2020, 1, d), "train", None) for d in range(1, 4)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, split string, rsi_14 double")
    got = {(r.symbol, r.trade_date.day): r.rsi_14 for r in D.fill_gaps(df, columns=("rsi_14",)).collect()}
    assert [got[("A", d)] for d in range(1, 6)] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert [got[("B", d)] for d in range(1, 4)] == [0.0, 0.0, 0.0]


def test_direction_labels(spark):
    rows = [("A", dt.date(2020, 1, i + 1), "train", 100.0, t) for i, t in enumerate([106.0, 105.0, 100.0, 95.0, 94.0])]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, split string, close_price double, target_close double")
    got = [r.direction_label for r in D.direction_labels(df).orderBy("trade_date").collect()]
    assert got == [2, 0, 0, 1, 1]


def test_min_max_scaling(spark):
    rows = [("A", dt.date(2020, 1, 1), "train", 10.0, 3.0), ("A", dt.date(2020, 1, 2), "train", 20.0, 3.0),
            ("A", dt.date(2023, 1, 1), "test", 25.0, 5.0)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, split string, close_price double, target_close double")
    fitted = D.collect_stats(D.scaling_stats(df, columns=("close_price", "target_close")))
    got = df.select(D.scaled("close_price", fitted).alias("c"), D.scaled("target_close", fitted).alias("t")).collect()
    assert [r.c for r in got] == [0.0, 1.0, 1.5] and [r.t for r in got] == [0.0, 0.0, 2.0]


def test_sequence_counts(spark):
    rows = []
    for sym, n in (("A", 60), ("B", 61), ("C", 65)):
        rows += [(sym, dt.date(2020, 1, 1) + dt.timedelta(days=i), "train", float(i), 0.5, 0.4, 1, 1.0)
                 for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, split string, close_price double, "
                                     "target_close double, target_close_scaled double, direction_label int, "
                                     "_close_raw double")
    seq = D.build_sequences(df, columns=("close_price",))
    counts = {r.symbol: r["count"] for r in seq.groupBy("symbol").count().collect()}
    assert counts == {"B": 1, "C": 5}
    first_c = seq.filter("symbol = 'C'").orderBy("trade_date").first()
    assert [x[0] for x in first_c.x] == [float(i) for i in range(60)]


def test_error_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 170.0)], "actual_close double, predicted_close double")
    r = M.error_metrics(df).first()
    assert r.n_samples == 2 and r.mae == 20.0 and math.isclose(r.mape, 12.5)
    assert r.rmse == pytest.approx(22.3607, abs=1e-4)


def test_insert_if_absent_reads_only_the_batch_range(spark, scratch):
    import datetime as dt
    from candela.sources.tables import append_absent
    path = f"{scratch}/ranged"
    schema = "k string, d date, v int"
    first = [("a", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 1, 5), 1)]
    assert append_absent(spark.createDataFrame(first, schema), path, ["k", "d"], prune_on="d") == 2
    # One stored key inside the batch range, one new key, one NULL date.
    batch = [("a", dt.date(2024, 1, 5), 2), ("b", dt.date(2024, 1, 5), 2), ("c", None, 2)]
    n = append_absent(spark.createDataFrame(batch, schema), path, ["k", "d"], prune_on="d")
    assert n == 2
    rows = {(r.k, r.d, r.v) for r in spark.read.parquet(path).collect()}
    assert rows == {("a", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 1, 5), 1),
                    ("b", dt.date(2024, 1, 5), 2), ("c", None, 2)}
    # A batch of NULL keys only is inserted whole, and an empty batch adds nothing.
    assert append_absent(spark.createDataFrame([("d", None, 3)], schema), path, ["k", "d"],
                         prune_on="d") == 1
    assert append_absent(spark.createDataFrame([], schema), path, ["k", "d"], prune_on="d") == 0


def test_history_with_backfill(spark):
    from decimal import Decimal as Dec
    from candela.operators import vendor as V
    hist_cols = ", ".join(f"{c} {t}" for c, t in [
        ("symbol", "string"), ("trade_date", "date"), ("series", "string"),
        ("prev_close", "decimal(12,4)"), ("open", "decimal(12,4)"), ("high", "decimal(12,4)"),
        ("low", "decimal(12,4)"), ("close", "decimal(12,4)"), ("vwap", "decimal(12,4)"),
        ("volume", "bigint"), ("turnover", "decimal(20,4)"), ("trades", "bigint"),
        ("deliverable_vol", "bigint"), ("pct_deliverable", "decimal(8,4)")])
    d = dt.date
    one = Dec("10.0000")
    history = spark.createDataFrame(
        [("AAA", d(2021, 6, 1), "EQ", one, one, one, one, one, one, 5, None, 1, 1, None)], hist_cols)
    directory = spark.createDataFrame(
        [("AAA", None), ("BBB", None), ("MM", "M&M.NS")], "symbol string, ticker_override string")
    quote = "quote_id bigint, feed string, batch_no bigint, ticker string, date date, " \
            "open double, high double, low double, close double, volume bigint"
    vendor = spark.createDataFrame([
        (1, "backfill", 1, "AAA.NS", d(2021, 6, 1), 11.0, 11.0, 11.0, 11.0, 9),      # key held
        (2, "backfill", 1, "AAA.NS", d(2021, 6, 2), 12.0, 12.0, 12.0, 12.00005, 9),  # inserted
        (3, "backfill", 2, "AAA.NS", d(2021, 6, 2), 99.0, 99.0, 99.0, 99.0, 9),      # later batch
        (4, "backfill", 1, "AAA.NS", d(2021, 6, 3), 13.0, 13.0, 13.0, None, 9),      # NULL close
        (5, "backfill", 1, "AAA.NS", d(2021, 4, 30), 8.0, 8.0, 8.0, 8.0, 9),         # before window
        (6, "backfill", 1, "BBB.NS", d(2021, 6, 2), 5.0, 5.0, 5.0, 5.0, 9),          # no history
    ], quote)
    candidates = V.backfill_candidates(vendor, directory, None)
    rows = V.history_with_backfill(history, candidates).orderBy("symbol", "trade_date").collect()
    assert [(r.symbol, r.trade_date, r.close, r.prev_close) for r in rows] == [
        ("AAA", d(2021, 6, 1), one, one),
        ("AAA", d(2021, 6, 2), Dec("12.0001"), Dec("11.0000"))]
    # The anti-join form used for the load report inserts the same key.
    inserted = V.backfill_rows(V.backfill_candidates(vendor, directory, history.select("symbol")),
                               history).collect()
    assert [(r.symbol, r.trade_date) for r in inserted] == [("AAA", d(2021, 6, 2))]


def test_doubles_round_once_from_fifteen_digits(spark):
    from candela.functions.numeric import rounded
    cases = [(0.12345649996, 0.123456), (0.0000005, 0.000001), (-0.0000005, -0.000001), (1.0000015, 1.000002)]
    rows = spark.createDataFrame([(k, x) for k, (x, _) in enumerate(cases)], "k int, x double")
    got = rows.select("k", rounded(F.col("x"), 6).alias("r")).orderBy("k").collect()
    assert [r.r for r in got] == [want for _, want in cases]


def test_numbers_too_long_for_any_type_are_out_of_range(spark):
    # Lines made up for the test: 25 digits fit no stored type.
    fields = ("date", "symbol", "series", "prev_close", "open", "high", "low", "close", "vwap", "volume", "turnover",
              "trades", "deliverable_volume", "pct_deliverable")
    good = dict.fromkeys(fields, "1") | {"date": "2024-01-30", "series": "EQ"}
    long = "1" * 25
    lines = [good | {"symbol": "A", "open": long}, good | {"symbol": "B", "close": long}, good | {"symbol": "C", "volume": long},
             good | {"symbol": "D", "close": "x" * 25}, good | {"symbol": "E"}, good | {"symbol": "A"}]
    raw = spark.createDataFrame([(k, *[line[f] for f in fields]) for k, line in enumerate(lines)],
                                "line_no bigint, " + ", ".join(f"{f} string" for f in fields))
    assert {r.symbol for r in H.history_table_rows(raw).collect()} == {"E"}
    reasons = {r.line_no: r.reason for r in H.history_rejects(raw).collect()}
    assert reasons == {0: "out_of_range", 1: "out_of_range", 2: "out_of_range", 3: "missing_close", 5: "duplicate_key"}


def test_unpivot_quotes_makes_no_projection_per_ticker(spark):
    from candela.operators.vendor import unpivot_quotes
    day, quote = dt.date(2023, 5, 2), "struct<open:double,high:double,low:double,close:double,volume:bigint>"
    # Quotes made up for this test: a full one, one of NULLs, one with NaN alone, and none.
    wide = spark.createDataFrame([(day, (1.0, 2.0, 0.5, 1.5, 10), (None,) * 5, (float("nan"), None, None, None, None), None)],
                                 f"date date, `A.NS` {quote}, `B.NS` {quote}, `C&D` {quote}, `E.NS` {quote}")
    directory = spark.createDataFrame([("A", None), ("CD", "C&D")], "symbol string, ticker_override string")
    long = unpivot_quotes(wide, directory)
    assert sorted((r.date, r.ticker, r.symbol, r.close, r.volume) for r in long.collect()) == [
        (day, "A.NS", "A", 1.5, 10), (day, "C&D", "CD", None, None)]
    assert "Expand" not in long._jdf.queryExecution().optimizedPlan().toString()
