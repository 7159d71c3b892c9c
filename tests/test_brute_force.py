"""Jobs whose result no reference SQL states, checked against brute-force
versions in plain Python over the same upstream layers, on a regular and an
odd data set."""

import datetime as dt
import os

import pytest

from candela.plans import forecasting, queries
from candela.plans.layers import MarketLayers
from conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def folder_of(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_articles_per_query(spark, folder):
    path = folder_of(folder)
    L = MarketLayers(spark, path)
    news = [r.asDict() for r in L.news.select("url", "title", "description", "raw_text",
                                              "published_at").collect()]
    terms = {}
    for r in L.search_chunks.collect():
        terms.setdefault(r.chunk_no, []).append(r.term.lower())
    end = dt.datetime(2024, 2, 1)
    start = end - dt.timedelta(hours=72)
    expected = set()
    for chunk, words in terms.items():
        hits = []
        for a in news:
            if a["published_at"] is None or not (start <= a["published_at"] < end):
                continue
            text = [(a[c] or "").lower() for c in ("title", "description", "raw_text")]
            if any(w in t for w in words for t in text):
                hits.append((a["published_at"], a["url"]))
        hits.sort(key=lambda h: (-h[0].timestamp(), h[1].encode()))
        expected |= {(chunk, url, ts, i + 1) for i, (ts, url) in enumerate(hits[:100])}
    got = {(r.chunk_no, r.url, r.published_at, r.rank)
           for r in queries.recent_articles_per_query(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_profile(spark, folder):
    path = folder_of(folder)
    rows = MarketLayers(spark, path).training_mart.select("symbol", "trade_date").collect()
    symbols = sorted({r.symbol for r in rows}, key=lambda s: s.encode())
    got = queries.dataset_profile(spark, path).collect()
    assert len(got) == 1
    g = got[0]
    assert g.row_count == len(rows) and g.symbol_count == len(symbols)
    assert g.first_date == min(r.trade_date for r in rows)
    assert g.last_date == max(r.trade_date for r in rows)
    assert list(g.first_symbols) == symbols[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_profile(spark, folder):
    path = folder_of(folder)
    table = MarketLayers(spark, path).training_mart.toArrow()
    expected = {name: 100.0 * table.column(name).null_count / table.num_rows
                for name in table.column_names if table.column(name).null_count}
    got = {r.column_name: r.null_pct for r in queries.null_profile(spark, path).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_label_counts(spark, folder):
    path = folder_of(folder)
    mart = MarketLayers(spark, path).training_mart.select(
        "split", "close_price", "target_close").collect()
    expected = {}
    for r in mart:
        move = (r.target_close - r.close_price) / r.close_price
        label = 2 if move > 0.05 else 0 if move > -0.05 else 1
        key = (r.split, label, {2: "UP", 0: "NEUTRAL", 1: "DOWN"}[label])
        expected[key] = expected.get(key, 0) + 1
    got = {(r.split, r.direction_label, r.label_name): r.n
           for r in forecasting.split_label_counts(spark, path).collect()}
    assert got == expected
    assert sum(got.values()) == len(mart)


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_vendor_divergence(spark, folder):
    from decimal import ROUND_HALF_UP, Decimal
    path = folder_of(folder)
    L = MarketLayers(spark, path)
    stored = {(r.symbol, r.trade_date): r.close for r in L.history.collect()}
    expected = {}
    for r in L.backfill_candidates.collect():
        key = (r.symbol, r.trade_date)
        if key in stored:
            vendor = Decimal(repr(r.close)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            h = stored[key]
            diff = (100 * (vendor - h) / h).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            expected[key] = (h, vendor, float(diff))
    got = {(r.symbol, r.trade_date): (r.history_close, r.vendor_close, r.close_diff_pct)
           for r in queries.history_vendor_divergence(spark, path).collect()}
    assert got.keys() == expected.keys()
    for k, (h, v, d) in expected.items():
        gh, gv, gd = got[k]
        assert gh == h and gv == v and abs(gd - d) < 1e-9, (k, got[k], expected[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_load_report(spark, folder):
    path = folder_of(folder)
    L = MarketLayers(spark, path)
    overrides = {r.symbol: r.ticker_override for r in L.directory.collect()
                 if r.ticker_override is not None}
    symbols = {r.symbol for r in L.history.select("symbol").collect()}
    offered, inserted = {}, {}
    for r in L.backfill_candidates.collect():
        offered[r.symbol] = offered.get(r.symbol, 0) + 1
    for r in queries.backfill_history_gaps(spark, path).collect():
        inserted[r.symbol] = inserted.get(r.symbol, 0) + 1
    expected = {}
    for s in symbols:
        ticker = overrides.get(s, s + ".NS")
        o, i = offered.get(s, 0), inserted.get(s, 0)
        expected[ticker] = (o, i, o - i, "empty" if o == 0 else "ok")
    total_o = sum(v[0] for v in expected.values())
    total_i = sum(v[1] for v in expected.values())
    expected[None] = (total_o, total_i, total_o - total_i, None)
    got = {r.ticker: (r.offered, r.inserted, r.skipped, r.status)
           for r in queries.backfill_load_report(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_data_quality_tests(spark, folder):
    from collections import Counter
    path = folder_of(folder)
    L = MarketLayers(spark, path)

    def nulls(df, cols):
        rows = df.select(*cols).collect()
        return {c: sum(r[c] is None for r in rows) for c in cols}

    def dupes(df, cols):
        counts = Counter(tuple(r) for r in df.select(*cols).collect()
                         if all(v is not None for v in r))
        return sum(1 for n in counts.values() if n > 1)

    def outside(df, col, values):
        return sum(r[0] is not None and r[0] not in values for r in df.select(col).collect())

    expected = {}
    for c, n in nulls(L.staged_history, ["symbol", "trade_date", "close_price", "volume"]).items():
        expected[("stage_history", c, "not_null")] = n
    for c, n in nulls(L.staged_news, ["article_id", "published_at"]).items():
        expected[("stage_news_articles", c, "not_null")] = n
    expected[("stage_news_articles", "article_id", "unique")] = dupes(L.staged_news, ["article_id"])
    for c, n in nulls(L.features, ["symbol", "trade_date"]).items():
        expected[("price_features", c, "not_null")] = n
    expected[("training_mart", "target_close", "not_null")] = \
        nulls(L.training_mart, ["target_close"])["target_close"]
    expected[("training_mart", "split", "accepted_values")] = \
        outside(L.training_mart, "split", {"train", "val", "test"})
    expected[("direction_labels", "label_name", "accepted_values")] = 0
    for c, n in nulls(L.merged, ["symbol", "trade_date", "close_price"]).items():
        expected[("merge_price_sources", c, "not_null")] = n
    expected[("merge_price_sources", "price_source", "accepted_values")] = \
        outside(L.merged, "price_source", {"kaggle", "yfinance"})
    expected[("merge_price_sources", "symbol,trade_date", "unique_combination")] = \
        dupes(L.merged, ["symbol", "trade_date"])
    got = {(r.model, r.column_name, r.test): (r.failures, r.status)
           for r in queries.data_quality_tests(spark, path).collect()}
    assert len(got) == 17
    assert got == {k: (v, "pass" if v == 0 else "fail") for k, v in expected.items()}
