"""Approximate reports against exact answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from candela.plans import queries as q
from candela.plans.layers import MarketLayers
from candela.operators import news as N


def test_return_quantiles_rank_error(spark, sf001):
    feats = MarketLayers(spark, sf001).features.filter(F.col("daily_return").isNotNull())
    by_year = {}
    for r in feats.select(F.year("trade_date").alias("y"), "daily_return").collect():
        by_year.setdefault(r.y, []).append(r.daily_return)
    for row in q.approx_return_quantiles(spark, sf001).collect():
        values = sorted(by_year[row.year])
        n = len(values)
        assert row.n == n
        for qq, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            want_rank = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, got
            assert min(abs(rk - want_rank) for rk in ranks) <= 0.01 * n + 1


def test_news_reach_within_tolerance(spark, sf001):
    mentions = MarketLayers(spark, sf001).mentions
    exact = {r.symbol: r.n for r in mentions.groupBy("symbol").agg(
        F.countDistinct("url").alias("n")).collect()}
    got = {r.symbol: r.approx_articles for r in N.news_reach(mentions).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= max(1, 0.05 * n)


def test_top_publishers(spark, sf001):
    elements = N.flatten_articles(MarketLayers(spark, sf001).payloads).filter(
        F.col("source").isNotNull())
    exact = {r.source: r["count"] for r in elements.groupBy("source").count().collect()}
    got = {r.publisher: r.approx_count for r in q.approx_top_publishers(spark, sf001).collect()}
    assert len(got) == min(10, len(exact))
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.01 * total
    for p, c in exact.items():
        if c > tenth + 0.02 * total:
            assert p in got
