"""News sentiment is learned from the words that good and bad news use."""

import statistics


def test_words_are_learned_from_their_company(spark):
    from candela.operators.sentiment import sentiment_scores
    # Made-up headlines; "zorp" stands only in good news and "blib" only in bad.
    texts = ["shares rise on zorp order"] * 30 + ["shares fall on blib order"] * 30 + ["zorp order", "blib order", "Zorp ORDER", "12 %", "", None]
    table = spark.createDataFrame([(f"{k}{t}", t if t is None or k >= 60 else f"{t} {k}x") for k, t in enumerate(texts)], "url string, sentiment_text string")
    got = {r.url: r for r in sentiment_scores(table).collect()}
    score = lambda k: got[f"{k}{texts[k]}"].sentiment_score
    assert len(got) == len(texts) and score(0) > 0.1 and score(30) < -0.1
    assert score(60) > 0 > score(61) and score(60) == score(62)
    assert [got[f"{k}{texts[k]}"].sentiment_label for k in (60, 61, 63, 64, 65)] == ["positive", "negative", "neutral", "neutral", "neutral"]
    assert sentiment_scores(table.limit(0)).count() == 0


def test_stored_news_and_days_carry_scores(spark, sf001, scratch):
    from candela.plans.jobs import score_news
    from candela.plans.layers import MarketLayers
    layers = MarketLayers(spark, sf001)
    scores = {r.url: r.sentiment_score for r in score_news(layers, scratch).collect()}
    staged = layers.staged_news.collect()
    assert len(scores) == len(staged) and all(-1 <= s <= 1 for s in scores.values())
    has = lambda r, names: any(n in r.title_clean for n in names)
    up, down = ("surge", "jump", "climb", "rise"), ("slide", "slip", "drop", "fall")
    good = [scores[r.url] for r in staged if has(r, up) and not has(r, down)]
    bad = [scores[r.url] for r in staged if has(r, down) and not has(r, up)]
    assert statistics.mean(good) > statistics.mean(bad)
    daily = {(r.symbol, r.sentiment_date): r for r in spark.read.parquet(f"{scratch}/daily_sentiment").collect()}
    mentions = layers.mentions.collect()
    assert len(daily) == len({(m.symbol, m.sentiment_date) for m in mentions})
    for key, row in list(daily.items())[:20]:
        own = [scores[m.url] for m in mentions if (m.symbol, m.sentiment_date) == key]
        assert row.article_count == len(own) == row.positive_count + row.negative_count + row.neutral_count
        assert abs(row.avg_sentiment_score - statistics.mean(own)) < 1e-9
