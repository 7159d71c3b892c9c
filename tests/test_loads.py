"""Loads into a warehouse folder: every line accounted for, reruns change nothing."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from candela.plans import jobs
from candela.sources.articles import ArticleTable
from candela.sources.raw import read_table


def test_history_load_accounts_for_every_line_and_reruns_as_no_op(spark, sf001, scratch):
    lines = read_table(spark, sf001, "equity_history")
    first = jobs.load_history(spark, lines, scratch)
    again = jobs.load_history(spark, lines, scratch)
    assert first["history_inserted"] > 0 and again == {"history_inserted": 0, "history_rejected": 0}
    stored = spark.read.parquet(f"{scratch}/history")
    rejects = spark.read.parquet(f"{scratch}/history_rejects")
    assert stored.count() + rejects.count() == lines.count()
    assert stored.groupBy("symbol", "trade_date").count().filter("count > 1").count() == 0


def test_backfill_and_watchlist_rerun_as_no_op(spark, sf001, scratch):
    lines = read_table(spark, sf001, "equity_history")
    vendor = read_table(spark, sf001, "vendor_daily")
    directory = read_table(spark, sf001, "symbol_directory")
    jobs.load_history(spark, lines, scratch)
    assert jobs.backfill_history(spark, vendor, directory, scratch)["backfill_inserted"] > 0
    assert jobs.backfill_history(spark, vendor, directory, scratch) == {"backfill_inserted": 0}
    assert jobs.load_watchlist(spark, vendor, directory, scratch)["watchlist_inserted"] > 0
    assert jobs.load_watchlist(spark, vendor, directory, scratch) == {"watchlist_inserted": 0, "watchlist_rejected": 0}


def test_watchlist_load_report_counts_quotes_and_a_rerun_inserts_nothing(spark, sf001, scratch):
    vendor, directory, held = (read_table(spark, sf001, t) for t in ("vendor_daily", "symbol_directory", "watchlist_stored"))
    held.write.parquet(f"{scratch}/watchlist")
    first = {r.ticker: r for r in jobs.append_watchlist(vendor, directory, scratch).collect()}
    again = {r.ticker: r for r in jobs.append_watchlist(vendor, directory, scratch).collect()}
    listed = {r.ticker_override or f"{r.symbol}.NS" for r in directory.collect() if r.on_watchlist}
    keys = {(r.ticker, r.date) for r in held.collect()}
    offered, inserted = Counter(), Counter()
    for r in vendor.collect():
        wanted = r.feed == "watchlist" and r.ticker in listed and dt.date(2014, 1, 31) <= r.date <= dt.date(2024, 1, 31)
        if wanted and r.close is not None and not math.isnan(r.close):
            offered[r.ticker] += 1
            inserted[r.ticker] += (r.ticker, r.date) not in keys
            keys.add((r.ticker, r.date))
    assert first.keys() == again.keys() == listed | {None}
    for t in listed:
        n, new = offered[t], inserted[t]
        assert tuple(first[t]) == (t, n, new, n - new, "ok" if n else "empty")
        assert tuple(again[t]) == (t, n, 0, n, "ok" if n else "empty")
    total, new = sum(offered.values()), sum(inserted.values())
    assert new > 0 and tuple(first[None]) == (None, total, new, total - new, None)
    stored = spark.read.parquet(f"{scratch}/watchlist")
    assert stored.count() == held.count() + new and held.exceptAll(stored).isEmpty()


def test_loads_take_quotes_of_later_days(spark, sf001, scratch):
    """The vendor's quotes, moved on by 60 days for the test, load up to their last day."""
    vendor, directory, held = (read_table(spark, sf001, t) for t in ("vendor_daily", "symbol_directory", "watchlist_stored"))
    later = vendor.withColumn("date", F.date_add("date", 60).cast(vendor.schema["date"].dataType))
    jobs.load_history(spark, read_table(spark, sf001, "equity_history"), scratch)
    jobs.backfill_history(spark, later, directory, scratch)
    jobs.load_watchlist(spark, later, directory, scratch)
    held.write.parquet(f"{scratch}/report/watchlist")
    jobs.append_watchlist(later, directory, f"{scratch}/report")
    for table, day in (("history", "trade_date"), ("watchlist", "date"), ("report/watchlist", "date")):
        assert spark.read.parquet(f"{scratch}/{table}").where(F.col(day) > "2024-01-31").count() > 0, table


def test_bar_load_report_counts_repeats_once_and_lists_silent_tickers(spark, scratch):
    noon, one = dt.datetime(2024, 1, 30, 6, 30), dt.datetime(2024, 1, 30, 6, 35)
    row = lambda poll, ticker, at, close: (poll, ticker, at, 1.0, 1.0, 1.0, close, 5, one)
    polls = spark.createDataFrame(
        [row(1, "A.NS", noon, 1.0), row(1, "A.NS", noon, 1.0), row(2, "A.NS", noon, 2.0), row(2, "A.NS", one, 3.0),
         row(2, "B.NS", noon, float("nan")), row(2, "B.NS", one, None)],
        "poll_id bigint, ticker string, bar_time timestamp, open double, high double, low double, close double, volume bigint, polled_at timestamp")
    requested = spark.createDataFrame([("A.NS",), ("C.NS",)], "ticker string")
    rest = {("B.NS", 0, 0, 0, "empty"), ("C.NS", 0, 0, 0, "empty")}
    first = jobs.append_bars(polls, requested, scratch).collect()
    assert {tuple(r) for r in first} == rest | {("A.NS", 3, 2, 1, "ok"), (None, 3, 2, 1, None)}
    again = jobs.append_bars(polls, requested, scratch).collect()
    assert {tuple(r) for r in again} == rest | {("A.NS", 3, 0, 3, "ok"), (None, 3, 0, 3, None)}
    empty = jobs.append_bars(polls.limit(0), requested.limit(0), scratch).collect()
    assert [tuple(r) for r in empty] == [(None, 0, 0, 0, None)]


def test_misfits_are_quarantined_once_and_never_stored_as_null(spark, scratch):
    noon, day = dt.datetime(2024, 1, 30, 6, 30), dt.date(2024, 1, 30)
    bar = lambda poll, high, close: (poll, "A.NS", noon, 1.0, high, 1.0, close, 5, noon + dt.timedelta(minutes=poll))
    polls = spark.createDataFrame(
        [bar(1, 1.0, float("nan")), bar(2, 1e8, 2.0), bar(2, 1e8, 2.0), bar(3, 99999999.99995, 2.0), bar(4, float("inf"), 2.0), bar(5, 99999999.9999, 3.0)],
        "poll_id bigint, ticker string, bar_time timestamp, open double, high double, low double, close double, volume bigint, polled_at timestamp")
    quote = lambda n, ticker, close, on=day: (n, "watchlist", 1, ticker, on, 1.0, 1.0, 1.0, close, 5, noon)
    vendor = spark.createDataFrame(
        [quote(1, "A.NS", None), quote(2, "A.NS", 1e9), quote(3, "A.NS", 2.0), quote(4, "B.NS", None), quote(5, "A.NS", None, dt.date(1999, 1, 1))],
        "quote_id bigint, feed string, batch_no bigint, ticker string, date date, open double, high double, low double, close double, volume bigint, fetched_at timestamp")
    directory = spark.createDataFrame([("A", None, True), ("B", None, False)], "symbol string, ticker_override string, on_watchlist boolean")
    article = "struct<source:struct<id:string,name:string>,author:string,title:string,description:string,url:string,publishedAt:string,content:string>"
    said = lambda url: (None, None, "t", None, url, None, None)
    payloads = spark.createDataFrame([(1, "ok", [said(" \t"), None, said("u"), said(None)]), (2, "error", [said(None)]), (3, "ok", None)],
                                     f"response_id bigint, status string, articles array<{article}>")
    archive = spark.createDataFrame([], "id bigint, url string, source string, title string, description string, published_at timestamp_ntz, raw_text string, ingested_at timestamp_ntz")
    want = {("bars", 1, noon, None, "missing_close"), ("watchlist", 1, None, None, "missing_close"), ("watchlist", 2, None, None, "out_of_range"),
            *(("bars", n, noon, None, "out_of_range") for n in (2, 3, 4)), *(("news", 1, None, n, "missing_url") for n in (0, 1, 3))}
    for _ in range(2):
        jobs.load_bars(spark, polls, scratch)
        jobs.load_watchlist(spark, vendor, directory, scratch, "2024-01-31")
        jobs.load_news(spark, payloads, archive, scratch)
        got = [tuple(r) for r in jobs.stored_rejects(spark, scratch).collect()]
        assert len(got) == len(want) and set(got) == want
    assert [(float(r.high), float(r.close)) for r in spark.read.parquet(f"{scratch}/bars").collect()] == [(99999999.9999, 3.0)]
    assert [float(r.close) for r in spark.read.parquet(f"{scratch}/watchlist").collect()] == [2.0]


def test_a_second_history_file_keeps_its_rejects(spark, sf001, scratch):
    lines = read_table(spark, sf001, "equity_history").limit(0).unionByName(read_table(spark, sf001, "equity_history").where("date = 'n/a'"))
    first = jobs.load_history(spark, lines, scratch, "one.csv")["history_rejected"]
    assert first > 0 and jobs.load_history(spark, lines, scratch, "two.csv")["history_rejected"] == first


def test_news_load_rerun_and_empty_batch_change_nothing(spark, sf001, scratch):
    payloads = read_table(spark, sf001, "news_payloads")
    archive = read_table(spark, sf001, "news_archive")
    cols = ["id", "url", "source", "title", "description", "published_at", "raw_text"]
    jobs.load_news(spark, payloads, archive, scratch)
    table = ArticleTable(spark, f"{scratch}/news")
    once = sorted(map(tuple, table.read().select(*cols).collect()), key=str)
    jobs.load_news(spark, payloads, archive, scratch)
    jobs.load_news(spark, payloads.limit(0), archive, scratch)
    twice = sorted(map(tuple, table.read().select(*cols).collect()), key=str)
    assert once == twice
    assert table.read().groupBy("url").count().filter(F.col("count") > 1).count() == 0


def test_daily_batch_run_passes_its_tests(spark, sf001):
    out = jobs.daily_batch_run(spark, sf001)
    tests = out.filter("kind = 'test'").collect()
    assert len(tests) == 17
    failing = [(r.model, r.column_name, r.test) for r in tests if r.status != "pass"]
    assert failing == []


def test_history_csv_round_trip_numbers_lines_across_files_and_splits(spark, sf001, scratch):
    from pyspark.sql import functions as F
    from candela.sources.raw import read_history_csv
    lines = spark.read.parquet(f"{sf001}/equity_history.parquet")
    headers = {"date": "Date", "symbol": "Symbol", "series": "Series", "prev_close": "Prev Close",
               "open": "Open", "high": "High", "low": "Low", "close": "Close", "vwap": "VWAP",
               "volume": "Volume", "turnover": "Turnover", "trades": "Trades",
               "deliverable_volume": "Deliverable Volume", "pct_deliverable": "%Deliverble"}
    path = f"{scratch}/history_csv"
    (lines.repartitionByRange(4, "line_no").sortWithinPartitions("line_no")
     .select(*[F.col(k).alias(v) for k, v in headers.items()])
     .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_history_csv(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    source = sorted(lines.collect(), key=lambda r: r.line_no)
    got = sorted(got, key=lambda r: r.line_no)
    assert [r.line_no for r in got] == list(range(1, len(source) + 1))
    # A CSV file writes an empty field and a NULL the same way, so they compare equal.
    def text(v):
        return None if v == "" else v

    for g, s in zip(got, source):
        assert [k for k in headers if text(g[k]) != text(s[k])] == [], (g, s)


def test_exact_repeats_of_polls_are_found_in_even_shares(spark):
    # Made-up polls: each row twice, and one that differs only in its price.
    polls = spark.range(400).selectExpr("id % 200 AS poll_id", "timestamp'2024-01-02 04:00:00' AS bar_time", "1.5D AS close").union(
        spark.sql("SELECT 7L, timestamp'2024-01-02 04:00:00', 2.5D"))
    rows = jobs.without_repeats(polls).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.poll_id, r.close) for r in rows) == sorted([(k, 1.5) for k in range(200)] + [(7, 2.5)])
    assert max(sum(r.task == t for r in rows) for t in range(4)) < 100
