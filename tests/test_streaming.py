"""Streams against the batch jobs, with files arriving in parts, a restart and a replay."""

import glob
import os

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import news as N
from candela.plans.layers import MarketLayers
from candela.sources.articles import ArticleTable
from candela.sources.tables import VersionedTable
from candela.streaming import bars as SB
from candela.streaming import news as SN
from oracle import rows_of


def split_by(spark, src, order_col, parts, out, name):
    """Write ``src`` as ``parts`` single Parquet files in ``order_col`` order
    (``out``/``name``_i.parquet), returning their paths."""
    ranked = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    os.makedirs(out, exist_ok=True)
    paths = []
    for i in range(1, parts + 1):
        tmp = f"{out}/.write-{name}-{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        path = f"{out}/{name}_{i}.parquet"
        os.rename(glob.glob(f"{tmp}/part-*.parquet")[0], path)
        paths.append(path)
    return paths


def same(a, b):
    cols = a.columns
    return rows_of([r.asDict() for r in a.collect()], cols) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def test_bar_stream_survives_restart_and_replay(spark, tiny, scratch):
    polls = spark.read.parquet(f"{tiny}/bar_polls.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staging = f"{scratch}/staging"
    parts = split_by(spark, polls, F.struct("polled_at", "poll_id"), 3, staging, "bar_polls")
    table, ck = f"{scratch}/bars", f"{scratch}/ck"
    os.rename(parts[0], f"{landing}/bar_polls_1.parquet")
    SB.run_to_end(SB.start_bar_ingest(SB.poll_stream(spark, landing, "bar_polls_*.parquet", 1), table, ck,
                                      trigger={"availableNow": True}))
    for i, p in enumerate(parts[1:], start=2):
        os.rename(p, f"{landing}/bar_polls_{i}.parquet")
    SB.run_to_end(SB.start_bar_ingest(SB.poll_stream(spark, landing, "bar_polls_*.parquet", 1), table, ck,
                                      trigger={"availableNow": True}))
    expected = B.first_bar_versions(polls)
    assert same(spark.read.parquet(table), expected)
    # A replay of every file from a fresh checkpoint changes nothing.
    SB.run_to_end(SB.start_bar_ingest(SB.poll_stream(spark, landing, "bar_polls_*.parquet"), table, f"{scratch}/ck2",
                                      trigger={"availableNow": True}))
    assert spark.read.parquet(table).count() == expected.count()


def test_session_and_snapshot_streams_match_batch_after_a_restart(spark, tiny, scratch):
    polls = spark.read.parquet(f"{tiny}/bar_polls.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parts = split_by(spark, polls, F.struct("polled_at", "poll_id"), 4, f"{scratch}/staging", "bar_polls")
    layers = MarketLayers(spark, tiny)
    layers.signals.write.parquet(f"{scratch}/signals")
    signals = spark.read.parquet(f"{scratch}/signals")
    for arrived in (parts[:2], parts[2:]):
        for p in arrived:
            os.rename(p, f"{landing}/{os.path.basename(p)}")
        SB.run_to_end(SB.start_snapshot_stream(
            SB.poll_stream(spark, landing, "bar_polls_*.parquet", 1), f"{scratch}/sessions", f"{scratch}/snapshot", signals,
            f"{scratch}/ck", trigger={"availableNow": True}))
    sessions = SB.session_columns(VersionedTable(spark, f"{scratch}/sessions").read())
    expected = SB.session_columns(B.roll_up_sessions(B.session_bars(B.first_bar_versions(polls))))
    assert expected.count() > 0 and same(sessions, expected)
    snapshot = VersionedTable(spark, f"{scratch}/snapshot").read()
    assert same(snapshot, layers.live_snapshot)


def test_late_bars_count_for_a_week_and_state_ends_later(spark, scratch):
    """Made-up polls: a first version wins over later ones, and old sessions are left alone at last."""
    import datetime as dt
    start = dt.datetime(2024, 1, 1, 4, 0, tzinfo=dt.timezone.utc)
    schema = "poll_id bigint, ticker string, bar_time timestamp, open double, high double, low double, close double, volume bigint, polled_at timestamp"

    def land(n, *bars):
        rows = [(n, "A.NS", start + dt.timedelta(minutes=5 * bar, days=day), 1.0, None, 1.0, close, volume, start + dt.timedelta(days=20, minutes=n))
                for day, bar, close, volume in bars]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/polls_{n}.parquet")
        SB.run_to_end(SB.start_session_stream(SB.poll_stream(spark, scratch, "polls_*.parquet", 1), f"{scratch}/sessions", f"{scratch}/ck", trigger={"availableNow": True}))
        table = VersionedTable(spark, f"{scratch}/sessions").read()
        return {(r.trade_date - start.date()).days: (r.close_price, r.volume, r.bar_count) for r in table.collect()}

    assert land(1, (0, 0, 2.0, 5), (0, 2, 3.0, 0)) == {0: (2.0, 5, 1)}
    assert land(2, (0, 0, 9.0, 9), (0, 2, 9.0, 9), (7, 0, 4.0, 1)) == {0: (2.0, 5, 1), 7: (4.0, 1, 1)}
    assert land(3, (0, 1, 5.0, 2)) == {0: (5.0, 7, 2), 7: (4.0, 1, 1)}
    assert land(4, (30, 0, 6.0, 1)) == {0: (5.0, 7, 2), 7: (4.0, 1, 1), 30: (6.0, 1, 1)}
    assert land(5, (0, 3, 8.0, 1), (30, 1, 7.0, 1)) == {0: (5.0, 7, 2), 7: (4.0, 1, 1), 30: (7.0, 2, 2)}


def test_repeated_polls_are_combined_before_the_shuffle(spark, scratch, monkeypatch):
    """Made-up polls: of each bar the earliest row stays, and one without a poll time only where no other is."""
    polls = [(3, "A.NS", 1, 30), (2, "A.NS", 1, 20), (1, "A.NS", 1, 20), (4, "A.NS", 2, None), (5, "A.NS", 2, 50),
             (6, None, 1, 60), (6, None, 1, 60), (7, "A.NS", None, None), (8, "B.NS", 1, None)]
    columns = [pa.array(c, t) for c, t in zip(zip(*polls), (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
    batch = pa.RecordBatch.from_arrays(columns, ["poll_id", "ticker", "bar_time", "polled_at"])

    def kept(*batches):
        return sorted(i for b in SB.combine_repeats(iter(batches)) for i in b["poll_id"].to_pylist())

    assert kept(batch, batch.slice(0, 0), batch) == [1, 5, 6, 7, 8]
    assert kept() == kept(batch.slice(0, 0)) == []
    monkeypatch.setattr(SB, "GATHERED", 9)
    assert kept(batch, batch) == 2 * [1] + 2 * [5] + 2 * [6] + 2 * [7] + 2 * [8]

    spark.createDataFrame([], "poll_id bigint, ticker string, bar_time timestamp, open double, high double, low double, close double, "
                              "volume bigint, polled_at timestamp").write.parquet(f"{scratch}/bar_polls.parquet")
    query = SB.start_session_stream(SB.poll_stream(spark, scratch), f"{scratch}/sessions", f"{scratch}/ck", trigger={"availableNow": True})
    SB.run_to_end(query)
    plan = query._jsq.explainInternal(False)
    assert "combine_repeats" in plan[plan.index("Exchange hashpartitioning(symbol"):]


def brute_force_news(payload_rows, archive_rows):
    """Apply responses one at a time with plain Python dictionaries."""
    table = {r["url"]: dict(r) for r in archive_rows}
    for resp in sorted(payload_rows, key=lambda r: r["response_id"]):
        seen = {}
        for a in resp["articles"] or []:
            url = a["url"].strip() if a["url"] is not None else None
            if url and url not in seen:
                seen[url] = a
        for url, a in seen.items():
            src = a["source"]["name"] if a["source"] is not None else None
            fields = {"source": src, "title": a["title"], "description": a["description"],
                      "raw_text": a["content"]}
            if url in table:
                table[url].update(fields)
            else:
                table[url] = dict(fields, url=url, published_at=("P", resp["response_id"], url))
    return table


def test_news_stream_equals_sequential_loads(spark, sf001, scratch):
    payloads = spark.read.parquet(f"{sf001}/news_payloads.parquet")
    archive = spark.read.parquet(f"{sf001}/news_archive.parquet")
    landing = f"{scratch}/landing"
    split_by(spark, payloads, "response_id", 4, landing, "news_payloads")
    q = SN.start_news_stream(SN.payload_stream(spark, landing, "news_payloads_*.parquet", 1), archive,
                             f"{scratch}/news", f"{scratch}/ck", trigger={"availableNow": True})
    SB.run_to_end(q)
    got = {r.url: r.asDict() for r in ArticleTable(spark, f"{scratch}/news").read().collect()}
    ok = payloads.filter(F.col("status") != "error")
    expected = brute_force_news([r.asDict(recursive=True) for r in ok.collect()],
                                [r.asDict() for r in archive.collect()])
    assert set(got) == set(expected)
    first_times = {r.url: r.published_at for r in
                   N.first_per_url(N.flatten_articles(payloads)).collect()}
    for url, e in expected.items():
        g = got[url]
        for c in ("source", "title", "description", "raw_text"):
            assert g[c] == e[c], (url, c)
        want = first_times[url] if isinstance(e["published_at"], tuple) else e["published_at"]
        assert g["published_at"] == want, url


def test_news_mention_stream_equals_batch_after_restart(spark, sf001, scratch):
    payloads = spark.read.parquet(f"{sf001}/news_payloads.parquet")
    archive = spark.read.parquet(f"{sf001}/news_archive.parquet")
    symbols = MarketLayers(spark, sf001).mention_symbols
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    parts = split_by(spark, payloads, "response_id", 4, staging, "news_payloads")
    os.makedirs(landing)
    news, counts, ck = f"{scratch}/news", f"{scratch}/mentions", f"{scratch}/ck"

    def run():
        SB.run_to_end(SN.start_news_mentions_stream(
            SN.payload_stream(spark, landing, "news_payloads_*.parquet", 1), archive, symbols, news, counts, ck,
            trigger={"availableNow": True}))

    for i, p in enumerate(parts[:2], start=1):
        os.rename(p, f"{landing}/news_payloads_{i}.parquet")
    run()
    for i, p in enumerate(parts[2:], start=3):
        os.rename(p, f"{landing}/news_payloads_{i}.parquet")
    run()
    final = ArticleTable(spark, news).read()
    got = VersionedTable(spark, counts).read()
    expected = SN.daily_mentions_of(final, symbols)
    assert expected.count() > 0
    assert same(got, expected)


def test_registered_snapshot_stream_ends_at_the_batch_snapshot(spark, tiny):
    from candela.plans import jobs, queries
    got = jobs.stream_live_snapshot(spark, tiny)
    expected = queries.live_prediction_snapshot(spark, tiny)
    assert expected.count() > 0
    assert same(expected, got)


def test_streams_read_their_own_table_alone(spark, tiny, scratch):
    from candela.plans import jobs
    for name in ("bar_polls", "news_payloads", "news_archive"):
        rows = spark.read.parquet(f"{tiny}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        rows.limit(9).write.parquet(f"{scratch}/{name}_old")
        rows.limit(9).write.parquet(f"{scratch}/{name}_old.parquet")
    assert SB.poll_stream(spark, scratch).isStreaming
    polls = spark.read.parquet(f"{tiny}/bar_polls.parquet")
    assert jobs.stream_ingest_bars(spark, scratch).count() == B.first_bar_versions(polls).count()
    assert same(jobs.stream_ingest_news(spark, scratch).drop("id"), jobs.stream_ingest_news(spark, tiny).drop("id"))
