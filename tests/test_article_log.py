"""The article table's log against loads applied one by one in plain Python."""

import pytest
from pyspark.sql import functions as F

from candela.sources.articles import ArticleTable
from candela.sources.raw import read_table

FIELDS = ("title", "description", "raw_text", "source")


def expected(payloads, archive):
    """The log and the final texts by url."""
    table = {r.url: tuple(r[c] for c in FIELDS) for r in archive}
    log = {}
    for response in sorted(payloads, key=lambda r: r.response_id):
        seen = set()
        for a in (response.articles or []) if response.status != "error" else []:
            url = a.url.strip() if a and a.url else None
            if not url or url in seen:
                continue
            seen.add(url)
            new, old = (a.title, a.description, a.content, a.source.name if a.source else None), table.get(url)
            if new != old:
                log[response.response_id, url] = (None if old is None else [c for c, x, y in zip(FIELDS, old, new) if x != y], *new)
            table[url] = new
    return log, table


def texts(df):
    return {r.url: tuple(r[c] for c in FIELDS) for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_log_names_every_change_and_a_rerun_adds_none(spark, sf001, scratch, name):
    folder = sf001.replace("sf0.01", name)
    payloads, archive = read_table(spark, folder, "news_payloads"), read_table(spark, folder, "news_archive")
    log, final = expected(payloads.collect(), archive.collect())
    table = ArticleTable(spark, scratch).start(archive)
    half = payloads.agg(F.expr("percentile(response_id, 0.5)")).first()[0]
    table.apply(payloads.where(F.col("response_id") <= half))
    table.compact()
    table.apply(payloads)
    got = table.changes().collect()
    assert len(got) == len(log) and {(r.load, r.url): (r.changed_fields, *(r[c] for c in FIELDS)) for r in got} == log
    assert all((r.change == "insert") == (r.changed_fields is None) for r in got)
    assert texts(table.read()) == final
    table.apply(payloads)
    assert table.changes().count() == len(log) and table.batches() == 3
    kept = {r.url: (r.id, r.published_at, r.ingested_at) for r in archive.collect()}
    for r in table.read().collect():
        assert r.url not in kept or (r.id, r.published_at, r.ingested_at) == kept[r.url]


def test_a_batch_that_died_is_computed_again(spark, sf001, scratch):
    payloads, archive = read_table(spark, sf001, "news_payloads"), read_table(spark, sf001, "news_archive")
    table = ArticleTable(spark, scratch).start(archive)
    # Changes without their loads are what a crash in between leaves.
    stray = archive.limit(5).select(F.lit(1).cast("bigint").alias("load"), "url", F.lit("update").alias("change"), F.array(F.lit("title")).alias("changed_fields"),
                                    *[F.lit("stray").alias(c) for c in FIELDS], "published_at", F.lit(0).alias("batch"), "ingested_at")
    table.log.commit(stray.withColumnRenamed("ingested_at", "logged_at"), 0)
    assert texts(table.read()) == texts(archive)
    table.apply(payloads)
    assert texts(table.read()) == expected(payloads.collect(), archive.collect())[1]
