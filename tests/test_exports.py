"""Ordered exports: files in order, a manifest that fits, and reruns that leave nothing behind."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F


def in_file_order(path):
    return [row for file in sorted(glob.glob(f"{path}/part-*.parquet")) for row in pq.read_table(file).to_pylist()]


def test_market_export_keeps_all_rows_in_order(spark, sf001, scratch):
    from candela.plans.exports import export_ordered, market_exports, read_export
    from candela.plans.layers import MarketLayers
    layers = MarketLayers(spark, sf001).keep("sessions", "merged", "features", "daily_news", "signals")
    tables = market_exports(layers)
    found = {r.table_name: r for r in export_ordered(tables, scratch).collect()}
    assert found.keys() == tables.keys()
    day = {name: column for name, (_, _, column) in tables.items()}
    for name, (df, _, _) in tables.items():
        rows = in_file_order(f"{scratch}/{name}/v=0")
        sign = -1 if name == "news_sentiment_mart" else 1
        key = lambda r: (r["symbol"].encode(), sign * r[day[name]].toordinal())
        assert rows == sorted(rows, key=key) and read_export(spark, scratch, name).columns == df.columns
        assert read_export(spark, scratch, name).exceptAll(df).isEmpty() and len(rows) == df.count() > 0
        dates = [r[day[name]] for r in rows]
        assert tuple(found[name])[1:] == (len(rows), len({r["symbol"] for r in rows}), min(dates), max(dates))


def test_a_rerun_replaces_the_export(spark, scratch):
    from candela.plans.exports import export_ordered, read_export
    table = spark.createDataFrame([("é", 1), ("z", 2), ("A", 3), ("a", 4), ("𝒳", 5), ("ｚ", 6)], "symbol string, n int").withColumn("day", F.lit("2024-01-01").cast("date"))
    export_ordered({"t": (table.repartition(5), ["symbol"], "day")}, scratch)
    assert [r["symbol"] for r in in_file_order(f"{scratch}/t/v=0")] == ["A", "a", "z", "é", "ｚ", "𝒳"]
    again = export_ordered({"t": (table.where("n < 3"), ["symbol"], "day")}, scratch).collect()
    assert [r.n_rows for r in again] == [2] and read_export(spark, scratch, "t").count() == 2
    empty = export_ordered({"t": (table.limit(0), ["symbol"], "day")}, scratch).collect()
    assert [tuple(r) for r in empty] == [("t", 0, 0, None, None)]
