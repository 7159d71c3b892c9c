"""Split candidates on a small history file.  All rows are made up for the test."""

from pyspark.sql import functions as F

from candela.operators.history import split_candidates

FIELDS = ("series", "open", "high", "low", "vwap", "volume", "turnover", "trades",
          "deliverable_volume", "pct_deliverable")


def test_split_candidates(spark):
    rows = [(1, "2023-01-02", "AAA", "500", "510"),
            (2, "2023-01-02", "BBB", "9", "10"),
            (3, "2023-01-03", "AAA", "102", "104"),       # 510 / 102 = 5
            (4, "no date", "BBB", "20.2", "20"),          # 20.2 / 10 = 2.02, just within 1%
            (5, "2023-01-04", "AAA", "69.5", None),       # 104 / 69.5 = 1.5
            (6, "2023-01-05", "AAA", "10", "0"),          # the previous line has no close
            (7, "2023-01-06", "AAA", "10", "40.41"),      # the previous close is 0
            (8, "2023-01-07", "AAA", "20", "5"),          # 40.41 / 20 = 2.0205, beyond 1%
            (9, "2023-01-08", None, "5", "10"),
            (10, "2023-01-09", None, "5", "10")]
    raw = spark.createDataFrame(rows, "line_no bigint, date string, symbol string, prev_close string, close string")
    raw = raw.select("*", *(F.lit(None).cast("string").alias(c) for c in FIELDS))
    found = {r.line_no: r for r in split_candidates(raw).collect()}
    assert {k: (r.ratio, r.split_factor) for k, r in found.items()} == {3: (5.0, 5.0), 4: (10 / 20.2, 0.5)}
    assert found[4].trade_date is None and float(found[3].previous_close) == 510
    assert split_candidates(raw.limit(0)).count() == 0


def test_prices_before_a_split_are_restated(spark):
    from candela.operators.history import split_adjusted
    fields = ("date", "symbol", "series", "prev_close", "open", "high", "low", "close", "vwap", "volume", "turnover", "trades",
              "deliverable_volume", "pct_deliverable")
    line = lambda n, symbol, close, before: (n, f"2024-01-0{n % 10}", symbol, "EQ", before, close, None, close, close, None, "10", None, None, None, None)
    lines = [line(1, "A", "100", None), line(2, "A", "102", "100"), line(3, "A", "51", "51"), line(11, "B", "7", "70")]
    table = spark.createDataFrame(lines, "line_no bigint, " + ", ".join(f"{f} string" for f in fields))
    got = sorted((r.symbol, r.trade_date.day, r.adj_close, r.adj_high, r.adj_volume) for r in split_adjusted(table).collect())
    assert got == [("A", 1, 50.0, None, 20.0), ("A", 2, 51.0, None, 20.0), ("A", 3, 51.0, None, 10.0), ("B", 1, 7.0, None, 10.0)]
