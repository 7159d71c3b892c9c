"""Readers for the landed raw tables.

Each landed table is one Parquet dataset named after the table inside a folder.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("symbol_directory", "equity_history", "vendor_daily", "bar_polls",
              "news_payloads", "news_archive")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one landed table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of a landed table as a stream: the table ``name`` alone, or all files and
    folders of ``folder`` that match ``name`` as a pattern."""
    # A stream takes a plain path for a folder; a pattern may name a single file too.
    pattern = name if set(name) & set("*?[{") else f"[{name[0]}]{name[1:]}.parquet"
    path = f"{folder.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the combined daily history CSV with every field as text.

    Headers are mapped to the landed names; the file's misspelt delivery header
    is accepted.  A line number is attached at the scan so that "first line"
    has a defined meaning on any number of files and partitions.
    """
    from pyspark.sql import functions as F
    # Fields are kept exactly as written: a trailing space makes another symbol.
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    headers = {
        "Date": "date", "Symbol": "symbol", "Series": "series", "Prev Close": "prev_close",
        "Open": "open", "High": "high", "Low": "low", "Close": "close", "VWAP": "vwap",
        "Volume": "volume", "Turnover": "turnover", "Trades": "trades",
        "Deliverable Volume": "deliverable_volume", "%Deliverble": "pct_deliverable",
    }
    cols = []
    for src, dst in headers.items():
        if src in raw.columns:
            cols.append(F.col(f"`{src}`").alias(dst))
        else:
            cols.append(F.lit(None).cast("string").alias(dst))
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), *cols)
    # Number lines in file order without a single-task window over the data:
    # count rows per file split, turn the counts into offsets (one row per
    # split, so the ordered window below is over a small table), then add each
    # row's position inside its split.
    from pyspark.sql import Window
    splits = (tagged.groupBy("_file", "_block")
              .agg(F.count("*").alias("_n"), F.min("_pos").alias("_first")))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["_file", "_block"])
            .withColumn("line_no", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_file", "_block", "_pos", "_first", "_offset"))
