"""Exports: tables as files in one overall order, with a manifest to check them against.

Every export run writes a new version of each table and the manifest last.  Readers
follow the manifest, so they see a whole export or the one before it, and never rows of both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.plans.jobs import run_folder
from candela.plans.layers import MarketLayers
from candela.sources.tables import VersionedTable


def ordered_files(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """``df`` dealt to tasks by ranges of ``order`` and sorted there, so that the files it is
    written to hold one overall order.  Text is compared by code point."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def export_ordered(tables: dict[str, tuple[DataFrame, list[str | Column], str]], root: str) -> DataFrame:
    """Write ``tables`` (by name: rows, order and date column) and their manifest under ``root``.

    The manifest has one row per table with its rows, symbols, and first and last date,
    as read back from the files.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    manifest = VersionedTable(spark, f"{root}/manifest")
    last = manifest.latest_version()
    version, found = 0 if last is None else last + 1, []
    for name, (df, order, day) in tables.items():
        VersionedTable(spark, f"{root}/{name}").commit(ordered_files(df, order), version)
        found.append(spark.read.parquet(f"{root}/{name}/v={version}").agg(
            F.count("*").alias("n_rows"), F.countDistinct("symbol").alias("n_symbols"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
            .select(F.lit(name).alias("table_name"), "*"))
    manifest.commit(reduce(DataFrame.unionByName, found), version)
    return manifest.read()


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the last whole export; its files, by name, hold its order."""
    return spark.read.parquet(f"{root}/{name}/v={VersionedTable(spark, f'{root}/manifest').latest_version()}")


def market_exports(layers: MarketLayers) -> dict[str, tuple[DataFrame, list[str | Column], str]]:
    """The published price, training, prediction and news tables with their orders."""
    return {"merge_price_sources": (layers.merged, ["symbol", "trade_date"], "trade_date"),
            "training_mart": (layers.training_mart, ["symbol", "trade_date"], "trade_date"),
            "live_prediction_snapshot": (layers.live_snapshot, ["symbol"], "as_of_date"),
            "news_sentiment_mart": (layers.news_mart, ["symbol", F.desc("sentiment_date")], "sentiment_date")}


def export_ordered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published tables of ``folder``; the manifest."""
    layers = MarketLayers(spark, folder).keep("sessions", "merged", "features", "daily_news", "signals")
    return export_ordered(market_exports(layers), run_folder(spark, "exports"))
