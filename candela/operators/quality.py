"""Data-quality tests and profiles of built tables.

Each test returns a count of violations and passes when it is zero.  Not-null
and accepted-values tests over one table run in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows(model: str, tests: list[tuple[str, str, F.Column]], df: DataFrame) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).alias(f"t{i}") for i, (_, _, cond) in enumerate(tests)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                 F.lit(test).alias("test"), F.col(f"t{i}").alias("failures"))
        for i, (col, test, _) in enumerate(tests)])).alias("r")).select("r.*")


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Rows with a NULL in each required column."""
    return _rows(model, [(c, "not_null", F.col(c).isNull()) for c in columns], df)


def check_accepted_values(df: DataFrame, model: str, column: str, values: list[str]) -> DataFrame:
    """Non-NULL rows whose value is outside ``values``."""
    return _rows(model, [(column, "accepted_values",
                          F.col(column).isNotNull() & ~F.col(column).isin(values))], df)


def check_unique(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values (or combinations) that occur more than once."""
    test = "unique" if len(columns) == 1 else "unique_combination"
    keyed = df.filter(F.greatest(*[F.col(c).isNull() for c in columns]) == F.lit(False)) \
        if len(columns) > 1 else df.filter(F.col(columns[0]).isNotNull())
    dupes = keyed.groupBy(*columns).count().filter(F.col("count") > 1)
    return dupes.agg(F.count("*").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(",".join(columns)).alias("column_name"),
        F.lit(test).alias("test"), "failures")


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def dataset_profile(mart: DataFrame, first: int = 5) -> DataFrame:
    """Rows, distinct symbols, date range and the first symbols in binary order.

    The first symbols come from a distributed top-k; they join the counts
    through one global aggregation over a tagged union, not a cross join.
    """
    rows = mart.select("symbol", "trade_date", F.lit(True).alias("_row"))
    firsts = (mart.select("symbol").distinct().orderBy("symbol").limit(first)
              .select("symbol", F.lit(None).cast("date").alias("trade_date"),
                      F.lit(False).alias("_row")))
    both = rows.unionByName(firsts)
    return both.agg(
        F.count_if("_row").alias("row_count"),
        F.count_distinct(F.when(F.col("_row"), F.col("symbol"))).alias("symbol_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sort_array(F.collect_list(F.when(~F.col("_row"), F.col("symbol")))).alias("first_symbols"))


def null_profile(df: DataFrame) -> DataFrame:
    """Percentage of NULLs per column, for columns that have any (NaN is not NULL)."""
    agg = df.agg(F.count("*").alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in df.columns])
    stacked = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"))
        for c in df.columns])).alias("s"))
    return (stacked.filter(F.col("s.nulls") > 0)
            .select(F.col("s.column_name").alias("column_name"),
                    (F.col("s.nulls") * 100.0 / F.col("_n")).alias("null_pct")))


def split_label_counts(labels: DataFrame) -> DataFrame:
    """Rows per split and direction label."""
    return labels.groupBy("split", "direction_label").agg(
        F.first("label_name").alias("label_name"), F.count("*").alias("n"))
