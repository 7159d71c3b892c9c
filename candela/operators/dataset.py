"""Preparing the training mart for the forecaster: gap filling, direction
labels, min-max scaling fitted on train rows, and 60-step sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.signals import FEATURES

TARGET = "target_close"
LABEL_THRESHOLD = 0.05
SEQUENCE_LENGTH = 60
LABEL_NAMES = {2: "UP", 0: "NEUTRAL", 1: "DOWN"}


def fill_gaps(mart: DataFrame, columns: tuple[str, ...] = FEATURES, backward: bool = True) -> DataFrame:
    """Per symbol, over all its rows by date whatever the split, fill each NULL
    feature with the nearest earlier value, else the nearest later one
    (``backward``), else 0.

    The later value needed is the partition's first non-NULL one, taken over
    the whole partition frame, so no quadratic forward-looking frame is used.
    """
    ordered = Window.partitionBy("symbol").orderBy("trade_date")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = []
    for c in mart.columns:
        if c in columns:
            parts = [F.col(c), F.last(c, ignorenulls=True).over(upto)]
            if backward:
                parts.append(F.first(c, ignorenulls=True).over(whole))
            parts.append(F.lit(0).cast(mart.schema[c].dataType))
            out.append(F.coalesce(*parts).alias(c))
        else:
            out.append(F.col(c))
    return mart.select(*out)


def direction_label(threshold: float = LABEL_THRESHOLD) -> Column:
    """2 for a rise of more than the threshold from close to target, 0 within
    it, 1 for a fall of the threshold or more."""
    r = (F.col(TARGET) - F.col("close_price")) / F.col("close_price")
    return F.when(r > threshold, 2).when(r > -threshold, 0).otherwise(1).cast("int")


def direction_labels(rows: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Label each row by its move from close to target (see ``direction_label``)."""
    label = direction_label(threshold)
    name = F.when(label == 2, "UP").when(label == 0, "NEUTRAL").otherwise("DOWN")
    return rows.select("symbol", "trade_date", "split", F.try_divide(
        F.col(TARGET) - F.col("close_price"), F.col("close_price")).alias("return_for_label"),
        label.alias("direction_label"), name.alias("label_name"))


def scaling_stats(filled: DataFrame, columns: tuple[str, ...] = FEATURES + (TARGET,),
                  fit_split: str = "train") -> DataFrame:
    """Min-max statistics per column over the rows of ``fit_split``, pooled over symbols.

    One aggregation pass; the single result row is unpivoted to one row per
    column.  scale is max - min, or 1 for a constant column.
    """
    train = filled.filter(F.col("split") == fit_split)
    agg = train.agg(*[F.min(F.col(c).cast("double")).alias(f"min__{c}") for c in columns],
                    *[F.max(F.col(c).cast("double")).alias(f"max__{c}") for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min__{c}").alias("min_value"),
                 F.col(f"max__{c}").alias("max_value")) for c in columns])).alias("s"))
    return stacked.select("s.column_name", "s.min_value", "s.max_value",
                          F.when(F.col("s.max_value") - F.col("s.min_value") == 0, F.lit(1.0))
                          .otherwise(F.col("s.max_value") - F.col("s.min_value")).alias("scale"))


def collect_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted (min, scale) per column.

    Like any fitted scaler, the statistics are a few numbers per column, so
    bringing them to the driver is bounded by the number of features.
    """
    return {r["column_name"]: (r["min_value"], r["scale"]) for r in stats.collect()}


def scaled(c: str, fitted: dict[str, tuple[float, float]]) -> Column:
    lo, scale = fitted[c]
    return (F.col(c).cast("double") - F.lit(lo)) / F.lit(scale)


def scale_rows(filled: DataFrame, fitted: dict[str, tuple[float, float]],
               columns: tuple[str, ...] = FEATURES, keep_raw_close: bool = False,
               threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Every feature and the target scaled by the fitted statistics, without clipping.

    target_close stays unscaled beside target_close_scaled; direction_label
    is computed from the unscaled close and target of the same row.
    ``keep_raw_close`` also keeps the unscaled close as ``_close_raw`` for
    the naive baseline.
    """
    extra = [F.col("close_price").alias("_close_raw")] if keep_raw_close else []
    return filled.select("symbol", "trade_date", "split",
                         *[scaled(c, fitted).alias(c) for c in columns],
                         F.col(TARGET), scaled(TARGET, fitted).alias("target_close_scaled"),
                         direction_label(threshold).alias("direction_label"), *extra)


def unscale(c: Column, fitted: dict[str, tuple[float, float]], column: str = TARGET) -> Column:
    lo, scale = fitted[column]
    return c * F.lit(scale) + F.lit(lo)


def build_sequences(rows: DataFrame, length: int = SEQUENCE_LENGTH,
                    columns: tuple[str, ...] = FEATURES) -> DataFrame:
    """For each row i >= ``length`` of a (split, symbol), the previous ``length``
    rows' scaled features as float arrays, with row i's targets.

    A bounded sliding frame, so each row holds exactly ``length`` arrays and
    nothing is gathered per group.  ``last_close`` is the unscaled close of
    row i-1, kept for the naive baseline.
    """
    w = Window.partitionBy("split", "symbol").orderBy("trade_date")
    step = F.array(*[F.col(c).cast("float") for c in columns])
    windowed = rows.select(
        "symbol", "trade_date", "split",
        F.collect_list(step).over(w.rowsBetween(-length, -1)).alias("x"),
        F.col("target_close_scaled").cast("float").alias("y_reg"),
        F.col("direction_label").cast("int").alias("y_cls"),
        F.col(TARGET).alias("actual_close"),
        F.lag("_close_raw").over(w).alias("last_close"))
    return windowed.filter(F.size("x") == length)
