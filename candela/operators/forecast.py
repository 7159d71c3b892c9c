"""Fitting, choosing and scoring one next-close regressor for all symbols.

A sample is a 60 x 25 window of scaled features; the target is the scaled
close two sessions ahead.  The model is a Spark ML linear regression on the
flattened window, fitted on squared error with L-BFGS.  Squared error depends on the
windows only through their number, means and cross-products.  These are summed once, and
every fit reads a few thousand weighted samples that have the same ones (``condense``).
It is fitted around the window's last close: the regression learns the move
from the last input close (in target units) to the target, and the forecast
adds that move back.  With strong regularisation the move shrinks to zero and
the forecast becomes the last close, so prices outside the train range
(later splits trade at other levels) cannot throw the forecast far off.
Candidates differ in regularisation and are tried from strong to weak;
training stops once the validation loss has not improved for ``patience``
rounds, and the best model on validation is kept and saved.  With no train
windows at all (histories shorter than one window inside the train period)
nothing can be fitted, and the chosen model is the no-move model, the limit
of infinite regularisation: every forecast is the window's last close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.dataset import unscale
from candela.session import materialize

REG_PARAMS = (100.0, 10.0, 1.0, 0.1, 0.01)
PATIENCE = 2
#: Fits end when they converge.  One that reaches this many steps is reported as not converged.
MAX_ITER = 1000
#: Windows multiplied at once, which bounds a task's memory.
BLOCK = 1024
#: A value that varies by less than this share of its mean counts as constant: float windows hold no finer steps.
FLOAT_STEP = 1e-7


def as_vectors(sequences: DataFrame, fitted: dict[str, tuple[float, float]]) -> DataFrame:
    """Flatten each window into the array ``window`` and the Spark ML vector ``features``.

    ``offset`` is the window's last close in target units; ``label`` the
    scaled target minus that offset.
    """
    lo, scale = fitted["target_close"]
    return (sequences.withColumn("window", F.flatten("x")).withColumn("features", array_to_vector("window"))
            .withColumn("offset", (F.col("last_close") - F.lit(lo)) / F.lit(scale))
            .withColumn("label", F.col("y_reg").cast("double") - F.col("offset")).drop("x"))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed products of every two values of a sample (1, its window, its label), by the first one's place."""
    sums = None
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        windows = batch["window"].flatten().to_numpy(zero_copy_only=False).reshape(len(labels), -1) if len(labels) else labels
        for k in range(0, len(labels), BLOCK):
            part = windows[k:k + BLOCK]
            rows = np.column_stack([np.ones(len(part)), part, labels[k:k + BLOCK]])
            sums = rows.T @ rows if sums is None else np.add(sums, rows.T @ rows, out=sums)
    for k in range(0, 0 if sums is None else len(sums), 256):
        part = sums[k:k + 256]
        cuts = np.arange(len(part) + 1, dtype=np.int32) * len(sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, k + len(part), dtype=np.int32)),
                                          pa.ListArray.from_arrays(pa.array(cuts), pa.array(part.ravel()))], ["place", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of several tables of products, added up by their places."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = batch["sums"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) if batch.num_rows else []
        for place, row in zip(batch["place"].to_pylist(), rows):
            if place in totals:
                totals[place] += row
            else:
                totals[place] = row.copy()
    if totals:
        cuts = np.arange(len(totals) + 1, dtype=np.int32) * len(next(iter(totals.values())))
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(list(totals.values()))))], ["place", "sums"])


def summed_products(samples: DataFrame) -> DataFrame:
    """The products of every two values of a sample (``place``, ``sums``), summed over all ``samples``.

    Each task makes one table of products.  As many tasks add the tables up, each a few places
    of all of them, so that none reads or holds more than about one table.
    """
    # A table of products is far larger than a task's share of rows may be, so few tasks make one.
    tasks = 4 * samples.sparkSession.sparkContext.defaultParallelism
    schema = "place int, sums array<double>"
    return samples.select("window", "label").coalesce(tasks).mapInArrow(_products, schema).repartition(tasks, "place").mapInArrow(_added, schema)


def condense(samples: DataFrame) -> DataFrame:
    """Weighted samples (``features``, ``label``, ``weight``), two for each value of a sample, that
    have the number, means and cross-products of all ``samples`` (``window``, ``label``).

    A linear model therefore has the same squared error on both.  The windows are read once
    and never stored; what leaves a task has the size of one table of products.
    """
    spark = samples.sparkSession
    totals = summed_products(samples).toArrow().sort_by("place")
    if not totals.num_rows:
        return spark.createDataFrame([], "features array<double>, label double, weight double").withColumn("features", array_to_vector("features"))
    sums = totals["sums"].combine_chunks().flatten().to_numpy().reshape(totals.num_rows, -1)
    n, means = sums[0, 0], sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / n - np.outer(means, means)
    deviations = np.sqrt(np.maximum(np.diag(spread), 0))
    deviations[deviations <= FLOAT_STEP * np.abs(means)] = 0
    units = np.where(deviations > 0, deviations, 1)
    varies = np.outer(deviations > 0, deviations > 0)
    # Along each principal axis, one sample on either side of the means.
    sizes, axes = np.linalg.eigh(np.where(varies, spread / np.outer(units, units), 0))
    steps = (axes * np.sqrt(np.maximum(sizes, 0) * len(means))).T * deviations
    rows = np.concatenate([means + steps, means - steps])
    cuts = np.arange(len(rows) + 1, dtype=np.int32) * (len(means) - 1)
    table = pa.table({"features": pa.ListArray.from_arrays(pa.array(cuts), pa.array(rows[:, :-1].ravel())),
                      "label": rows[:, -1], "weight": np.full(len(rows), n / len(rows))})
    return materialize(spark.createDataFrame(table).withColumn("features", array_to_vector("features")), "condensed-windows")


def train_forecaster(train: DataFrame, reg_param: float = REG_PARAMS[0],
                     max_iter: int = MAX_ITER) -> LinearRegressionModel:
    """Fit one regressor on squared error from condensed windows to the scaled target."""
    n, squares = train.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("weight"))).first()
    # Regularisation counts in standard deviations, which Spark takes as larger for fewer, heavier samples.
    same = math.sqrt((n - squares / n) / (n - 1)) if n > 1 else 1.0
    lr = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param * same,
                          elasticNetParam=0.0, solver="l-bfgs", maxIter=max_iter,
                          standardization=True)
    return lr.fit(train)


def _rmse(model: LinearRegressionModel, df: DataFrame) -> float:
    from pyspark.ml.evaluation import RegressionEvaluator
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", weightCol="weight",
                               metricName="rmse").evaluate(model.transform(df))


@dataclass
class Selection:
    """The chosen model (None for the no-move model) and the per-round losses."""
    model: LinearRegressionModel | None
    history: DataFrame


ROUND_SCHEMA = "round int, reg_param double, train_rmse double, val_rmse double, iterations int, converged boolean, chosen boolean"


def select_forecaster(vectors: DataFrame, reg_params: tuple[float, ...] = REG_PARAMS,
                      patience: int = PATIENCE, model_path: str | None = None) -> Selection:
    """Try candidates in order on 'train', score each on 'val', stop after
    ``patience`` rounds without improvement, and keep (and save) the best.

    ``history`` has one row per round: round, reg_param, train_rmse, val_rmse, the
    fit's steps, whether it converged and whether it is the chosen model.  Test rows
    are never read.
    """
    train, val = (condense(vectors.filter(F.col("split") == split)) for split in ("train", "val"))
    return _search(vectors.sparkSession, train, val, reg_params, patience, model_path)


def _search(spark, train: DataFrame, val: DataFrame, reg_params: tuple[float, ...],
            patience: int, model_path: str | None) -> Selection:
    if train.isEmpty():
        return Selection(None, spark.createDataFrame([], ROUND_SCHEMA))
    # Without validation windows there is nothing to choose on: the first
    # (most regularised) candidate is kept and its validation loss is NULL.
    candidates = reg_params if not val.isEmpty() else reg_params[:1]
    rounds, best, best_loss, since = [], None, float("inf"), 0
    for i, reg in enumerate(candidates):
        model = train_forecaster(train, reg)
        steps = int(model.summary.totalIterations)
        val_loss = _rmse(model, val) if len(candidates) > 1 else None
        rounds.append((i, float(reg), float(model.summary.rootMeanSquaredError), val_loss, steps, steps < MAX_ITER))
        if val_loss is None or val_loss < best_loss:
            best, best_loss, since = (i, model), val_loss, 0
        else:
            since += 1
            if since >= patience:
                break
    chosen, model = best
    if model_path:
        model.write().overwrite().save(model_path)
    history = spark.createDataFrame(
        [(*r, r[0] == chosen) for r in rounds], ROUND_SCHEMA)
    return Selection(model, history)


def score(model: LinearRegressionModel | None, vectors: DataFrame,
          fitted: dict[str, tuple[float, float]]) -> DataFrame:
    """Scaled predictions (offset plus predicted move) mapped back to price units
    with the target's fitted statistics; the no-move model predicts no move."""
    moved = (model.transform(vectors) if model is not None
             else vectors.withColumn("prediction", F.lit(0.0)))
    return (moved
            .withColumn("predicted_scaled", F.col("offset") + F.col("prediction"))
            .withColumn("predicted_close", unscale(F.col("predicted_scaled"), fitted)))


def error_metrics(predictions: DataFrame) -> DataFrame:
    """n_samples, MAE and RMSE in price units, and MAPE over non-zero truths."""
    err = F.col("actual_close") - F.col("predicted_close")
    ape = F.abs(F.try_divide(err, F.col("actual_close")))
    return predictions.agg(
        F.count("*").alias("n_samples"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(F.col("actual_close") != 0, ape)) * 100).alias("mape"))
