"""The forecast jobs: prepared training rows, sequences, model choice and scoring.

The chain is training mart -> gap fill -> labels -> scaling fitted on train
-> 60-step sequences -> model fitted on train and chosen on val -> test
predictions and a live forecast.  The filled rows are written under the checkpoint
folder before fitting, so that no later step recomputes every layer.  The sequences
are 60 times as large: each step cuts them anew from the filled rows.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import dataset as D
from candela.operators import direction
from candela.operators import forecast as M
from candela.operators import quality as Q
from candela.operators.signals import FEATURES
from candela.plans.layers import MarketLayers
from candela.session import checkpoint_root, materialize


class ForecastRun:
    """One preparation and fit of the forecaster over the raw tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str | None = None):
        self.spark = spark
        self.layers = MarketLayers(spark, folder)
        self._model_path = model_path

    @cached_property
    def filled(self) -> DataFrame:
        return materialize(D.fill_gaps(self.layers.training_mart), "filled-training-rows")

    @cached_property
    def stats(self) -> DataFrame:
        return D.scaling_stats(self.filled)

    @cached_property
    def fitted(self) -> dict[str, tuple[float, float]]:
        return D.collect_stats(self.stats)

    @cached_property
    def scaled_rows(self) -> DataFrame:
        return D.scale_rows(self.filled, self.fitted)

    @cached_property
    def sequences(self) -> DataFrame:
        rows = D.scale_rows(self.filled, self.fitted, keep_raw_close=True)
        return D.build_sequences(rows)

    @cached_property
    def vectors(self) -> DataFrame:
        """Flattened windows, never stored."""
        return M.as_vectors(self.sequences, self.fitted)

    @property
    def model_path(self) -> str:
        if self._model_path is None:
            self._model_path = f"{checkpoint_root(self.spark)}/forecaster-{uuid.uuid4().hex}"
        return self._model_path

    @cached_property
    def selection(self) -> M.Selection:
        return M.select_forecaster(self.vectors, model_path=self.model_path)

    @cached_property
    def test_predictions(self) -> DataFrame:
        """Scored test windows, written under the checkpoint folder."""
        test = self.vectors.filter(F.col("split") == "test")
        scored = M.score(self.selection.model, test, self.fitted).select(
            "symbol", "trade_date", "predicted_close", "actual_close", "last_close")
        return materialize(scored, "test-predictions")

    def live_windows(self) -> DataFrame:
        """Each symbol's last 60 filled rows, regardless of split, scaled and
        flattened; symbols with fewer rows are absent.

        The last rows are picked with a per-symbol top-k, so each group holds
        at most 60 rows before its arrays are gathered.
        """
        length = D.SEQUENCE_LENGTH
        w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
        rows = D.scale_rows(self.filled, self.fitted, keep_raw_close=True)
        last = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= length)
        step = F.array(*[F.col(c).cast("float") for c in FEATURES])
        agg = last.groupBy("symbol").agg(
            F.count("*").alias("_n"),
            F.sort_array(F.collect_list(F.struct("trade_date", step.alias("v")))).alias("_steps"),
            F.max("trade_date").alias("last_trade_date"),
            F.max_by("_close_raw", "trade_date").alias("last_close"))
        return agg.filter(F.col("_n") == length).select(
            "symbol", "last_trade_date", "last_close",
            F.transform("_steps", lambda s: s["v"]).alias("x"),
            F.lit(0.0).cast("float").alias("y_reg"))


def fill_feature_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with every feature filled forward, backward, then with zero."""
    return D.fill_gaps(MarketLayers(spark, folder).training_mart)


def direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Direction label of each training row from close to target close."""
    return D.direction_labels(fill_feature_gaps(spark, folder))


def split_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per split and direction label."""
    return Q.split_label_counts(direction_labels(spark, folder))


def feature_scaling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max statistics fitted on train rows for the 25 features and the target."""
    return D.scaling_stats(fill_feature_gaps(spark, folder))


def scaled_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows scaled by the train-split statistics."""
    return ForecastRun(spark, folder).scaled_rows


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """60-step windows per split and symbol with regression and direction targets."""
    return ForecastRun(spark, folder).sequences.select("symbol", "trade_date", "split", "x",
                                                        "y_reg", "y_cls")


def train_price_forecaster(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one regressor on the train windows and save it; one row describing the fit.

    Without train windows nothing is fitted or saved, and the row says so
    (no iterations, NULL losses and path).
    """
    run = ForecastRun(spark, folder)
    train = M.condense(run.vectors.filter(F.col("split") == "train"))
    schema = ("iterations int, n_features int, train_rmse double, train_r2 double, "
              "model_path string")
    if train.isEmpty():
        row = (0, len(FEATURES) * D.SEQUENCE_LENGTH, None, None, None)
    else:
        model = M.train_forecaster(train)
        model.write().overwrite().save(run.model_path)
        s = model.summary
        row = (int(s.totalIterations), len(model.coefficients), float(s.rootMeanSquaredError),
               float(s.r2), run.model_path)
    n_train = round(train.agg(F.sum("weight")).first()[0] or 0)
    return spark.createDataFrame([row], schema).withColumn("n_train", F.lit(n_train).cast("bigint"))


def select_forecaster(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round train and validation losses of the model choice."""
    return ForecastRun(spark, folder).selection.history


def forecast_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted close two sessions ahead for every test window, in price units."""
    return ForecastRun(spark, folder).test_predictions.select(
        "symbol", "trade_date", "predicted_close", "actual_close")


def forecast_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and MAPE of the test predictions."""
    return M.error_metrics(forecast_test_predictions(spark, folder))


def direction_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the direction model; its stored probabilities for every test window."""
    run = ForecastRun(spark, folder)
    samples = materialize(run.sequences.withColumn("features", direction.window_traits(run.fitted)).drop("x"), "direction-samples")
    model, shares = direction.fit_direction_model(samples)
    if model is not None:
        model.write().save(f"{checkpoint_root(spark)}/direction-model-{uuid.uuid4().hex}")
    return materialize(direction.predicted_directions(samples.filter(F.col("split") == "test"), model, shares), "direction-predictions")


def live_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast past each symbol's latest row from its last 60 feature rows."""
    run = ForecastRun(spark, folder)
    windows = M.as_vectors(run.live_windows(), run.fitted)
    return M.score(run.selection.model, windows, run.fitted).select(
        "symbol", "last_trade_date", "last_close", "predicted_close")
