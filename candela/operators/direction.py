"""Predicting whether a price rises, falls or stays, with probabilities.

A window's prices say little across years and stocks, so a sample is described by what has no
price level: how much the stock moved of late, its trend, volume and indicators.  A
multinomial logistic regression learns the labels' probabilities from the train windows.
Of several strengths of regularisation, the one with the least log loss on the
validation windows stays.  Half of every probability is the label's share among the train
windows: none is ever 0, and a later market that behaves otherwise costs little.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators.dataset import LABEL_NAMES
from candela.operators.signals import FEATURES

REG_PARAMS = (1.0, 0.1, 0.01, 0.001)
SHARE_WEIGHT = 0.5
LABELS = sorted(LABEL_NAMES)


def window_traits(fitted: dict[str, tuple[float, float]]) -> Column:
    """The traits of a window ``x`` of scaled features, as a vector."""
    def values(name: str, last: int) -> Column:
        low, scale = fitted[name]
        place = FEATURES.index(name)
        return F.transform(F.slice("x", -last, last), lambda step: step[place].cast("double") * scale + low)

    mean = lambda a: F.aggregate(a, F.lit(0.0), lambda total, v: total + v) / F.size(a)
    spread = lambda a: F.sqrt(mean(F.transform(a, lambda v: v * v)))
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(1.0))
    last = lambda name: values(name, 1)[0]
    close = last("close_price")
    traits = [F.log(spread(values("log_return", n)) + 1e-4) for n in (5, 20, 60)]
    traits += [F.log(F.greatest(ratio(close, values("close_price", n)[0]), F.lit(0.01))) for n in (5, 20, 60)]
    traits += [F.log(F.greatest(ratio(mean(values("volume", 5)), mean(values("volume", 60))), F.lit(0.01))), last("rsi_14") / 100, last("bb_pct_b"),
               ratio(last("macd_histogram"), close)]
    return array_to_vector(F.array(*traits))


def label_shares(train: DataFrame) -> list[float]:
    """Each label's share among the train windows, every count raised by one."""
    counts = {r["y_cls"]: r["count"] for r in train.groupBy("y_cls").count().collect()}
    return [(counts.get(k, 0) + 1) / (sum(counts.values()) + len(LABELS)) for k in LABELS]


def probabilities(samples: DataFrame, model: LogisticRegressionModel | None, shares: list[float]) -> DataFrame:
    """``samples`` with the array ``p`` of their labels' probabilities; the shares without a model."""
    if model is None:
        return samples.withColumn("p", F.array(*map(F.lit, shares)))
    found = vector_to_array("probability")
    # A model knows the labels up to the greatest one it has learned from.
    mixed = [(1 - SHARE_WEIGHT) * F.coalesce(F.get(found, F.lit(k)), F.lit(0.0)) + SHARE_WEIGHT * share for k, share in zip(LABELS, shares)]
    return model.transform(samples).withColumn("p", F.array(*mixed))


def log_loss(scored: DataFrame) -> float:
    return scored.agg(F.avg(-F.log(F.get("p", F.col("y_cls"))))).first()[0]


def fit_direction_model(samples: DataFrame) -> tuple[LogisticRegressionModel | None, list[float]]:
    """The model of the 'train' rows of ``samples`` (``features``, ``y_cls``, ``split``) that does
    best on 'val', and the labels' shares.

    No model is kept if the shares alone do better, or if the train windows don't
    have two labels.  Without validation windows the strongest regularisation is taken.
    """
    train, val = (samples.filter(F.col("split") == split) for split in ("train", "val"))
    shares = label_shares(train)
    if train.select("y_cls").distinct().count() < 2:
        return None, shares if not train.isEmpty() else [1 / len(LABELS)] * len(LABELS)
    fit = lambda reg: LogisticRegression(labelCol="y_cls", family="multinomial", regParam=reg).fit(train)
    if val.isEmpty():
        return fit(REG_PARAMS[0]), shares
    models = [None, *map(fit, REG_PARAMS)]
    return min(((log_loss(probabilities(val, m, shares)), k, m) for k, m in enumerate(models)), key=lambda c: c[:2])[2], shares


def predicted_directions(samples: DataFrame, model: LogisticRegressionModel | None, shares: list[float]) -> DataFrame:
    """The probabilities of every sample and its most probable label, the lowest on ties."""
    return probabilities(samples, model, shares).select(
        "symbol", "trade_date", (F.array_position("p", F.array_max("p")) - 1).cast("int").alias("predicted_label"),
        *[F.get("p", F.lit(k)).alias(f"p_{name}") for name, k in (("up", 2), ("neutral", 0), ("down", 1))], F.col("y_cls").alias("actual_label"))
