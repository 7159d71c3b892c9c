"""Fitting on condensed windows gives the model of all windows."""

import random

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F


def test_condensed_windows_give_the_same_model(spark):
    from candela.operators import forecast as M
    draw = random.Random(5)
    # Made-up windows of three values, of which the last never changes.
    rows = [([a := draw.random(), b := a + draw.random(), 0.5], 3 * a - b + draw.gauss(0, 0.1)) for _ in range(400)]
    samples = spark.createDataFrame(rows, "window array<double>, label double").repartition(3)
    few = M.condense(samples)
    assert few.count() == 8 and abs(few.agg(F.sum("weight")).first()[0] - 400) < 1e-6
    got = M.train_forecaster(few, 0.1)
    plain = LinearRegression(regParam=0.1, solver="l-bfgs").fit(samples.withColumn("features", array_to_vector("window")))
    assert max(abs(x - y) for x, y in zip(got.coefficients, plain.coefficients)) < 1e-5
    assert abs(got.intercept - plain.intercept) < 1e-5
    assert abs(got.summary.rootMeanSquaredError - plain.summary.rootMeanSquaredError) < 1e-6
    assert M.condense(samples.limit(0)).isEmpty()


def test_no_task_adds_up_whole_tables_of_products(spark):
    from candela.operators import forecast as M
    # Made-up windows of 39 values: with the label and a constant, 41 places.
    rows = [([float(k * j % 7) for j in range(39)], float(k)) for k in range(50)]
    samples = spark.createDataFrame(rows, "window array<double>, label double").repartition(5)
    summed = M.summed_products(samples).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.place for r in summed) == list(range(41))
    assert max(sum(r.task == t for r in summed) for t in {r.task for r in summed}) < 15
    values = [[1.0, *window, label] for window, label in rows]
    for r in summed:
        assert r.sums == [sum(v[r.place] * v[k] for v in values) for k in range(41)]
