"""The direction model learns what labels depend on, and falls back where it can't."""

import math
import random

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F


def samples(spark, rows):
    table = spark.createDataFrame([(f"S{k}", *r) for k, r in enumerate(rows)], "symbol string, split string, y_cls int, x array<double>")
    return table.withColumn("trade_date", F.lit("2024-01-01").cast("date")).withColumn("features", array_to_vector("x"))


def test_direction_model_beats_the_label_shares(spark):
    from candela.operators import direction as D
    draw = random.Random(8)
    # Made-up samples: the label follows the first trait in nine of ten cases.
    label = lambda v: draw.randrange(3) if draw.random() < 0.1 else int(v * 3)
    points = [(split, draw.random(), draw.random()) for split, n in (("train", 600), ("val", 200), ("test", 200)) for _ in range(n)]
    table = samples(spark, [(split, label(a), [a, b]) for split, a, b in points])
    model, shares = D.fit_direction_model(table)
    got = D.predicted_directions(table.where("split = 'test'"), model, shares).collect()
    loss = lambda p: sum(-math.log(p(r)) for r in got) / len(got)
    assert model is not None and len(got) == 200
    assert loss(lambda r: (r.p_neutral, r.p_down, r.p_up)[r.actual_label]) < 0.9 * loss(lambda r: shares[r.actual_label])
    for r in got:
        p = (r.p_neutral, r.p_down, r.p_up)
        assert min(p) > 0 and abs(sum(p) - 1) < 1e-6 and r.predicted_label == p.index(max(p))


def test_direction_model_without_enough_labels(spark):
    from candela.operators import direction as D
    none = samples(spark, [("test", 2, [0.0])])
    model, shares = D.fit_direction_model(none)
    row = D.predicted_directions(none, model, shares).first()
    assert model is None and row.predicted_label == 0 and row.p_up == row.p_down == row.p_neutral == 1 / 3
    model, shares = D.fit_direction_model(samples(spark, [("train", 1, [0.0]), ("train", 1, [1.0])]))
    assert model is None and shares == [0.2, 0.6, 0.2]
