"""The forecaster's windows and its accuracy against the naive last-close forecast."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators.dataset import SEQUENCE_LENGTH
from candela.plans.forecasting import ForecastRun


def test_windows_and_accuracy(spark, sf001):
    run = ForecastRun(spark, sf001)
    seq = run.sequences
    groups = run.filled.groupBy("split", "symbol").count()
    expected = groups.select(F.sum(F.greatest(F.col("count") - SEQUENCE_LENGTH, F.lit(0)))).first()[0]
    assert seq.count() == expected
    # Windows are cut from the stored rows, never stored themselves.
    assert set(seq.inputFiles()) == set(run.filled.inputFiles())
    assert seq.filter(F.size("x") != SEQUENCE_LENGTH).count() == 0
    # Every sample is at least the 61st row of its own (split, symbol) group,
    # so its window never reaches into another split or symbol.
    numbered = run.filled.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("split", "symbol").orderBy("trade_date")))
    joined = seq.join(numbered.select("symbol", "trade_date", "split", "_rn"),
                      ["symbol", "trade_date", "split"])
    assert joined.count() == expected and joined.filter(F.col("_rn") <= SEQUENCE_LENGTH).count() == 0

    preds = run.test_predictions
    r = preds.agg(F.count("*").alias("n"),
                  F.avg(F.abs(F.col("actual_close") - F.col("predicted_close"))).alias("mae"),
                  F.avg(F.abs(F.col("actual_close") - F.col("last_close"))).alias("naive"),
                  F.count_if(F.isnan("predicted_close") | F.col("predicted_close").isNull()).alias("bad")
                  ).first()
    assert r.n == seq.filter("split = 'test'").count() and r.bad == 0
    assert r.mae <= 1.5 * r.naive
    history = run.selection.history.collect()
    assert sum(h.chosen for h in history) == 1
