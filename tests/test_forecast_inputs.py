"""The prepared forecaster inputs and the live forecast, checked against
brute-force versions in pandas over the training mart."""

import math
import os

import pytest

from candela.operators.dataset import SEQUENCE_LENGTH
from candela.operators.signals import FEATURES
from candela.plans import forecasting
from candela.plans.layers import MarketLayers
from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def filled_by_hand(spark, folder):
    """The training mart filled per symbol in date order: forward, then backward, then 0."""
    mart = MarketLayers(spark, folder).training_mart.toPandas()
    mart = mart.sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    for c in FEATURES:
        col = mart.groupby("symbol")[c].transform(lambda s: s.ffill().bfill())
        mart[c] = col.fillna(0)
    return mart


def test_fill_feature_gaps(spark, folder, filled_by_hand):
    got = forecasting.fill_feature_gaps(spark, folder).toPandas()
    got = got.sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    assert len(got) == len(filled_by_hand)
    assert (got["symbol"] == filled_by_hand["symbol"]).all()
    assert (got["split"] == filled_by_hand["split"]).all()
    for c in FEATURES + ("target_close",):
        a, b = got[c].astype(float), filled_by_hand[c].astype(float)
        assert not a.isna().any(), c
        assert ((a - b).abs() <= 1e-12 * b.abs().clip(lower=1)).all(), c


def test_feature_scaling_stats(spark, folder, filled_by_hand):
    train = filled_by_hand[filled_by_hand["split"] == "train"]
    got = {r.column_name: (r.min_value, r.max_value, r.scale)
           for r in forecasting.feature_scaling_stats(spark, folder).collect()}
    assert set(got) == set(FEATURES) | {"target_close"}
    for c, (lo, hi, scale) in got.items():
        assert lo == float(train[c].min()) and hi == float(train[c].max())
        assert scale == (hi - lo if hi != lo else 1.0)


def test_scaled_training_rows(spark, folder, filled_by_hand):
    stats = {r.column_name: (r.min_value, r.scale)
             for r in forecasting.feature_scaling_stats(spark, folder).collect()}
    got = forecasting.scaled_training_rows(spark, folder).toPandas()
    got = got.sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    assert len(got) == len(filled_by_hand)
    for c in FEATURES:
        lo, scale = stats[c]
        expected = (filled_by_hand[c].astype(float) - lo) / scale
        assert ((got[c] - expected).abs() <= 1e-9).all(), c
    lo, scale = stats["target_close"]
    expected = (filled_by_hand["target_close"] - lo) / scale
    assert ((got["target_close_scaled"] - expected).abs() <= 1e-9).all()
    assert (got["target_close"] == filled_by_hand["target_close"]).all()


def test_live_forecast_rows(spark, folder, filled_by_hand):
    got = forecasting.live_forecast(spark, folder).toPandas()
    groups = filled_by_hand.groupby("symbol")
    eligible = {s: g for s, g in groups if len(g) >= SEQUENCE_LENGTH}
    assert set(got["symbol"]) == set(eligible)
    for r in got.itertuples():
        last = eligible[r.symbol].iloc[-1]
        assert r.last_trade_date == last["trade_date"]
        assert r.last_close == last["close_price"]
        assert math.isfinite(r.predicted_close)


def test_training_rows_load_the_history_file_once(spark, folder):
    files = MarketLayers(spark, folder).training_mart.inputFiles()
    assert files and not [f for f in files if "equity_history" in f]


def test_long_averages_take_no_longer_per_row(spark, folder, capsys):
    MarketLayers(spark, folder).indicators.explain(True)
    plan = capsys.readouterr().out
    assert "-25, currentrow" not in plan and "-199, currentrow" not in plan and "-19, currentrow" in plan
