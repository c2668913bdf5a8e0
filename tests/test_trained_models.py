"""Laws that the trained detector and forecaster keep on stored history."""

import pytest
from pyspark.sql import functions as F
from roomsense.plans import detectors, forecasting


@pytest.fixture(scope="module")
def detector(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("detector"))
    return path, detectors.train_and_save_autoencoder(spark, sf001, path)


def test_history_of_the_detectors_training(detector, spark):
    folds = {}
    for r in spark.read.parquet(f"{detector[0]}/history").orderBy("fold", "epoch").collect():
        folds.setdefault(r.fold, []).append(r)
    assert set(folds) == set(range(5))
    for rows in folds.values():
        lowest = min(r.val_loss for r in rows)
        best = next(r.epoch for r in rows if r.val_loss == lowest)
        assert [r.epoch for r in rows] == list(range(1, min(20, best + 3) + 1))
        assert [r.epoch for r in rows if r.is_best] == [best]
        assert rows[-1].loss < rows[0].loss and all(r.loss >= 0 for r in rows)


def test_forecasts_beat_the_mean_and_share_the_targets_of_the_plain_forecaster(spark, sf001, tmp_path):
    forecasting.write_recurrent_forecast(spark, sf001, str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/forecasts").cache()
    plain = forecasting.temperature_forecast(spark, sf001)
    pairs = rows.join(plain.select(*forecasting.ROW_KEY, F.col("target").alias("other")), forecasting.ROW_KEY)
    assert rows.count() == plain.count() == pairs.where(F.abs(F.col("target") - F.col("other")) < 1e-9).count()
    train_mean = forecasting.calendar_windows(spark, sf001).where(F.col("split") == "train").agg(F.avg("target")).first()[0]
    squared = rows.agg(F.avg((F.col("target") - F.col("prediction")) ** 2), F.avg((F.col("target") - train_mean) ** 2)).first()
    assert squared[0] < squared[1]
    assert spark.read.parquet(f"{tmp_path}/errors").first()["mse"] == pytest.approx(squared[0])
    assert spark.read.parquet(f"{tmp_path}/model/history").count() <= 25


def test_window_limits_cover_every_step(spark):
    windows = spark.createDataFrame([([[1.0] * 6, [2.0, 0.0, 1.0, 1.0, 1.0, 9.0]], 30.0), ([[0.5] * 6, [3.0] * 6], 10.0)], "features array<array<double>>, target double")
    limits = {r.feature: (r.position, r.min, r.max) for r in forecasting.window_limits(windows).collect()}
    assert limits["climate_temperature"] == (0, 0.5, 3) and limits["climate_humidity"] == (1, 0, 3)
    assert limits["device_temperature"] == (5, 0.5, 9) and limits["target"] == (6, 10, 30)


def test_study_compares_the_same_rows(spark, detector):
    scores = detectors.detector_study_scores(detector[1]).cache()
    a, b = detectors.detector_study(scores).orderBy("n_features").collect()
    assert (a.feature_set, b.feature_set, a.n_features, b.n_features) == ("device_only", "with_climate", 2, 5)
    assert a.tp + a.fn == b.tp + b.fn and a.fp + a.tn == b.fp + b.tn and min(a.auc, b.auc) >= 0.9
