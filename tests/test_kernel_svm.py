import datetime as dt

import numpy as np

from roomsense.plans.detectors import gathered, rbf_svm_scores


def _rows(seed, normal, anomalous, dim=5):
    """Normal points near the origin; anomalies on a sphere around them (no linear boundary exists)."""
    rng = np.random.default_rng(seed)
    inner = rng.normal(0.0, 0.3, size=(normal, dim))
    direction = rng.normal(size=(anomalous, dim))
    outer = 2.5 * direction / np.linalg.norm(direction, axis=1, keepdims=True)
    x = np.vstack([inner, outer])
    y = [False] * normal + [True] * anomalous
    # a repeated normal row and a repeated anomalous row
    x[1] = x[0]
    x[-1] = x[-2]
    start = dt.datetime(2024, 1, 1)
    return [("s1", i % 3, start + dt.timedelta(hours=seed * 10_000 + i), [float(v) for v in x[i]], y[i])
            for i in range(len(x))]


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "site string, device_number int, hour_start timestamp, features array<double>, is_anomaly boolean"
    ).repartition(2)


def test_kernel_svm_separates_a_sphere_on_held_out_rows(spark):
    train = _frame(spark, _rows(1, 180, 40))
    test = _frame(spark, _rows(2, 90, 20))
    out = rbf_svm_scores(train, test).toPandas()
    assert len(out) == 110
    assert out["probability"].between(0.0, 1.0).all()
    predicted = out["probability"] >= 0.5
    accuracy = (predicted == out["is_anomaly"]).mean()
    assert accuracy >= 0.9
    mean_anomalous = out.loc[out["is_anomaly"], "probability"].mean()
    mean_normal = out.loc[~out["is_anomaly"], "probability"].mean()
    assert mean_anomalous > mean_normal + 0.5


def test_fits_pass_over_few_partitions(spark):
    rows = _frame(spark, _rows(1, 180, 40)).repartition(50)
    few = gathered(rows)
    assert few.rdd.getNumPartitions() == 1
    assert few.exceptAll(rows).count() == 0 and rows.exceptAll(few).count() == 0
