"""Half-day forecasts read nothing of the hours they forecast."""

import pytest
from pyspark.sql import functions as F

from roomsense.plans import half_day
from roomsense.plans.history import SERIES, device_history_parse


def _forecasts(parsed, path):
    return half_day.forecast_half_day(half_day.hours_back(parsed), str(path))


def test_hours_ahead_change_no_forecast_and_errors_are_below_the_mean(spark, sf001, tmp_path):
    parsed = device_history_parse(spark, sf001).cache()
    rows = _forecasts(parsed, tmp_path / "a").cache()
    latest = parsed.where("device_number is not null").groupBy(*SERIES).agg(F.max("hour_start").alias("latest"))
    inside = F.col("hour_start") > F.col("latest") - F.expr("interval 12 hours")
    joined = parsed.join(latest, SERIES, "left")
    changed = joined.withColumns({m: F.when(inside, F.col(m) * 3 + 40).otherwise(F.col(m)) for m in ("device_temperature", "climate_temperature")})
    again = _forecasts(changed.drop("latest"), tmp_path / "b")
    key = [*SERIES, "hour_start"]
    pairs = rows.join(again.select(*key, F.col("prediction").alias("other")), key)
    assert pairs.where(F.abs(F.col("prediction") - F.col("other")) < 1e-6).count() == rows.count() > 0
    means = half_day.hours_back(parsed).where("back > 11").groupBy(*SERIES).agg(F.avg("device_temperature").alias("mean"))
    ours, plain = rows.join(means, SERIES).agg(F.avg((F.col("actual") - F.col("prediction")) ** 2), F.avg((F.col("actual") - F.col("mean")) ** 2)).first()
    assert ours < plain
    assert half_day.errors_by_horizon(rows).count() == 12


def test_short_series_and_gaps(spark, tmp_path):
    # Made-up series: 30 hours with a gap, 21 hours (9 before the forecast ones), and an hour stored twice.
    rows = [("s", 1, h, h, 20.0 + h % 5) for h in range(30) if h not in (8, 25)] + [("s", 2, 100 + h, h, 20.0) for h in range(21)] + [("s", 1, 500, 29, 99.0)]
    table = spark.createDataFrame(rows, "site string, device_number int, row_id long, h int, device_temperature double")
    parsed = table.select("site", "device_number", "row_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"), "device_temperature",
                          F.lit(None).cast("double").alias("climate_temperature"))
    found = _forecasts(parsed, tmp_path / "m").orderBy("horizon").collect()
    assert [(r.device_number, r.horizon, r.hour_start.timestamp() / 3600) for r in found] == [(1, i, 17 + i) for i in range(1, 13)]
    assert [r.actual for r in found] == [None if h == 25 else 20.0 + h % 5 for h in range(18, 30)]
    assert all(r.prediction == pytest.approx(22, abs=12) for r in found)
    assert _forecasts(parsed.where("device_number = 2"), tmp_path / "n").count() == 0
