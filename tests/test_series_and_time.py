"""Series windows, time rounding and text parsing on small hand-built rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from roomsense.functions.numeric import parse_percent_fraction, parse_temperature_text
from roomsense.functions.time import round_to_slot
from roomsense.operators import series
from roomsense.operators.interpolate import interpolate_grid


def _ts(h, m, s=0):
    return datetime(2026, 1, 1, h, m, s, tzinfo=timezone.utc)


def _series(spark, values):
    rows = [("s", 1, _ts(i, 0), "f", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "site string, device_number int, hour_start timestamp, file_name string, "
                                       "x double")


def _col(df):
    return [r["x"] for r in df.orderBy("hour_start").collect()]


def test_fills(spark):
    df = _series(spark, [None, 1.0, None, 3.0, None])
    assert _col(series.forward_fill(df, ["x"])) == [None, 1.0, 1.0, 3.0, 3.0]
    assert _col(series.backward_fill(df, ["x"])) == [1.0, 1.0, 3.0, 3.0, None]


def test_rolling_mean(spark):
    df = _series(spark, [1.0, 2.0, 3.0, None, 5.0])
    assert _col(series.rolling_mean(df, ["x"], 3)) == [None, None, 2.0, None, None]


def test_sequence_windows(spark):
    df = _series(spark, [float(i) for i in range(12)])
    out = series.sequence_windows(df, ["x"], "x", 10).orderBy("hour_start").collect()
    assert len(out) == 2
    assert [v[0] for v in out[0]["features"]] == [float(i) for i in range(10)]
    assert out[0]["target"] == 10.0


def test_round_to_slot_halves_to_even(spark):
    df = spark.createDataFrame([(_ts(0, 7, 30),), (_ts(0, 22, 30),)], "t timestamp")
    got = [r[0].strftime("%H:%M") for r in df.select(round_to_slot("t", 15)).collect()]
    assert got == ["00:00", "00:30"]


def test_text_parsing(spark):
    # made-up weather cells, including a non-breaking space before the unit
    df = spark.createDataFrame([("28 °C", "84%"), ("-3.5 °C", "N/A"), ("N/A", "")], "t string, h string")
    got = [(r[0], r[1]) for r in df.select(parse_temperature_text("t"), parse_percent_fraction("h")).collect()]
    assert got == [(28.0, 0.84), (-3.5, None), (None, None)]


def test_interpolation(spark):
    df = spark.createDataFrame([("s", _ts(0, 0), 0.0), ("s", _ts(0, 10), 100.0), ("s", _ts(1, 0), 4.0), ("s", _ts(1, 31), 9.0)],
                               "site string, time timestamp, v double")
    out = interpolate_grid(df, "site", "time", ["v"], 15).orderBy("slot").collect()
    # samples between slots are no anchors, but the last one still ends the grid
    assert [round(r["v"], 9) for r in out] == [0.0, 1.0, 2.0, 3.0, 4.0, 4.0, 4.0]
    assert F is not None
