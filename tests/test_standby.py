"""Hours of a standby machine meet the captured ones.  All rows are made up for the test."""

from datetime import datetime

from roomsense.plans.standby import merge_standby, standby_rows
from roomsense.sources.tables import SCHEMAS

LIVE = ("site string, device string, hour_start timestamp, device_temperature double, device_humidity double, "
        "climate_temperature double, climate_humidity double, n_readings long")


def test_standby_hours_join_live_ones(spark):
    nan, name = float("nan"), "device_{}_temperature_data_2026-03.csv"

    def row(i, number, hour, *values, time=None):
        return (i, "s1", name.format(number), time or f"2026-03-23T{hour:02}:00:00.000+00:00", *values)

    standby = spark.createDataFrame([
        row(5, 1, 1, 99.0, 99.0, 9.0, 9.0, 9), row(1, 1, 1, 20.0, 50.0, 7.0, 70.0, 3),  # the first of two rows counts
        row(2, 1, 2, nan, 0.0, 0.0, None, 0), row(3, 2, 1, 21.0, 51.0, 8.0, 80.0, 2), row(4, 9, 1, 1.0, 1.0, 1.0, 1.0, 1), row(6, 1, 3, 1.0, 1.0, 1.0, 1.0, 1, time="soon"),
    ], SCHEMAS["standby_hours"])
    registry = spark.createDataFrame([("b", "s1", 1), ("B", "s1", 1), ("c", "s1", 2), ("d", "s2", 9)], "device string, site string, device_number int")
    live = spark.createDataFrame([
        ("s1", "B", datetime(2026, 3, 23, 1), 20.02, None, None, 60.0, 1), ("s1", "B", datetime(2026, 3, 23, 2), 22.0, 0.01, 1.0, 61.0, 1),
        ("s1", "b", datetime(2026, 3, 23, 1), -1.0, 2.0, 3.0, 4.0, 5)], LIVE)
    rows = standby_rows(standby, registry)
    assert {r.row_id: r.reason for r in rows.collect() if r.reason} == {4: "unknown_device", 6: "no_time"}
    merged = {(r.device, r.hour_start.hour): tuple(r)[3:] for r in merge_standby(live, rows.where("reason is null")).collect()}
    assert merged == {
        ("B", 1): (20.01, 50.0, 7.0, 60.0, 4, "both"),  # 20.005 rounds up
        ("B", 2): (22.0, 0.01, 1.0, 61.0, 1, "both"), ("b", 1): (-1.0, 2.0, 3.0, 4.0, 5, "live"), ("c", 1): (21.0, 51.0, 8.0, 80.0, 2, "standby")}
