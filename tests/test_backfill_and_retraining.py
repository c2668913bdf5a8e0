"""Outdoor gaps are filled from weather files, and a retrained detector replaces the saved one only if it is better."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from roomsense.plans.backfill import fill_climate
from roomsense.plans.capture import stored_hourly
from roomsense.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 1)
HOURLY = ("site string, device_number int, hour_start timestamp, device_temperature double, device_humidity double, "
          "climate_temperature double, climate_humidity double")


def test_only_missing_values_are_filled(spark):
    half = T0 + timedelta(minutes=30)
    rows = [("a", 1, T0, 1.0, 2.0, None, None), ("a", 2, T0, 1.0, 2.0, 0.0, None), ("b", 1, half, 1.0, 2.0, None, 5.0),
            ("a", 1, T0 + timedelta(hours=5), 1.0, 2.0, None, None), ("a", 1, None, 1.0, 2.0, None, None), ("a", None, T0, None, None, 3.0, 4.0)]
    seen = [("a", T0, 10.0, 50.0), ("a", T0 + timedelta(minutes=59), 13.0, None), ("a", T0 + timedelta(hours=1), 99.0, 99.0),
            ("b", T0 + timedelta(minutes=29), 99.0, 99.0), ("b", T0 + timedelta(minutes=89), 7.0, 60.0), ("b", T0 + timedelta(minutes=90), 99.0, 99.0)]
    hourly = spark.createDataFrame(rows, HOURLY)
    observations = spark.createDataFrame(seen, "site string, time timestamp, temperature double, humidity double")
    filled = fill_climate(hourly, observations)
    assert sorted((tuple(r) for r in filled.collect()), key=str) == sorted([
        ("a", 1, T0, 1.0, 2.0, 11.5, 50.0, True), ("a", 2, T0, 1.0, 2.0, 0.0, 50.0, True), ("b", 1, half, 1.0, 2.0, 7.0, 5.0, True),
        ("a", 1, T0 + timedelta(hours=5), 1.0, 2.0, None, None, False), ("a", 1, None, 1.0, 2.0, None, None, False), ("a", None, T0, None, None, 3.0, 4.0, False)], key=str)
    assert fill_climate(filled.drop("is_filled"), observations).where("is_filled").count() == 0


def test_stored_rows_without_a_readable_time_stay(spark):
    file = "device_1_temperature_data_2026-01.csv"
    rows = [(1, "s", file, "junk", 1.0, 2.0, 3.0, 4.0), (2, "s", file, "2026-01-21T05:00:00.000+08:00", 5.0, 6.0, 7.0, 8.0), (3, "s", "notes.csv", "2026-01-21T05:00:00.000+08:00", 9.0, 1.0, 1.0, 1.0)]
    found = stored_hourly(spark.createDataFrame(rows, SCHEMAS["hourly_history"])).collect()
    assert sorted(r.device_temperature for r in found) == [1.0, 5.0, 9.0]


@pytest.fixture(scope="module")
def hours(spark):
    """Made-up hours of two devices that follow the outdoor temperature of the day."""
    rng, rows = np.random.default_rng(0), []
    for device in (1, 2):
        for h in range(700):
            outside = 10 + 8 * float(np.sin(h / 24 * 2 * np.pi))
            rows.append(("s", device, T0 + timedelta(hours=h), 20 + outside / 8 + rng.normal() / 5, 50 + rng.normal(), outside, 60 - outside))
    return spark.createDataFrame([tuple(float(x) if isinstance(x, np.floating) else x for x in row) for row in rows], HOURLY)
