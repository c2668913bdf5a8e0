"""Readings saved at shutdown join the hour in which a site resumes.  Devices and readings are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from roomsense.plans.capture import registry_after_resume, resume_buffered_hours
from roomsense.sources.registry import HOURLY

REGISTRY = f"device string, site string, device_number int, csv_file string, hourly {HOURLY}"


def _at(hour, minute=0):
    return datetime(2026, 3, 23, hour, minute)


def test_saved_readings_join_the_sites_first_hour(spark):
    nan = float("nan")
    registry = spark.createDataFrame([
        ("late", "s1", 1, None, [(20.005, 50.0), (nan, 40.0)]),  # first heard two hours after its site
        ("silent", "s1", 2, None, [(10.0, None)]),
        ("empty", "s1", 3, None, [(None, None), (nan, nan)]),
        ("none", "s1", 4, None, None),
        ("moved", "s1", 5, None, [(30.0, 30.0)]),  # registered at s1, now heard at s2
        ("dark", "s3", 1, None, [(1.0, 1.0)]),  # a site without readings
    ], REGISTRY)
    readings = spark.createDataFrame([
        (1, "s1", "first", _at(1, 20), 21.0, 60.0), (2, "s1", "late", _at(3, 10), 25.0, 45.0), (3, "s2", "moved", _at(2), 28.0, 35.0), (4, "s1", "first", _at(1, 40), 22.0, 61.0),
    ], "seq long, site string, device string, received_at timestamp, temperature double, humidity double")
    sites = spark.createDataFrame([("s1", "+08:00"), ("s2", "+08:00")], "site string, tz_offset string")
    rows = {(r.site, r.device, r.hour): tuple(r)[3:] for r in resume_buffered_hours(registry, readings, sites).select(
        "site", "device", F.hour("hour_start").alias("hour"), "device_temperature", "device_humidity", "n_readings", "n_buffered").collect()}
    assert rows == {
        ("s1", "first", 1): (21.5, 60.5, 2, 0), ("s1", "late", 3): (25.0, 45.0, 1, 0), ("s1", "late", 1): (20.01, 45.0, 0, 2),
        ("s1", "silent", 1): (10.0, None, 0, 1), ("s1", "moved", 1): (30.0, 30.0, 0, 1), ("s2", "moved", 2): (28.0, 35.0, 1, 0),
    }
    left = {r.device: None if r.hourly is None else len(r.hourly) for r in registry_after_resume(registry, readings).collect()}
    assert left == {"late": 0, "silent": 0, "empty": 2, "none": None, "moved": 0, "dark": 1}
