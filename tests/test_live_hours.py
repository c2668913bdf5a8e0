"""The live hourly table does not depend on how its two streams are cut.  Devices, readings and weather are made up for the test."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roomsense.operators.hourly import hourly_climate_mean
from roomsense.plans.capture import hourly_with_gaps
from roomsense.plans.streams import run_live_hours
from roomsense.sources.messages import valid_readings
from roomsense.sources.registry import read_registry
from roomsense.sources.tables import SCHEMAS
from roomsense.sources.weather_api import climate_samples
from roomsense.streaming import capture, live_hours

T0 = datetime(2026, 3, 31, 20, 0, tzinfo=timezone.utc)
NUMBERS = {"kept": 4, "silent": 7, "c": 8, "a": 9, "b": 1, "roams": 10}


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for i, (site, device, minute) in enumerate([
            ("s1", "c", 125), ("s2", "b", 130), ("s1", "a", 130), ("s1", "kept", 185), ("s2", "kept", 200), ("s1", "bridge", 200), ("s1", "roams", 240),
            ("s1", "c", 20), ("s2", "roams", 30), ("s1", "c", 470), ("s1", "a", 471), ("s2", "b", 600), ("s1", "kept", 300), ("s1", "never", 900)]):
        payload = '{"temperature":' if device == "never" else f'{{"temperature":{20 + i},"humidity":50}}'
        rows.append((i, site, f"zigbee2mqtt/{device}", payload, T0 + timedelta(minutes=minute)))
    responses = [(i, f"s{1 + i % 2}", T0 + timedelta(minutes=17 * i), 200, f'{{"main":{{"temp":{i},"humidity":80}}}}') for i in range(40)]
    return (spark.createDataFrame(rows, SCHEMAS["sensor_messages"]), spark.createDataFrame(responses, SCHEMAS["weather_responses"]),
            spark.createDataFrame([("kept", "s1", 4, None, None), ("silent", "s1", 7, None, None), ("dark", "s9", 1, None, None)], SCHEMAS["device_registry"]),
            spark.createDataFrame([("s1", "+08:00", 0.0, 0.0), ("s2", "+05:30", 0.0, 0.0)], SCHEMAS["sites"]))


@pytest.fixture(scope="module")
def expected(tables):
    messages, responses, registry, sites = tables
    rows = hourly_with_gaps(valid_readings(messages), registry, sites).join(hourly_climate_mean(climate_samples(responses), sites), ["site", "hour_start"], "left")
    return sorted((r.site, r.device, r.hour_start, NUMBERS[r.device], r.device_temperature, r.device_humidity, r.climate_temperature, r.climate_humidity, r.n_readings)
                  for r in rows.collect())


def test_any_cut_gives_the_batch_rows(spark, tables, expected, tmp_path, monkeypatch):
    monkeypatch.setattr(capture, "SNAPSHOT_EVERY", 2)
    messages, responses, registry, sites = tables
    root = str(tmp_path)
    for i in range(0, 40, 20):
        live_hours.process_weather(responses.where(f"response_id >= {i} and response_id < {i + 20}"), i // 20, root, sites)
    for n, (a, b) in enumerate([(0, 2), (2, 3), (3, 9), (9, 14)]):
        for _ in range(1 + n % 2):  # some batches are taken twice
            live_hours.process_messages(messages.where(f"seq >= {a} and seq < {b}"), n, root, registry, sites)
    assert sorted(map(tuple, live_hours.live_hours(spark, root, registry).collect())) == expected
    saved = {r.device: (r.site, r.device_number, r.csv_file) for r in read_registry(spark, f"{root}/devices.json").collect()}
    assert saved["dark"] == ("s9", 1, None) and saved["b"] == ("s2", 1, "device_1_temperature_data_2026-04.csv")
    assert {d: saved[d][1] for d in NUMBERS} == NUMBERS and len(saved) == 7


def test_silent_rows_are_stored_when_their_hour_closes(spark, tables, tmp_path):
    messages, _, registry, sites = tables
    root = str(tmp_path)
    live_hours.process_messages(messages.where("seq = 0"), 0, root, registry, sites)
    assert not live_hours.store.exists(spark, f"{root}/silent/batch=0")
    live_hours.process_messages(messages.where("seq = 3"), 1, root, registry, sites)
    closed = spark.read.parquet(f"{root}/silent").where("device = 'silent'").select(F.date_diff("hour_start", F.lit(T0)), F.hour("hour_start")).collect()
    assert [tuple(r) for r in closed] == [(0, 22)]


def test_streams_continue_after_a_stop(spark, tables, expected, tmp_path):
    messages, responses, registry, sites = tables
    for table, name in ((messages, "messages"), (responses, "responses")):
        key = table.columns[0]
        for part in range(3):
            table.where(F.floor(F.col(key) / (5 if name == "messages" else 14)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def stream(name, schema):
        return spark.readStream.schema(SCHEMAS[schema]).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}")

    def stop(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    root = f"{tmp_path}/live"
    first, weather = live_hours.start_live_hours(stream("messages", "sensor_messages"), stream("responses", "weather_responses"), registry, sites, root, after_batch=stop)
    with pytest.raises(StreamingQueryException):
        first.awaitTermination()
    weather.awaitTermination()
    table = run_live_hours(spark, stream("messages", "sensor_messages"), stream("responses", "weather_responses"), registry, sites, root)
    assert sorted(map(tuple, table.collect())) == expected
