"""Message validation and hourly means on hand-made envelopes (all payloads made up for the test)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from roomsense.operators.hourly import hourly_device_mean
from roomsense.sources.messages import classify_messages, quarantine

SCHEMA = "seq bigint, site string, topic string, payload string, received_at timestamp"
T0 = datetime(2026, 3, 23, 1, 0, tzinfo=timezone.utc)


def _msgs(spark, rows):
    return spark.createDataFrame([(i, "s1", t, p, T0) for i, (t, p) in enumerate(rows)], SCHEMA)


def test_reasons_in_order(spark):
    rows = [
        ("zigbee2mqtt", '{"temperature":20,"humidity":40}'),
        ("zigbee2mqtt/bridge/state", '{"state":"online"}'),
        ("zigbee2mqtt/dev", "online"),
        ("zigbee2mqtt/dev", ""),
        ("zigbee2mqtt/dev", "null"),
        ("zigbee2mqtt/dev", '{"temperature":20,"hum'),
        ("zigbee2mqtt/dev", '{"temperature":20}'),
        ("zigbee2mqtt/dev", '{"temperature":null,"humidity":40}'),
        ("zigbee2mqtt/dev", '{"temperature":"25","humidity":40}'),
        ("zigbee2mqtt/dev", '{"temperature":NaN,"humidity":40}'),
        ("zigbee2mqtt/dev", '{"temperature":"NaN","humidity":40}'),
        ("zigbee2mqtt/dev", '{"temperature":20.5,"humidity":40}'),
        ("zigbee2mqtt/Büro 1 ", '{"temperature":21,"humidity":41.125}'),
    ]
    got = {r["seq"]: r["reason"] for r in classify_messages(_msgs(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [
        "no_device", "bridge", "bad_json", "bad_json", "bad_json", "bad_json", "missing_value", "missing_value",
        "not_number", "not_finite", "not_number", None, None]


def test_device_kept_verbatim_and_values_rounded(spark):
    rows = [("zigbee2mqtt/Büro 1 ", '{"temperature":2.675,"humidity":0.545}')]
    r = classify_messages(_msgs(spark, rows)).first()
    assert r["device"] == "Büro 1 "
    assert (r["temperature"], r["humidity"]) == (2.68, 0.55)


def test_quarantine_one_row_per_seq(spark):
    df = _msgs(spark, [("zigbee2mqtt/dev", "online")])
    q = quarantine(df.unionByName(df))
    assert q.count() == 1


def test_hourly_mean_and_hour_boundary(spark):
    sites = spark.createDataFrame([("s1", "+05:30", 0.0, 0.0)], "site string, tz_offset string, latitude double, "
                                                                 "longitude double")
    readings = spark.createDataFrame([
        (1, "s1", "d", datetime(2026, 3, 23, 1, 30, tzinfo=timezone.utc), 20.00, 50.0),
        (2, "s1", "d", datetime(2026, 3, 23, 2, 10, tzinfo=timezone.utc), 20.01, 50.0),
        (2, "s1", "d", datetime(2026, 3, 23, 2, 10, tzinfo=timezone.utc), 20.01, 50.0),
        (3, "s1", "d", datetime(2026, 3, 23, 2, 30, tzinfo=timezone.utc), 21.0, 51.0),
    ], "seq bigint, site string, device string, received_at timestamp, temperature double, humidity double")
    out = hourly_device_mean(readings, sites).orderBy("hour_start").collect()
    # local hours at +05:30 begin at hh:30 UTC; the replayed seq 2 counts once; 20.005 rounds up
    assert [(r["hour_start"].strftime("%H:%M"), r["device_temperature"], r["n_readings"]) for r in out] == [
        ("01:30", 20.01, 2), ("02:30", 21.0, 1)]
    assert out[0]["device_humidity"] == 50.0
    assert F is not None
