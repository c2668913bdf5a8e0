"""Daily sensor health over messages made up for the test."""

from datetime import date, datetime, timezone

from roomsense.plans.health import daily_health
from roomsense.sources.tables import SCHEMAS


def test_health_of_each_device_and_day(spark):
    def message(seq, device, day, hour, payload, site="s1"):
        return (seq, site, f"zigbee2mqtt/{device}", payload, datetime(2026, 3, day, hour, 30, tzinfo=timezone.utc))

    valid = '{"temperature":20,"humidity":50,%s}'
    messages = spark.createDataFrame([
        message(1, "a", 1, 1, valid % '"battery":90,"linkquality":10'), message(1, "a", 1, 1, valid % '"battery":90,"linkquality":10'),
        message(2, "a", 1, 1, valid % '"battery":"5","linkquality":25'), message(3, "a", 1, 2, valid % '"battery":NaN'), message(4, "a", 1, 3, '{"battery":1,"temperature":null}'),
        message(5, "a", 1, 17, valid % '"battery":80.5,"linkquality":null'),  # the next day at the site
        message(6, "A", 3, 1, "online"), message(7, "bridge", 9, 1, "{}"), message(8, "a", 1, 1, valid % '"voc":1', site="s2"),
    ], SCHEMAS["sensor_messages"])
    registry = spark.createDataFrame([("quiet", "s1", 1, None, None), ("dark", "s3", 1, None, None)], SCHEMAS["device_registry"])
    sites = spark.createDataFrame([("s2", "-02:00", 0.0, 0.0)], SCHEMAS["sites"])
    found = {(r.site, r.device, r.day): tuple(r)[3:] for r in daily_health(messages, registry, sites).collect()}
    silent = (0, 0, 24, None, None)
    expected = {("s1", device, date(2026, 3, day)): silent for device in ("a", "A", "quiet") for day in (1, 2, 3)}
    expected |= {("s1", "a", date(2026, 3, 1)): (3, 1, 22, 90.0, 17.5), ("s1", "a", date(2026, 3, 2)): (1, 0, 23, 80.5, None),
                 ("s1", "A", date(2026, 3, 3)): (0, 1, 24, None, None), ("s2", "a", date(2026, 2, 28)): (1, 0, 23, None, None)}
    assert found == expected
