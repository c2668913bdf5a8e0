"""The device registry file: one JSON object written by many tasks, read back line by line."""

import glob
import json
import os
import tempfile

from roomsense.sources.registry import COLUMNS, HOURLY, read_registry, write_registry

SCHEMA = f"device string, site string, device_number int, csv_file string, hourly {HOURLY}"


def _rows():
    return [
        ("dev-b", "s1", 2, "device_2_temperature_data_2024-01.csv", [(21.5, 40.0)]),
        ("dev-a", "s1", 1, "device_1_temperature_data_2024-01.csv", []),
        ("dev,c", "s2", 1, None, [(None, 55.25), (19.0, None)]),
        ('dev"d}', "s2", 2, "device_2_temperature_data_2024-02.csv", []),
    ] + [(f"dev-{i:04d}", "s3", i, f"device_{i}_temperature_data_2024-03.csv", []) for i in range(200)]


def test_parts_concatenate_to_one_object_and_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="registry-"), "devices.json")
    reg = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    write_registry(reg, out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    doc = json.loads("".join(open(p).read() for p in parts))
    assert len(doc) == len(_rows())
    assert doc["dev,c"] == {"site": "s2", "device_number": 1,
                            "hourly": [{"humidity": 55.25}, {"temperature": 19.0}]}
    back = read_registry(spark, out).select(*COLUMNS)
    assert back.count() == len(_rows())
    assert back.exceptAll(reg.select(*COLUMNS)).count() == 0


def test_empty_registry_is_an_empty_object(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="registry-"), "devices.json")
    write_registry(spark.createDataFrame([], SCHEMA), out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert json.loads("".join(open(p).read() for p in parts)) == {}
    assert read_registry(spark, out).count() == 0


def test_single_file_document_is_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="registry-"), "devices.json")
    with open(path, "w") as f:
        json.dump({"dev-a": {"site": "s1", "device_number": 1, "csv_file": "x.csv", "hourly": []}}, f, indent=2)
    rows = read_registry(spark, path).collect()
    assert [(r["device"], r["site"], r["device_number"]) for r in rows] == [("dev-a", "s1", 1)]
