"""Split sizes, fold sizes, scaling rules and merge modes."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from roomsense.operators import labels, merge, scaling, splits


def _rows(spark, n):
    return spark.range(n).select(F.lit("s").alias("site"), F.col("id").cast("string").alias("file_name"),
                                 F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"),
                                 (F.col("id") % 7).cast("double").alias("x"))


KEY = ["site", "file_name", "hour_start"]


def test_chronological_split_sizes(spark):
    df = _rows(spark, 1170).withColumn("device_number", F.lit(1))
    out = splits.chronological_split(df, ["site", "device_number"], ["hour_start"])
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 749, "validation": 187, "test": 234}


def test_random_split_and_folds_are_exact_and_stable(spark):
    df = _rows(spark, 1003)
    a = splits.random_split(df, KEY, 0.2, 42)
    assert a.where("split = 'test'").count() == 201
    b = splits.random_split(df.repartition(7), KEY, 0.2, 42)
    assert a.where("split = 'test'").select(*KEY).exceptAll(b.where("split = 'test'").select(*KEY)).count() == 0
    folds = sorted(r["count"] for r in splits.assign_folds(df, KEY, 5, 42).groupBy("fold").count().collect())
    assert folds == [200, 200, 201, 201, 201]


def test_stratified_quotas(spark):
    df = _rows(spark, 103).withColumn("lab", F.col("x") == 0)
    out = splits.stratified_split(df, KEY, "lab", 0.2, 42)
    test = out.where("split = 'test'")
    assert test.count() == 21
    n_pos = df.where("lab").count()
    pos_test = test.where("lab").count()
    assert pos_test in (int(0.2 * n_pos), -(-n_pos // 5))


def test_inject_exact_count(spark):
    df = _rows(spark, 1170)
    out = labels.inject_anomalies(df, KEY, "x", 0.1, 5.0, 2.0, 42)
    assert out.where("is_anomaly").count() == 117


def test_minmax_constant_column(spark):
    fit = spark.createDataFrame([(25.0,)], "x double")
    stats = scaling.fit_minmax(fit, ["x"])
    got = scaling.apply_minmax(spark.createDataFrame([(30.0,)], "x double"), stats, ["x"]).first()["x"]
    assert got == 5.0


def test_merge_modes(spark):
    t = datetime(2026, 3, 23, tzinfo=timezone.utc)
    stored = spark.createDataFrame([("s", 1, t, 20.0, 50.0, None, 80.0)],
                                   "site string, device_number int, hour_start timestamp, device_temperature double, "
                                   "device_humidity double, climate_temperature double, climate_humidity double")
    incoming = spark.createDataFrame([("s", 1, t, 30.0, None, 25.0, None, 3)],
                                     "site string, device_number int, hour_start timestamp, "
                                     "device_temperature double, device_humidity double, "
                                     "climate_temperature double, climate_humidity double, n_readings long")
    got = {r["mode"]: r for r in merge.merge_modes(stored, incoming).collect()}
    assert (got["weighted"]["device_temperature"], got["blend"]["device_temperature"],
            got["replace"]["device_temperature"]) == (27.5, 22.5, 30.0)
    assert got["weighted"]["device_humidity"] == 50.0
    assert (got["replace"]["climate_temperature"], got["replace"]["climate_humidity"]) == (25.0, 80.0)
    up = merge.upsert_rows(stored, incoming)
    again = merge.upsert_rows(up.drop("source"), incoming)
    assert sorted(map(tuple, up.drop("source").collect())) == sorted(map(tuple, again.drop("source").collect()))
