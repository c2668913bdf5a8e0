"""Streaming jobs survive restarts and replays, and agree with the batch jobs.

Messages here are made up for the test: a few devices, a bridge message,
broken JSON, a seq replayed in a later file and a row landing hours late.
"""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from roomsense.operators.hourly import hourly_climate_mean, hourly_device_mean, hourly_with_climate
from roomsense.sources.messages import quarantine, valid_readings
from roomsense.sources.tables import SCHEMAS
from roomsense.sources.weather_api import climate_samples, parse_weather_responses
from roomsense.streaming import capture, enrichment, quarantine as stream_quarantine, store
from roomsense.streaming.enrichment import fold_site
from roomsense.streaming.monitor import incidents

T0 = datetime(2026, 3, 23, 0, 0, tzinfo=timezone.utc)


def _messages(spark):
    rows = []
    for i in range(60):
        dev = f"dev{i % 3}"
        t = T0 + timedelta(minutes=7 * i)
        rows.append((i, "s1", f"zigbee2mqtt/{dev}", f'{{"temperature":{20 + (i % 5) * 0.25},"humidity":{40 + i % 7}}}', t))
    rows.append((60, "s1", "zigbee2mqtt/bridge/state", '{"state":"online"}', T0 + timedelta(minutes=30)))
    rows.append((61, "s1", "zigbee2mqtt/dev1", '{"temperature":21,"hum', T0 + timedelta(minutes=31)))
    # lands last but belongs to the first hour
    rows.append((62, "s1", "zigbee2mqtt/dev0", '{"temperature":30.5,"humidity":50}', T0 + timedelta(minutes=5)))
    return spark.createDataFrame(rows, SCHEMAS["sensor_messages"])


def _sites(spark):
    return spark.createDataFrame([("s1", "+08:00", 0.0, 0.0)], SCHEMAS["sites"])


def _responses(spark):
    rows = [(i, "s1", T0 + timedelta(minutes=20 * i), 200, f'{{"main":{{"temp":{25 + i % 3},"humidity":80}}}}')
            for i in range(25)]
    return spark.createDataFrame(rows, SCHEMAS["weather_responses"])


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
    return os.path.join(folder, name)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMAS["sensor_messages"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_capture_stream_restart_and_replay(spark):
    msgs, sites, responses = _messages(spark), _sites(spark), _responses(spark)
    climate = hourly_climate_mean(climate_samples(responses), sites)
    expected = hourly_with_climate(hourly_device_mean(valid_readings(msgs), sites), climate)
    root = tempfile.mkdtemp(prefix="capture-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(msgs.where("seq < 30"), landing, "a")
    q = capture.start_capture(_stream(spark, landing), sites, root + "/out", root + "/ckpt")
    q.awaitTermination()
    # more files arrive, including a replay of already-processed seqs, then the job restarts
    _land(msgs.where("seq >= 30"), landing, "b")
    _land(msgs.where("seq < 10"), landing, "c")
    q = capture.start_capture(_stream(spark, landing), sites, root + "/out", root + "/ckpt")
    q.awaitTermination()
    got = capture.stored_hourly(spark, root + "/out", climate)
    assert _same(got, expected)
    # replaying the last micro-batch writes the same partition again and changes nothing
    capture.process_batch(msgs.where("seq < 10"), 2, root + "/out", sites)
    assert _same(capture.stored_hourly(spark, root + "/out", climate), expected)


def test_a_batch_is_dealt_evenly_whatever_its_split(spark):
    # all rows in one of six partitions, as when a file is split smaller than its parts
    batch = spark.range(0, 7200, 1, 6).where("id < 1200")
    held = store.spread(batch).rdd.glom().map(len).collect()
    assert sum(held) == 1200 and max(held) <= 100


def test_every_batch_is_enriched_once(spark, monkeypatch):
    root, folder, folds = tempfile.mkdtemp(), tempfile.mkdtemp(), spark.sparkContext.accumulator(0)
    messages = _messages(spark).where("seq < 60")
    for i in range(3):  # the second and third file repeat the last message of the one before
        _land(messages.where(F.col("seq").between(20 * i - 1, 20 * i + 19)), folder, f"{i}.parquet")

    def counted(rows):
        folds.add(1)
        return fold_site(rows)

    monkeypatch.setattr(enrichment, "fold_site", counted)
    enrichment.start_enrichment(_stream(spark, folder), parse_weather_responses(_responses(spark)), root, f"{root}/_checkpoint").awaitTermination()
    rows = enrichment.stored_rows(spark, root).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(60)) and folds.value == 3
    # the cache lives on between batches: a refresh every 14 minutes, with the sample known by then
    assert [r.refreshed for r in rows] == [i % 2 == 0 for i in range(60)]
    assert [r.climate_temperature for r in rows] == [25 + min(14 * (i // 2) // 20, 24) % 3 for i in range(60)]


def test_late_climate_reaches_stored_hours(spark):
    msgs, sites, responses = _messages(spark), _sites(spark), _responses(spark)
    root = tempfile.mkdtemp(prefix="climate-")
    capture.process_batch(msgs.where("seq < 30"), 0, root, sites)
    early, late = (hourly_climate_mean(climate_samples(r), sites) for r in (responses.where("response_id < 2"), responses))
    device_hours = hourly_device_mean(valid_readings(msgs.where("seq < 30")), sites)
    assert _same(capture.stored_hourly(spark, root, early), hourly_with_climate(device_hours, early))
    assert _same(capture.stored_hourly(spark, root, late), hourly_with_climate(device_hours, late))
    assert not _same(capture.stored_hourly(spark, root, early), capture.stored_hourly(spark, root, late))
    # a batch that comes after the samples keeps every hour and its climate
    capture.process_batch(msgs.where("seq >= 30"), 1, root, sites)
    assert _same(capture.stored_hourly(spark, root, late), hourly_with_climate(hourly_device_mean(valid_readings(msgs), sites), late))


def test_quarantine_stream_exactly_once(spark):
    msgs = _messages(spark)
    root = tempfile.mkdtemp(prefix="quarantine-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(msgs, landing, "a")
    _land(msgs.where("seq >= 55"), landing, "b")
    q = stream_quarantine.start_quarantine(_stream(spark, landing), root + "/sink", root + "/ckpt")
    q.awaitTermination()
    got = stream_quarantine.stored_quarantine(spark, root + "/sink")
    assert _same(got, quarantine(msgs))
    assert got.where(F.col("reason").isNull()).count() == 0


def test_alert_counts_match_a_sequential_count(spark):
    from roomsense.streaming.monitor import with_alert_counts

    # made-up scores: one busy device over several minutes, ties on received_at, null flags, a null device
    rows = []
    for i in range(400):
        dev = "hot" if i % 4 else ("cold" if i % 8 else None)
        t = T0 + timedelta(seconds=(i * 13) // 3)
        flag = None if i % 17 == 0 else (i % 3 == 0)
        rows.append((1000 - i, "s1", dev, t, 0.5, flag, None))
    scored = spark.createDataFrame(
        rows, "seq long, site string, device string, received_at timestamp, score double, is_anomaly boolean, "
              "reason string")
    prior = spark.createDataFrame([("hot", 7)], "device string, alert_count long")
    got = {r["seq"]: r["alert_count"] for r in with_alert_counts(scored.repartition(5), prior).collect()}
    want, run = {}, {}
    for seq, _, dev, t, _, flag, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        run[dev] = run.get(dev, 7 if dev == "hot" else 0) + (1 if flag else 0)
        want[seq] = run[dev]
    assert got == want


def test_batches_without_valid_readings_and_snapshots(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(capture, "SNAPSHOT_EVERY", 2)
    msgs, sites, root = _messages(spark), _sites(spark), str(tmp_path)
    climate = hourly_climate_mean(climate_samples(_responses(spark)), sites)
    capture.process_batch(msgs.where("seq in (60, 61)"), 0, root, sites)
    assert capture.stored_hourly(spark, root, climate).count() == 0
    for i in range(6):
        capture.process_batch(msgs.where(f"seq % 6 = {i}"), i + 1, root, sites)
    capture.process_batch(msgs.where("seq in (60, 61)"), 7, root, sites)
    expected = hourly_with_climate(hourly_device_mean(valid_readings(msgs), sites), climate)
    assert _same(capture.stored_hourly(spark, root, climate), expected)
    newest = capture.newest_snapshot(spark, root)
    assert newest >= 5
    assert not any(f"/hourly/batch={i}/" in name for name in capture.hourly_log(spark, root).inputFiles() for i in range(newest + 1))
    # a snapshot that was not finished does not count, and a batch taken again changes nothing
    os.makedirs(f"{root}/hourly_snapshots/upto=9")
    capture.process_batch(msgs.where("seq % 6 = 5"), 6, root, sites)
    assert _same(capture.stored_hourly(spark, root, climate), expected)


def test_incidents_match_a_sequential_pass(spark):
    # made-up scores with late rows, ties on received_at, unscored readings and runs still open at the end
    rows = []
    for i in range(500):
        flag = None if i % 11 == 0 else (i * i % 7 < 3 or 200 < i < 290)
        rows.append((1000 - i, f"s{i % 3}", "hot" if i % 4 else "cold", T0 + timedelta(seconds=(i * 37 % 500) // 3), i / 500, flag))
    scores = spark.createDataFrame(rows, "seq long, site string, device string, received_at timestamp, score double, is_anomaly boolean")
    expected, running = [], {}
    for seq, site, device, t, score, flag in sorted(rows, key=lambda r: (r[3], r[0])):
        if flag:
            run = running.setdefault(device, [seq, site, device, t, t, 0, score, True])
            run[4:7] = t, run[5] + 1, max(run[6], score)
        elif flag is False and device in running:
            expected.append([*running.pop(device)[:7], False])
    expected += running.values()
    found = [[r.first_seq, r.site, r.device, r.started_at.replace(tzinfo=timezone.utc), r.ended_at.replace(tzinfo=timezone.utc), r.n_readings, r.peak_score, r.is_open]
             for r in incidents(scores.repartition(4)).collect()]
    assert sorted(found) == sorted(expected) and {r[7] for r in expected} == {True, False}


def test_climate_refreshes_follow_the_waiting_rule():
    """Made-up readings of one site against the rule applied reading by reading."""
    rng = np.random.default_rng(4)
    for cached in (None, T0):
        n = 400
        at = pd.Series(pd.Timestamp("2026-03-23") + pd.to_timedelta(np.sort(rng.integers(0, 20_000, n)), unit="s"))
        rows = pd.DataFrame({"seq": range(n), "site": "s1", "device": "d", "received_at": at, "temperature": 20.0, "humidity": 40.0,
                             "r_temperature": rng.normal(size=n), "r_humidity": rng.normal(size=n), "r_is_sample": rng.choice([True, False, None], n),
                             "s_temperature": 1.0 if cached else np.nan, "s_humidity": 2.0 if cached else np.nan,
                             "s_last_success": pd.Timestamp(cached).tz_localize(None) if cached else pd.NaT})
        last, held, expected = rows["s_last_success"][0], rows["s_temperature"][0], []
        for r in rows.itertuples():
            fresh = r.r_is_sample is True and (pd.isna(last) or r.received_at - last > pd.Timedelta(minutes=10))
            last, held = (r.received_at, r.r_temperature) if fresh else (last, held)
            expected.append((held, fresh))
        out = fold_site(rows.sample(frac=1, random_state=1))
        got = out[out["kind"] == "row"]
        assert got["refreshed"].tolist() == [fresh for _, fresh in expected]
        np.testing.assert_array_equal(got["climate_temperature"].to_numpy(float), [value for value, _ in expected])
        state = out[out["kind"] == "state"].iloc[0]
        assert state["last_success"] == last and state["cached_temperature"] == held
