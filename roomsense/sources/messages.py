"""Telemetry envelopes: device from the topic, readings from the JSON payload.

A message is a valid reading when its topic names a device other than the
gateway's ``bridge`` and its payload is a JSON object whose ``temperature``
and ``humidity`` are finite JSON numbers.  Everything else is rejected with
the first reason that applies, so operators can see why data went missing.

The payload is parsed twice with ``from_json``: once with text fields (which
keeps the raw token, so a string can be told from a number) and once with
double fields.  Both are JVM expressions; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.numeric import round2

# Reasons in the order they are tested; the first that applies is reported.
REJECT_REASONS = ("no_device", "bridge", "bad_json", "missing_value", "not_number", "not_finite")

_TEXT_SCHEMA = "temperature string, humidity string, _corrupt_record string"
_NUM_SCHEMA = "temperature double, humidity double"
_JSON_OPTS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}


def topic_device(topic) -> Column:
    """Second ``/``-separated part of the topic, verbatim; null if there is none."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.get(F.split(t, "/", -1), 1)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def json_number_field(text: Column, num: Column) -> tuple[Column, Column, Column]:
    """Classify one field parsed as text and as double.

    Returns (present, is_number, is_finite).  A JSON string such as ``"25"``
    or ``"NaN"`` is not a number; a bare ``NaN`` or an overflowing literal is a
    number that is not finite (the text parse renders it quoted).
    """
    present = text.isNotNull()
    bare_nonfinite = num.isNotNull() & ~_finite(num) & text.startswith('"')
    is_number = num.isNotNull() & (_finite(num) | bare_nonfinite)
    return present, is_number, num.isNotNull() & _finite(num)


def parse_payload(messages: DataFrame) -> DataFrame:
    """Add ``_jt`` (text fields) and ``_jn`` (double fields), each payload parsed exactly once.

    The parses are produced by a one-row ``inline`` generator: later filters on
    derived columns cannot be pushed beneath it, so Catalyst never re-inlines
    ``from_json`` into every predicate that uses its fields.
    """
    payload = F.col("payload")
    both = F.array(F.struct(F.from_json(payload, _TEXT_SCHEMA, _JSON_OPTS).alias("_jt"),
                            F.from_json(payload, _NUM_SCHEMA).alias("_jn")))
    return messages.select("*", F.inline(both))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``device``, ``temperature``, ``humidity`` (rounded) and ``reason`` (null when valid)."""
    parsed = parse_payload(messages)
    as_text, as_num = F.col("_jt"), F.col("_jn")
    is_object = (F.ltrim(F.col("payload")).startswith("{") & as_text.isNotNull()
                 & as_text["_corrupt_record"].isNull())
    t_present, t_number, t_finite = json_number_field(as_text["temperature"], as_num["temperature"])
    h_present, h_number, h_finite = json_number_field(as_text["humidity"], as_num["humidity"])
    device = topic_device("topic")
    reason = (F.when(device.isNull(), "no_device")
              .when(device == "bridge", "bridge")
              .when(~is_object, "bad_json")
              .when(~(t_present & h_present), "missing_value")
              .when(~(t_number & h_number), "not_number")
              .when(~(t_finite & h_finite), "not_finite"))
    return (parsed
            .withColumn("device", device)
            .withColumn("reason", reason)
            .withColumn("temperature", F.when(F.col("reason").isNull(), round2(as_num["temperature"])))
            .withColumn("humidity", F.when(F.col("reason").isNull(), round2(as_num["humidity"])))
            .drop("_jt", "_jn"))


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``.  Replayed copies are identical, so the smallest row is the row;
    the explicit aggregate (partially applied before the shuffle) keeps the choice deterministic."""
    rest = [c for c in df.columns if c != "seq"]
    return df.groupBy("seq").agg(F.min(F.struct(*rest)).alias("_r")).select("seq", *[F.col(f"_r.{c}") for c in rest])


def valid_readings(messages: DataFrame) -> DataFrame:
    """Valid readings (duplicates of a ``seq`` still present): seq, site, device, received_at, temperature, humidity."""
    return (classify_messages(messages)
            .where(F.col("reason").isNull())
            .select("seq", "site", "device", "received_at", "temperature", "humidity"))


def distinct_valid_readings(messages: DataFrame) -> DataFrame:
    """One valid reading per ``seq``; replayed copies are identical, so any copy serves."""
    return one_per_seq(valid_readings(messages))


def quarantine(messages: DataFrame) -> DataFrame:
    """One row per distinct rejected ``seq`` with the first failing reason."""
    return one_per_seq(classify_messages(messages)
                       .where(F.col("reason").isNotNull())
                       .select("seq", "site", "device", "received_at", "reason"))
