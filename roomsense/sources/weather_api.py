"""Stored weather API responses to climate samples.

A call with status 200 and a JSON object body yields ``main.temp`` (°C) and
``main.humidity`` (percent) when they are JSON numbers.  Failed calls keep the
body's ``message`` (or ``Unknown error``) so outages can be audited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.sources.messages import json_number_field

_TEXT = "main struct<temp: string, humidity: string>, _corrupt_record string"
_NUM = "main struct<temp: double, humidity: double>"
_OPTS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """response_id, site, polled_at, climate_temperature, climate_humidity, error_message, is_sample."""
    body = F.col("body")
    parsed = responses.select("*", F.inline(F.array(F.struct(
        F.from_json(body, _TEXT, _OPTS).alias("_jt"), F.from_json(body, _NUM).alias("_jn"),
        F.expr("try_parse_json(body)").alias("_jv")))))
    as_text, as_num = F.col("_jt"), F.col("_jn")
    is_object = (body.isNotNull() & F.ltrim(body).startswith("{") & as_text.isNotNull()
                 & as_text["_corrupt_record"].isNull())
    ok = (F.col("status") == 200) & is_object
    _, t_num, _ = json_number_field(as_text["main"]["temp"], as_num["main"]["temp"])
    _, h_num, _ = json_number_field(as_text["main"]["humidity"], as_num["main"]["humidity"])
    msg_is_string = F.expr("schema_of_variant(variant_get(_jv, '$.message')) = 'STRING'")
    message = F.when(is_object & F.coalesce(msg_is_string, F.lit(False)),
                     F.expr("variant_get(_jv, '$.message', 'string')"))
    temp = F.when(ok & t_num, as_num["main"]["temp"])
    hum = F.when(ok & h_num, as_num["main"]["humidity"])
    return (parsed.select(
        "response_id", "site", "polled_at",
        temp.alias("climate_temperature"),
        hum.alias("climate_humidity"),
        F.when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string"))
         .otherwise(F.coalesce(message, F.lit("Unknown error"))).alias("error_message"))
        .withColumn("is_sample", F.col("climate_temperature").isNotNull() & F.col("climate_humidity").isNotNull()))


def climate_samples(responses: DataFrame) -> DataFrame:
    """Only complete samples: response_id, site, polled_at, climate_temperature, climate_humidity."""
    return (parse_weather_responses(responses)
            .where("is_sample")
            .select("response_id", "site", "polled_at", "climate_temperature", "climate_humidity"))
