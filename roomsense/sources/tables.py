"""Declared schemas of the stored tables and a reader that enforces them.

Schemas are declared, never inferred, so a reader fails fast on drift and
Spark can prune columns at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sites": "site string, tz_offset string, latitude double, longitude double",
    "sensor_messages": "seq bigint, site string, topic string, payload string, received_at timestamp",
    "weather_responses": "response_id bigint, site string, polled_at timestamp, status int, body string",
    "weather_pages": "page_id bigint, site string, page_date date, fetched_at timestamp, html string",
    "weather_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "device_registry": ("device string, site string, device_number int, csv_file string, "
                        "hourly array<struct<temperature:double,humidity:double>>"),
    "hourly_history": ("row_id bigint, site string, file_name string, time string, "
                       "device_temperature double, device_humidity double, "
                       "climate_temperature double, climate_humidity double"),
    "standby_hours": ("row_id bigint, site string, file_name string, time string, "
                      "device_temperature double, device_humidity double, "
                      "climate_temperature double, climate_humidity double, n_readings int"),
    "heldout_scores": ("score_id bigint, model string, fold int, split string, sample_id bigint, "
                       "label int, score double"),
    "training_history": "run_id bigint, model string, fold int, epoch int, loss double, val_loss double",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
