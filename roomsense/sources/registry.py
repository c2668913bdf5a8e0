"""The capture process's device registry: device name to site, number, CSV file and
the readings of an unfinished hour.

On disk it is one JSON object keyed by device, one device per line.  Numbers are assigned per site
in order of each device's first valid reading and never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.time import local_month
from roomsense.sources.sites import with_site_offset

ENTRY = ("struct<site:string, device_number:int, csv_file:string, "
         "hourly:array<struct<temperature:double,humidity:double>>>")
COLUMNS = ["device", "site", "device_number", "csv_file", "hourly"]
HOURLY = "array<struct<temperature:double,humidity:double>>"


def csv_file_name(device_number, month) -> F.Column:
    return F.concat(F.lit("device_"), F.col(device_number).cast("string") if isinstance(device_number, str)
                    else device_number.cast("string"), F.lit("_temperature_data_"), month, F.lit(".csv"))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved registry; a missing path is an empty registry.

    A folder written by ``write_registry`` is read line by line, one device per
    line, so no task holds the whole document.  A single file (as the capture
    process writes it) is parsed as one JSON document.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    empty = spark.createDataFrame([], f"device string, site string, device_number int, csv_file string, hourly {HOURLY}")
    if not fs.exists(hpath):
        return empty
    if fs.getFileStatus(hpath).isDirectory():
        lines = spark.read.text(path).select(F.trim("value").alias("value")).where(~F.col("value").isin("", "{", "}"))
        doc = F.concat(F.lit("{"), F.regexp_replace("value", r"^,", ""), F.lit("}"))
    else:
        lines = spark.read.text(path, wholetext=True)
        doc = F.col("value")
    entries = lines.select(F.explode(F.from_json(doc, f"map<string, {ENTRY}>")).alias("device", "e"))
    return entries.select("device", "e.site", "e.device_number", "e.csv_file", "e.hourly")


def write_registry(registry: DataFrame, path: str) -> None:
    """Save as one JSON object keyed by device (the capture process's file format).

    Each device is one line ``"device":{...}``, comma-led except the first; an
    opening and a closing brace line bracket them.  The lines are range-sorted
    by device, so the part files, concatenated in name order, are one JSON
    object, and every part is written by its own task.
    """
    entry = F.struct("site", "device_number", "csv_file", "hourly")
    pair = F.to_json(F.create_map(F.col("device"), entry))
    inner = F.expr("substring(_pair, 2, length(_pair) - 2)")
    first = registry.agg(F.min("device")).scalar()
    body = (registry.select("device", pair.alias("_pair"))
            .select(F.lit(1).alias("_part"), "device",
                    F.concat(F.when(F.col("device") == first, F.lit("")).otherwise(F.lit(",")), inner).alias("value")))
    spark = registry.sparkSession
    braces = spark.createDataFrame([(0, None, "{"), (2, None, "}")], "_part int, device string, value string")
    (body.unionByName(braces).orderBy("_part", "device").select("value")
     .write.mode("overwrite").text(path))


def first_valid_readings(readings: DataFrame) -> DataFrame:
    """device, site, received_at, seq of each device's first valid reading by (received_at, seq)."""
    first = F.min_by(F.struct("site", "received_at", "seq"), F.struct("received_at", "seq"))
    return readings.groupBy("device").agg(first.alias("_f")).select("device", "_f.*")


def sync_registry(registry: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Registered devices keep their entries (filled in); unseen devices are appended per site.

    Returns device, site, device_number, csv_file, hourly, is_new.
    """
    firsts = with_site_offset(first_valid_readings(readings), sites, "_off") \
        .withColumn("_month", local_month("received_at", "_off"))
    # month for a registered device without readings: the earliest month seen (a scalar subquery)
    fallback = F.coalesce(firsts.agg(F.min("_month")).scalar(), F.lit("1970-01"))
    reg = registry.join(firsts.select("device", "_month"), "device", "left")
    old = reg.select(
        "device", "site", "device_number",
        F.coalesce(F.col("csv_file"), csv_file_name("device_number", F.coalesce(F.col("_month"), fallback)))
        .alias("csv_file"),
        F.coalesce(F.col("hourly"), F.array().cast(HOURLY)).alias("hourly"),
        F.lit(False).alias("is_new"))
    new = firsts.join(registry.select("device"), "device", "left_anti")
    top = registry.groupBy("site").agg(F.max("device_number").alias("_top"))
    w = Window.partitionBy("site").orderBy("received_at", "seq", "device")
    new = (new.join(top, "site", "left")
           .withColumn("device_number", (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("int")))
    new = new.select("device", "site", "device_number", csv_file_name("device_number", F.col("_month")).alias("csv_file"),
                     F.array().cast(HOURLY).alias("hourly"), F.lit(True).alias("is_new"))
    return old.unionByName(new)
