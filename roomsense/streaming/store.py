"""Batch-versioned tables written by micro-batches.

Each micro-batch writes ``<table>/batch=<id>/...``; writing the same batch again
replaces exactly that partition.  Readers see the union of committed batches.

A log of rows that later batches correct is also written as a snapshot now and
then (``<snapshots>/upto=<id>``), which counts as soon as it is complete.
Readers take the newest snapshot and only the batches after it, so what they
read does not grow with the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    parts = ["batch", *(extra_partitions or [])]
    (df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def spread(batch: DataFrame) -> DataFrame:
    """The batch dealt evenly over at least one partition per core.

    A source's own split can leave most partitions without rows, as a file's
    rows stay together.  A batch of many splits gets four partitions for each,
    so what one task holds does not grow with the batch.
    """
    return batch.repartition(max(batch.sparkSession.sparkContext.defaultParallelism, 4 * batch.rdd.getNumPartitions()))


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batches (or those before ``before``); empty when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch long")
    df = spark.read.schema(f"{schema}, batch long").parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """One committed batch, read from its own partition folder (no listing of other batches)."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch={int(batch_id)}")


def numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the folders ``<name>=<n>`` in ``path``, in order."""
    if not exists(spark, path):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [status.getPath().getName() for status in jpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jpath)]
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_r")).select(*keys, "_r.*")


def earliest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min_by(F.struct(*cols), "batch").alias("_r")).select(*keys, "_r.*")


def first_stored(df: DataFrame, key: str) -> DataFrame:
    """The row of each key from its earliest batch, where batches leave out keys that earlier ones stored.

    So keys are unique already, but for null: it equals nothing, and every batch may store one.
    """
    columns = [c for c in df.columns if c != "batch"]
    return df.where(F.col(key).isNotNull()).select(*columns).unionByName(earliest_per_key(df.where(F.col(key).isNull()), [key]).select(*columns))


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch in the newest complete snapshot, of those that end before batch ``before``."""
    ends = [n for n in numbers(spark, path, "upto") if before is None or n < before]
    return next((n for n in reversed(ends) if exists(spark, f"{path}/upto={n}/_SUCCESS")), None)


def read_log(spark: SparkSession, path: str, snapshots: str, schema: str) -> DataFrame:
    """Rows of the log with their ``batch``: the newest snapshot and all batches after it."""
    upto = newest_snapshot(spark, snapshots)
    reader = spark.read.schema(f"{schema}, batch long")
    parts = [] if upto is None else [reader.parquet(f"{snapshots}/upto={upto}")]
    later = [f"{path}/batch={n}" for n in numbers(spark, path, "batch") if upto is None or n > upto]
    if later:
        parts.append(reader.option("basePath", path).parquet(*later))
    if not parts:
        return spark.createDataFrame([], f"{schema}, batch long")
    return reduce(DataFrame.unionByName, parts)


def snapshot_log(spark: SparkSession, path: str, snapshots: str, schema: str, keys: list[str], batch_id: int, every: int) -> None:
    """Store each key's latest row up to ``batch_id``, unless fewer than ``every`` batches came after the last snapshot."""
    upto = newest_snapshot(spark, snapshots)
    if batch_id - (-1 if upto is None else upto) >= every:
        latest_per_key(read_log(spark, path, snapshots, schema), keys).write.mode("overwrite").parquet(f"{snapshots}/upto={batch_id}")
