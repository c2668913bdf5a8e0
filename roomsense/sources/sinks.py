"""Writers: partitioned tables, per-file CSV exports and a staged partition upsert.

Partitions are replaced with ``partitionOverwriteMode=dynamic`` so a job only
rewrites the months it touched.  An upsert first writes merged rows to a
staging folder (cutting the lineage to the table it is about to overwrite),
then replaces the touched partitions from there, under a lock file that lets
one writer in at a time.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from roomsense.session import scratch_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, CSV (with header) or JSON lines."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w = w.option("header", header)
    w.format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", header: bool = True,
                      one_file_per_partition: bool = False, order: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df``.

    ``one_file_per_partition`` clusters rows by the partition columns first, so
    each partition directory receives exactly one file (used for per-device CSV
    exports; partitions there are one device-month, which is small).  ``order``
    sorts the rows inside each file.
    """
    out = df.repartition(*by) if one_file_per_partition else df
    out = out.sortWithinPartitions(*by, *order) if order else out
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(fmt)
    if fmt == "csv":
        w = w.option("header", header)
    w.save(path)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


@contextlib.contextmanager
def single_writer(spark: SparkSession, table_path: str):
    """Hold ``<table>/_writer.lock`` for the duration; a second writer fails fast."""
    lock, fs = _fs(spark, table_path.rstrip("/") + "/_writer.lock")
    token = uuid.uuid4().hex
    if not fs.createNewFile(lock):
        raise RuntimeError(f"another writer holds {lock.toString()}")
    try:
        yield token
    finally:
        fs.delete(lock, False)


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    Used before overwriting a table that ``df`` was computed from, and to cut
    long lineages; the folder lives on the cluster's shared checkpoint storage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
