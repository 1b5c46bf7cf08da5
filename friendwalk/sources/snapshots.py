"""Snapshot tables: tables updated in place without deleting files.

A snapshot table is a folder of numbered snapshots, ``snapshot=000001`` and
so on. An update writes the whole new state as the next snapshot, and a
reader takes the highest snapshot whose write committed (it has the
``_SUCCESS`` marker). No file is ever removed, so a failed update leaves the
previous state readable and a rerun simply writes another snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the committed snapshots under ``path``, ascending."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    numbers = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                numbers.append(int(name[len(_PREFIX):]))
    return sorted(numbers)


def snapshot_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{number:06d}"


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The latest committed snapshot, or None for a table with none."""
    numbers = committed_snapshots(spark, path)
    if not numbers:
        return None
    return spark.read.schema(schema).parquet(snapshot_path(path, numbers[-1]))


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next snapshot of ``path`` and return it read back."""
    spark = df.sparkSession
    numbers = committed_snapshots(spark, path)
    fs, _ = _fs(spark, path)
    number = (numbers[-1] if numbers else 0) + 1
    # Skip numbers left behind by failed writes rather than reuse them.
    while fs.exists(_fs(spark, snapshot_path(path, number))[1]):
        number += 1
    target = snapshot_path(path, number)
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)
