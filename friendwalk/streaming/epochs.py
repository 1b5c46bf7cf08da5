"""Epoch tables: exactly-once outputs of ``foreachBatch`` without deleting files.

A micro-batch can run again after a failure (same epoch id, same input
offsets). An epoch table keeps one folder per epoch, ``epoch=<n>``, and
treats a folder as committed once its ``_SUCCESS`` marker exists:

* ``write(df, epoch)`` does nothing when the epoch is already committed, so
  a replayed batch adds no row twice. When an earlier attempt left an
  uncommitted folder, the new attempt writes beside it under a fresh name
  instead of removing it.
* ``read()`` returns the rows of one committed folder per epoch;
  ``read_latest()`` the rows of the highest committed epoch, for queries in
  complete output mode whose every epoch holds the whole result.

Listing the epoch folders is a metadata call on the driver, proportional to
the number of epochs, never to the number of rows. A long-running stream
calls ``compact(upto)`` now and then: it writes the rows of every epoch up
to ``upto`` as one folder, ``upto=<n>``, and later reads open that folder
plus the epochs after it instead of every epoch since the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "epoch="
_COMPACT = "upto="


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath.suffix("/_SUCCESS")))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) when missing."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


class EpochTable:
    """A folder of per-epoch Parquet outputs with the given schema."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/{_PREFIX}{epoch:012d}"

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """Committed folders by epoch (one per epoch)."""
        fs, hpath = hadoop_fs(spark, self.path)
        if not fs.exists(hpath):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(_PREFIX)):
                continue
            if not fs.exists(status.getPath().suffix("/_SUCCESS")):
                continue
            epoch = int(name[len(_PREFIX):].split(".")[0])
            found.setdefault(epoch, f"{self.path}/{name}")
        return found

    def compacted_folder(self, upto: int) -> str:
        return f"{self.path}/{_COMPACT}{upto:012d}"

    def new_folder(self, spark: SparkSession, target: str) -> str:
        """``target``, or a fresh name beside it when an earlier attempt left it behind."""
        fs, hpath = hadoop_fs(spark, target)
        return f"{target}.{uuid.uuid4().hex[:12]}" if fs.exists(hpath) else target

    def write(self, df: DataFrame, epoch: int) -> bool:
        """Write ``df`` as epoch ``epoch`` unless that epoch is committed; True when written."""
        spark = df.sparkSession
        if epoch in self.committed(spark):
            return False
        df.write.parquet(self.new_folder(spark, self._folder(epoch)))
        return True

    def compactions(self, spark: SparkSession) -> dict[int, str]:
        """Committed compacted folders by the last epoch they hold."""
        fs, hpath = hadoop_fs(spark, self.path)
        if not fs.exists(hpath):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if (status.isDirectory() and name.startswith(_COMPACT)
                    and fs.exists(status.getPath().suffix("/_SUCCESS"))):
                found.setdefault(int(name[len(_COMPACT):].split(".")[0]), f"{self.path}/{name}")
        return found

    def save_compacted(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the rows of every committed epoch up to ``upto`` as one folder."""
        if upto not in self.compactions(spark):
            self.save_compacted(self.read(spark, before=upto + 1), self.new_folder(spark, self.compacted_folder(upto)))

    def folders(self, spark: SparkSession, before: int | None = None) -> tuple[str | None, list[str]]:
        """The compacted folder to start from, if any, and those of the epochs after it."""
        compacted = {u: f for u, f in self.compactions(spark).items() if before is None or u < before}
        start = max(compacted, default=None)
        return compacted.get(start), [f for e, f in sorted(self.committed(spark).items())
                                      if (start is None or e > start) and (before is None or e < before)]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All committed epochs' rows, or those of epochs below ``before``."""
        base, latest = self.folders(spark, before)
        if not base and not latest:
            return spark.createDataFrame([], self.schema)
        # A compacted folder may have subfolders.
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(*([base] if base else []), *latest)

    def unseen(self, rows: DataFrame, before: int) -> DataFrame:
        """The rows whose ``id`` no epoch below ``before`` holds."""
        return rows.join(self.read(rows.sparkSession, before=before).select("id"), "id", "left_anti")

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """The rows of the highest committed epoch (empty when none)."""
        folders = self.committed(spark)
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(folders[max(folders)])
