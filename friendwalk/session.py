"""Session helpers: the shared work folder and lineage cuts.

Iterative plans (breadth-first search, connected components) and jobs that
write tables need a folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; this module reads that setting and never invents a
machine-local folder. Callers that run without the setting (unit tests, a
laptop) name one with ``SparkContext.setCheckpointDir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingWorkDir(RuntimeError):
    """Raised when neither spark.checkpoint.dir nor a default is available."""


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    A cluster names the folder in ``spark.checkpoint.dir``. Where that is
    unset (unit tests, a laptop), the caller sets one with
    ``SparkContext.setCheckpointDir`` before running jobs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingWorkDir(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/friendwalk/{name}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back.

    This cuts the lineage of iterative plans in one job (no recomputation as
    with a lazy RDD checkpoint) and survives the loss of executors, since the
    result lives in the shared file system rather than in executor memory.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
