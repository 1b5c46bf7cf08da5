"""Epoch tables that are asked for few ids at a time.

A long crawl knows far more ids than a micro-batch brings. The rows of such a
table lie in folders by hash bucket of ``id``, sorted, with a Parquet Bloom
filter on ``id`` in every file. Looking ids up reads only the buckets they fall
into, and for a few ids only the files whose filter may hold one of them.

Only the first rows and compacted epochs are laid out like this. The latest
epochs, up to the next compaction, stay as they were written: they are small,
and a folder per bucket for each would mean many tiny files.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from friendwalk.plans.traversal import DEFAULT_BUCKETS, id_bucket, write_observed
from friendwalk.streaming.epochs import EpochTable

FEW_IDS = 100  # as many ids may travel to the driver and into a filter of the scan


class KeyedEpochTable(EpochTable):
    """An epoch table with a column ``id``, laid out by bucket of the id."""

    def __init__(self, path: str, schema: T.StructType, n_buckets: int = DEFAULT_BUCKETS):
        super().__init__(path, schema)
        self.n_buckets = n_buckets

    def save_compacted(self, rows: DataFrame, path: str) -> None:
        (rows.withColumn("bucket", id_bucket(F.col("id"), self.n_buckets)).hint("rebalance", "bucket")
         .sortWithinPartitions("bucket", "id").write.partitionBy("bucket")
         .option("parquet.bloom.filter.enabled#id", "true").parquet(path))

    def start(self, rows: DataFrame, epoch: int = 0) -> None:
        """Write the rows known before the first micro-batch, unless a compacted folder exists."""
        if not self.compactions(rows.sparkSession):
            self.save_compacted(rows, self.new_folder(rows.sparkSession, self.compacted_folder(epoch)))

    def having(self, spark: SparkSession, buckets: list[int], ids: list[str] | None, before: int) -> DataFrame:
        """The ids of epochs below ``before`` that may be among those asked for.

        ``buckets`` are the buckets they fall into; ``ids`` names them when they are few.
        """
        base, latest = self.folders(spark, before)
        parts = []
        if base:
            schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
            parts.append(spark.read.schema(schema).parquet(base).where(F.col("bucket").isin(buckets)))
        if latest:
            parts.append(spark.read.schema(self.schema).parquet(*latest))
        if not parts:
            return spark.createDataFrame([], "id string")
        found = reduce(DataFrame.unionByName, [p.select("id") for p in parts])
        # Single comparisons reach the files' Bloom filters; a long list would not.
        return found.where(reduce(or_, [F.col("id") == i for i in ids])) if ids else found

    def unseen(self, rows: DataFrame, before: int) -> DataFrame:
        """The rows whose id no epoch below ``before`` holds. They are written first, to learn their buckets."""
        spark = rows.sparkSession
        path = f"{self.path}-asked/{before:012d}-{uuid.uuid4().hex[:12]}"
        asked = rows.withColumn("bucket", id_bucket(F.col("id"), self.n_buckets))
        n, buckets = write_observed(asked, path, self.n_buckets)
        saved = spark.read.schema(asked.schema).parquet(path).drop("bucket")
        ids = [r["id"] for r in saved.select("id").collect()] if n <= FEW_IDS else None
        return saved.join(self.having(spark, buckets, ids, before), "id", "left_anti")
