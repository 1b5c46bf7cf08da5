"""The continuous crawl: discovered ids are fed back to the crawl's own input.

A streaming plan cannot contain a cycle, so the loop is closed through
storage. Under one state folder the crawl keeps:

``frontier/batch-<epoch>/``  ids emitted by a micro-batch, as keyless records
                         (null key, UTF-8 id as value). This is the output
                         topic, and it is also read back as a second input
                         stream, so every emitted id is looked up in turn.
``visited/``             the durable visited set: the ids saved by earlier
                         runs, then the ids each micro-batch emitted, as an
                         epoch table (one committed folder per epoch).
``friends-<n>/``         the friend lookup table (user, friend), written
                         once per state folder, partitioned by one of n hash
                         buckets of the user so a micro-batch reads only the
                         buckets of its ids. A restart takes n from the name.
``checkpoint/``          the streaming checkpoint (source offsets).
``staging/``             records written before they are published.

Micro-batch ``b`` (``foreachBatch``):

1. If ``frontier/batch-<b>`` exists, the batch already committed: do nothing.
2. Unless the visited epoch of ``b`` is committed, compute
   ``new = friends(distinct ids of the batch) - visited(epochs before b)``
   and write it as that visited epoch; then read it back.
3. If ``new`` is not empty, write it as records to a staging folder and
   rename that folder to ``frontier/batch-<b>``. The rename is the commit,
   so the state folder must lie in a file system that renames folders
   atomically (HDFS, a local disk; not a plain object store).

A replayed batch therefore neither emits an id twice nor loses one, and a
restart resumes from the checkpoint. Every ``COMPACT_EVERY`` micro-batches
the visited epochs so far are compacted into one folder, by hash bucket of the
id; a micro-batch reads only the buckets that its ids fall into. Message ids are looked up whether or
not they were visited; they are emitted only when some looked-up id lists
them and they are not visited yet. An empty batch publishes nothing, so the
loop goes idle once a hop finds no new id.

Replays are exact when lookups are deterministic (captured answers). With a
live service, an answer may differ on replay; the visited epoch written by
the failed attempt is then reused as is, so what was marked visited is
exactly what gets published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from friendwalk.operators.visited import add_visited
from friendwalk.plans.traversal import bucket_edges, frontier_buckets
from friendwalk.sources import topic
from friendwalk.sources.tables import MAX_FILE_AGE
from friendwalk.streaming.epochs import ensure_dir, hadoop_fs, is_committed
from friendwalk.streaming.keyed import KeyedEpochTable

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
ID_SCHEMA = T.StructType([T.StructField("id", T.StringType())])
# Micro-batches between compactions of the visited set's epochs.
COMPACT_EVERY = 100
FRIENDS_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])


class CrawlState:
    """Folder layout of one continuous crawl (see the module docstring)."""

    def __init__(self, root: str, n_buckets: int = 64):
        self.root = root.rstrip("/")
        self.n_buckets = n_buckets
        self.frontier = f"{self.root}/frontier"
        self.staging = f"{self.root}/staging"
        self.friends = f"{self.root}/friends-{n_buckets}"
        self.checkpoint = f"{self.root}/checkpoint"
        self.visited = KeyedEpochTable(f"{self.root}/visited", ID_SCHEMA)

    def prepare(self, spark: SparkSession, edges: DataFrame, visited_ids: DataFrame | None) -> None:
        """Write the friend lookup table and the initial visited set, once per state folder."""
        fs, root = hadoop_fs(spark, self.root)
        for status in fs.listStatus(root) if fs.exists(root) else []:
            name = status.getPath().getName()
            if name.startswith("friends-") and is_committed(spark, f"{self.root}/{name}"):
                self.friends, self.n_buckets = f"{self.root}/{name}", int(name.removeprefix("friends-"))
        if not is_committed(spark, self.friends):
            bucket_edges(edges, self.friends, self.n_buckets)
        initial = (visited_ids.select("id").where(F.col("id").isNotNull()).distinct()
                   if visited_ids is not None else spark.createDataFrame([], ID_SCHEMA))
        self.visited.start(initial)
        ensure_dir(spark, self.frontier)
        ensure_dir(spark, self.staging)

    def friends_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FRIENDS_SCHEMA).parquet(self.friends)

    def emitted(self, spark: SparkSession) -> DataFrame:
        """Every id the crawl has emitted, read back from the published records."""
        fs, batches = hadoop_fs(spark, f"{self.frontier}/batch-*")
        if not fs.globStatus(batches):
            return spark.createDataFrame([], ID_SCHEMA)
        records = spark.read.schema(RECORD_SCHEMA).parquet(f"{self.frontier}/batch-*")
        return topic.decode_ids(records, value="value")

    def frontier_stream(self, spark: SparkSession) -> DataFrame:
        """The published records as a stream of ids."""
        records = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(f"{self.frontier}/batch-*")
        return topic.decode_ids(records, value="value")


def publish(spark: SparkSession, state: CrawlState, new: DataFrame, epoch: int) -> None:
    """Make the new ids of a micro-batch visible at once, as keyless records."""
    stage = f"{state.staging}/b={epoch:012d}-{uuid.uuid4().hex[:12]}"
    topic.to_records(new).write.parquet(stage)
    fs, src = hadoop_fs(spark, stage)
    _, dst = hadoop_fs(spark, f"{state.frontier}/batch-{epoch:012d}")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish micro-batch {epoch}")


def crawl_micro_batch(state: CrawlState, batch: DataFrame, epoch: int) -> None:
    """Run one hop for the ids of ``batch`` and publish the new ids (see module docstring)."""
    spark = batch.sparkSession
    fs, published = hadoop_fs(spark, f"{state.frontier}/batch-{epoch:012d}")
    if fs.exists(published):
        return
    ids = batch.select("id").distinct()
    # Only the lookup buckets of this batch's ids are read (a bounded list).
    buckets = frontier_buckets(ids, state.n_buckets)
    friends = state.friends_table(spark).where(F.col("bucket").isin(buckets))
    listed = friends.join(ids, friends["src"] == ids["id"], "left_semi").select(F.col("dst").alias("id"))
    # Visited epoch 0 holds the ids saved before the crawl; micro-batch b writes epoch b + 1.
    new = add_visited(listed, state.visited, epoch + 1)
    if not new.isEmpty():
        publish(spark, state, new, epoch)
    if (epoch + 1) % COMPACT_EVERY == 0:
        state.visited.compact(spark, epoch + 1)


def start_crawl(messages: DataFrame, edges: DataFrame, state_dir: str,
                visited_ids: DataFrame | None = None, trigger: str | None = None,
                n_buckets: int = 64) -> StreamingQuery:
    """Start the continuous crawl.

    messages:    streaming topic records with ``msg_value`` (both topics).
    edges:       ``src, dst`` friend lookup (a batch DataFrame), standing in
                 for the friend-list service.
    state_dir:   the crawl's own folder in a shared file system; restart with
                 the same folder to resume. One writer per folder.
    visited_ids: ``id`` set saved by earlier runs; those ids are never emitted.
    trigger:     processing-time interval such as ``"2 seconds"``; by default
                 micro-batches run back to back.
    """
    spark = messages.sparkSession
    state = CrawlState(state_dir, n_buckets)
    state.prepare(spark, edges, visited_ids)
    ids = topic.decode_ids(messages).select("id").unionByName(state.frontier_stream(spark))
    writer = (ids.writeStream.foreachBatch(lambda batch, epoch: crawl_micro_batch(state, batch, epoch))
              .option("checkpointLocation", state.checkpoint))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
