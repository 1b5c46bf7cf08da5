"""Structured Streaming jobs over the id topic and the captured fetches.

Each ``start_*`` function takes streaming inputs and output folders and
returns the running query; each ``(spark, tables_dir)`` job runs one over
the crawl's tables until the input is consumed, then returns the written
result read back.

Exactly-once output comes from two mechanisms:

* append-only results go to Spark's file sink, whose commit log makes a
  replayed micro-batch invisible;
* results with several outputs, or in complete mode, go through
  ``foreachBatch`` into epoch tables (``streaming.epochs``), which skip an
  epoch that already committed.

Deduplication state never expires (no watermark), because an id or record
seen once must never be emitted again however late it returns. That state
grows with the number of distinct keys, so the jobs use the RocksDB state
store, which keeps it on local disk and in checkpoints rather than on the
JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from friendwalk.operators import edges as edge_ops
from friendwalk.operators import responses as resp
from friendwalk.plans import ingest
from friendwalk.plans.jobs import edge_buckets
from friendwalk.session import scratch_path
from friendwalk.plans.live import captured_answers
from friendwalk.sources import topic
from friendwalk.sources.tables import read_table, read_table_stream
from friendwalk.streaming import crawl, live
from friendwalk.streaming.epochs import EpochTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Switch new streaming queries to the RocksDB state store unless one was chosen."""
    if spark.conf.get(_PROVIDER_KEY, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_until_idle(*queries: StreamingQuery) -> None:
    """Process everything available to each query, then stop it."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _for_each_batch(df: DataFrame, handler, checkpoint: str, trigger: str | None,
                    mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------- operators

def dedup_ids(ids: DataFrame) -> DataFrame:
    """Each id once across micro-batches and restarts (state kept in the checkpoint)."""
    return ids.select("id").dropDuplicates(["id"])


# ---------------------------------------------------------------- queries

def start_dedup_stream(messages: DataFrame, out_path: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Append each distinct consumed id once to the Parquet folder ``out_path``."""
    return _file_sink(dedup_ids(topic.decode_ids(messages.select("msg_value"))), out_path, checkpoint, trigger)


def start_lookup_responses(messages: DataFrame, responses: DataFrame, out_path: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Stream-static join of each arriving record to the captured fetches of its id."""
    records = topic.decode_ids(messages, keep=topic.RECORD_KEYS)
    joined = resp.lookup_responses(records, responses).select(
        *topic.RECORD_KEYS, "id", "fetch_id", "status")
    return _file_sink(joined, out_path, checkpoint, trigger)


INGESTED_IDS = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])
QUARANTINED_RECORDS = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("raw_value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])


def start_ingest_messages(messages: DataFrame, ids_path: str, quarantine_path: str, checkpoint: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Append clean ids and quarantined records as records arrive.

    Records read twice are dropped by streaming deduplication on the record
    key; no watermark, so no record is dropped for arriving late.
    """
    records = topic.unique_records(messages.select(*topic.RECORD_KEYS, "msg_value", "msg_ts"))
    ids_table = EpochTable(ids_path, INGESTED_IDS)
    quarantine = EpochTable(quarantine_path, QUARANTINED_RECORDS)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            clean, rejected = ingest.split_messages(batch, dedup=False)
            ids_table.write(clean, epoch)
            quarantine.write(rejected, epoch)
        finally:
            batch.unpersist()

    return _for_each_batch(records, handle, checkpoint, trigger)


OUTCOMES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("n_items", T.IntegerType()),
])


def start_response_outcomes(responses: DataFrame, outcomes_path: str, quarantine_path: str,
                            checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Classify each fetch once as its capture arrives; rejected fetches also go to quarantine."""
    classified = resp.response_outcomes(responses)
    outcomes = EpochTable(outcomes_path, OUTCOMES)
    quarantine = EpochTable(quarantine_path, OUTCOMES)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            outcomes.write(batch, epoch)
            quarantine.write(batch.where(F.col("outcome") != "accepted"), epoch)
        finally:
            batch.unpersist()

    return _for_each_batch(classified, handle, checkpoint, trigger)


MINUTE_RECORDS = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("n", T.LongType()),
])


def start_message_counts_by_minute(messages: DataFrame, out_path: str, checkpoint: str,
                                   trigger: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Two complete-mode counts per (topic, minute): records, and distinct non-null values.

    Records are deduplicated on their key and values on (topic, minute,
    value) before counting, so both counts survive repeated rows in later
    micro-batches. Each epoch writes the whole (small) count table; the
    latest committed epoch is the current result.
    """
    minute = F.date_trunc("minute", "msg_ts").alias("minute")
    records = (topic.unique_records(messages.select(*topic.RECORD_KEYS, "msg_ts"))
               .groupBy("topic_name", minute).agg(F.count(F.lit(1)).alias("n")))
    values = (messages.where(F.col("msg_value").isNotNull())
              .select("topic_name", minute, "msg_value")
              .dropDuplicates(["topic_name", "minute", "msg_value"])
              .groupBy("topic_name", "minute").agg(F.count(F.lit(1)).alias("n")))
    record_counts = EpochTable(f"{out_path}/records", MINUTE_RECORDS)
    id_counts = EpochTable(f"{out_path}/ids", MINUTE_RECORDS)
    return (
        _for_each_batch(records, lambda b, e: record_counts.write(b, e), f"{checkpoint}/records",
                        trigger, mode="complete"),
        _for_each_batch(values, lambda b, e: id_counts.write(b, e), f"{checkpoint}/ids",
                        trigger, mode="complete"),
    )


def read_message_counts_by_minute(spark: SparkSession, out_path: str) -> DataFrame:
    """Join the latest record and id counts: topic_name, minute, n_records, n_ids."""
    records = EpochTable(f"{out_path}/records", MINUTE_RECORDS).read_latest(spark)
    ids = EpochTable(f"{out_path}/ids", MINUTE_RECORDS).read_latest(spark)
    return (records.withColumnRenamed("n", "n_records")
            .join(ids.withColumnRenamed("n", "n_ids"), ["topic_name", "minute"], "left")
            .select("topic_name", "minute", "n_records",
                    F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids")))


# ---------------------------------------------------------------- table jobs

def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "id_messages")


def dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumed id once, by a streaming dedup over the topic records."""
    use_rocksdb_state(spark)
    root = scratch_path(spark, "dedup-stream")
    run_until_idle(start_dedup_stream(_messages_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving record joined to the captured fetches of its id."""
    root = scratch_path(spark, "stream-lookup")
    run_until_idle(start_lookup_responses(_messages_stream(spark, tables_dir),
                                          read_table(spark, tables_dir, "friend_responses"),
                                          f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean id table built from the topic as a stream; invalid records quarantined."""
    use_rocksdb_state(spark)
    root = scratch_path(spark, "stream-ingest")
    run_until_idle(start_ingest_messages(_messages_stream(spark, tables_dir), f"{root}/ids",
                                         f"{root}/quarantine", f"{root}/checkpoint"))
    return EpochTable(f"{root}/ids", INGESTED_IDS).read(spark)


def stream_response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes classified as captures arrive, each fetch once."""
    use_rocksdb_state(spark)
    root = scratch_path(spark, "stream-outcomes")
    stream = read_table_stream(spark, tables_dir, "friend_responses")
    run_until_idle(start_response_outcomes(stream, f"{root}/outcomes", f"{root}/quarantine",
                                           f"{root}/checkpoint"))
    return EpochTable(f"{root}/outcomes", OUTCOMES).read(spark)


def stream_message_counts_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct ids per topic and event-time minute, from the topic as a stream."""
    use_rocksdb_state(spark)
    root = scratch_path(spark, "stream-minute-counts")
    run_until_idle(*start_message_counts_by_minute(_messages_stream(spark, tables_dir), f"{root}/out",
                                                   f"{root}/checkpoint"))
    return read_message_counts_by_minute(spark, f"{root}/out")


def crawl_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous crawl over the topic, with captured fetches as the friend-list service.

    Runs until a hop finds no new id, then returns every emitted id, read
    back from the published keyless records.
    """
    root = scratch_path(spark, "crawl-stream")
    graph = edge_ops.build_edges(resp.accepted_lists(read_table(spark, tables_dir, "friend_responses")))
    saved = read_table(spark, tables_dir, "visited_ids").select(F.col("user_id").alias("id"))
    query = crawl.start_crawl(_messages_stream(spark, tables_dir), graph, root, visited_ids=saved,
                              n_buckets=edge_buckets(spark))
    run_until_idle(query)
    return crawl.CrawlState(root).emitted(spark)


def crawl_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous crawl that asks the friend-list service for each id, here replayed from its captured answers.

    Returns every id asked, the status of its answer, and whether a friend list names it.
    """
    root = scratch_path(spark, "crawl-live")
    resolve = captured_answers(read_table(spark, tables_dir, "friend_responses"), f"{root}-captures")
    run_until_idle(live.start_live_crawl(_messages_stream(spark, tables_dir), resolve, root))
    return live.LiveCrawlState(root).reached(spark)
