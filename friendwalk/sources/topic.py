"""Topic records: decoding ids, writing keyless records and merging id inputs.

A topic record has a binary key and value. The crawl drops the key on read
and writes records with no key, carrying the id as UTF-8 text in the value.
Record-shaped rows (``key BINARY, value BINARY``) are what a Kafka source or
sink exchanges; the same shape is written to files when no broker is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendwalk.functions import ids as idf

RECORD_KEYS = ("topic_name", "topic_partition", "msg_offset")


def decode_ids(messages: DataFrame, value: str = "msg_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn records into ids: drop the key, and records whose value is null or not UTF-8.

    The id is the value's text unchanged; the empty value gives the empty id.
    The result is a bag: repeated records give repeated ids.
    """
    text = idf.value_text(F.col(value))
    return messages.select(*keep, text.alias("id")).where(F.col("id").isNotNull())


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of a Kafka source (batch or stream) to the topic-record schema.

    ``spark.read(Stream).format("kafka")`` yields key, value, topic,
    partition, offset, timestamp and timestampType; every operator here reads
    topic_name, topic_partition, msg_offset, msg_key, msg_value, msg_ts and
    ts_type, the columns of a captured topic table.
    """
    return records.select(
        F.col("topic").alias("topic_name"), F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"), F.col("timestamp").alias("msg_ts"),
        F.col("timestampType").alias("ts_type"))


def read_ids(spark: SparkSession, path: str | None = None, fmt: str = "parquet", streaming: bool = False,
             keep: tuple[str, ...] = (), **options) -> DataFrame:
    """Read topic records as ids, in batch or as a stream.

    ``fmt="kafka"`` reads a broker (``options`` carry ``kafka.bootstrap.servers``
    and ``subscribe``; the connector must be on the classpath); any file format
    reads captured records with the explicit record schema from ``path``.
    ``keep`` carries record columns such as the record key along with ``id``.
    """
    from friendwalk.sources.tables import ID_MESSAGES, MAX_FILE_AGE

    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        records = from_kafka(reader.format("kafka").options(**options).load())
    else:
        if streaming:
            options.setdefault("maxFileAge", MAX_FILE_AGE)
        records = reader.schema(ID_MESSAGES).format(fmt).options(**options).load(path)
    return decode_ids(records, keep=keep)


def write_ids(ids: DataFrame, path: str | None = None, fmt: str = "parquet", checkpoint: str | None = None,
              trigger: str | None = None, **options):
    """Write ids as keyless records (null key, UTF-8 id as value).

    A batch DataFrame is appended and nothing is returned; a streaming one
    starts an append query (``checkpoint`` required) and returns it. With
    ``fmt="kafka"``, ``options`` carry the broker and ``topic``.
    """
    records = to_records(ids)
    if not ids.isStreaming:
        writer = records.write.format(fmt).mode("append").options(**options)
        writer.save() if path is None else writer.save(path)
        return None
    writer = (records.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**options))
    if path is not None:
        writer = writer.option("path", path)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def unique_records(messages: DataFrame) -> DataFrame:
    """Collapse records read twice: one row per (topic_name, topic_partition, msg_offset)."""
    return messages.dropDuplicates(list(RECORD_KEYS))


def to_records(ids: DataFrame) -> DataFrame:
    """Keyless records: key null, value the id as UTF-8 bytes."""
    return ids.select(F.lit(None).cast("binary").alias("key"),
                      F.encode(F.col("id"), "UTF-8").alias("value"))


def write_records(ids: DataFrame, path: str, mode: str = "append") -> None:
    """Write ids as keyless records to ``path`` (Parquet files shaped like topic records)."""
    to_records(ids).write.mode(mode).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read keyless records back as ids."""
    records = spark.read.schema("key binary, value binary").parquet(path)
    return decode_ids(records, value="value")


def publish_ids(ids: DataFrame, path: str) -> DataFrame:
    """Append each distinct id once to the record folder at ``path``; return what was added.

    Ids already present in the folder are skipped, so publishing the same
    input again adds nothing. The folder is read first; a new folder holds
    no ids.
    """
    spark = ids.sparkSession
    fresh = ids.select("id").distinct()
    existing = _existing_ids(spark, path)
    if existing is not None:
        fresh = fresh.join(existing, "id", "left_anti")
    write_records(fresh, path)
    return fresh


def _existing_ids(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    # The file listing is fixed when the read is planned, so files appended
    # by this write are not read back by the same job.
    return read_records(spark, path)


def union_id_streams(messages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Both topics' ids plus the seed requests as one bag, with their origin.

    Works on batch or streaming inputs alike (both sides must be the same kind).
    """
    from_topics = decode_ids(messages, keep=("topic_name",)).select(
        "id", F.col("topic_name").alias("origin"))
    from_seeds = seeds.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("id"), F.lit("seed_requests").alias("origin"))
    return from_topics.unionByName(from_seeds)
