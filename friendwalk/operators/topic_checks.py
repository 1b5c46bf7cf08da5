"""Checks over the captured id topic and the seed requests.

Per-partition ordered scans (offset gaps, late records) must not put a whole
topic partition into one task: a partition can hold a large share of all
records. They run in two levels instead: an ordered window inside fixed
offset ranges ("buckets"), and a small window over per-bucket summaries that
carries the state across bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendwalk.functions import ids as idf
from friendwalk.sources.topic import decode_ids, unique_records

PARTITION = ("topic_name", "topic_partition")
DEFAULT_BUCKET = 1 << 16


def message_value_quality(messages: DataFrame) -> DataFrame:
    """Records per topic and value kind (null, not_utf8, empty, padded, leading_zero, digits, other)."""
    records = unique_records(messages.select(*PARTITION, "msg_offset", "msg_value"))
    return (records.groupBy("topic_name", idf.value_kind(F.col("msg_value")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def top_message_ids(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids consumed most often (records read twice count once); rank 1..k."""
    records = unique_records(messages.select(*PARTITION, "msg_offset", "msg_value"))
    counts = decode_ids(records).groupBy("id").agg(F.count(F.lit(1)).alias("n_records"))
    top = counts.orderBy(F.col("n_records").desc(), F.col("id").asc()).limit(k)
    ranking = Window.orderBy(F.col("n_records").desc(), F.col("id").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "id", "n_records")


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets and time range."""
    records = unique_records(messages.select(*PARTITION, "msg_offset", "msg_ts"))
    return (records.groupBy(*PARTITION)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
                 F.min("msg_ts").alias("min_ts"), F.max("msg_ts").alias("max_ts"))
            .select(*PARTITION, "n_records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
                    "min_ts", "max_ts"))


def _bucketed(records: DataFrame, bucket: int) -> DataFrame:
    return records.withColumn("bucket", F.floor(F.col("msg_offset") / F.lit(bucket)).cast("bigint"))


def offset_gaps(messages: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Ranges of offsets missing between present offsets of each topic partition."""
    records = _bucketed(unique_records(messages.select(*PARTITION, "msg_offset")), bucket)
    in_bucket = Window.partitionBy(*PARTITION, "bucket").orderBy("msg_offset")
    with_prev = records.withColumn("prev", F.lag("msg_offset").over(in_bucket))
    summaries = records.groupBy(*PARTITION, "bucket").agg(F.max("msg_offset").alias("bucket_max"))
    across = Window.partitionBy(*PARTITION).orderBy("bucket")
    carried = summaries.select(*PARTITION, "bucket",
                               F.lag("bucket_max").over(across).alias("prev_bucket_max"))
    prev = F.coalesce(F.col("prev"), F.col("prev_bucket_max"))
    return (with_prev.join(carried, [*PARTITION, "bucket"])
            .where(prev.isNotNull() & (F.col("msg_offset") > prev + 1))
            .select(*PARTITION, (prev + 1).alias("gap_start"), (F.col("msg_offset") - 1).alias("gap_end")))


def late_messages(messages: DataFrame, allowance_seconds: int = 60,
                  bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Records whose msg_ts is more than ``allowance_seconds`` before the largest msg_ts
    of the earlier offsets of their partition, with the lateness in microseconds."""
    records = _bucketed(unique_records(messages.select(*PARTITION, "msg_offset", "msg_ts")), bucket)
    in_bucket = (Window.partitionBy(*PARTITION, "bucket").orderBy("msg_offset")
                 .rowsBetween(Window.unboundedPreceding, -1))
    with_prev = records.withColumn("prev_max", F.max("msg_ts").over(in_bucket))
    summaries = records.groupBy(*PARTITION, "bucket").agg(F.max("msg_ts").alias("bucket_max"))
    before = (Window.partitionBy(*PARTITION).orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summaries.select(*PARTITION, "bucket", F.max("bucket_max").over(before).alias("carried_max"))
    mark = F.greatest(F.col("prev_max"), F.col("carried_max"))
    lateness = F.unix_micros(mark) - F.unix_micros(F.col("msg_ts"))
    return (with_prev.join(carried, [*PARTITION, "bucket"])
            .withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > allowance_seconds * 1_000_000)
            .select(*PARTITION, "msg_offset", "msg_ts", "lateness_us"))


def seed_validation(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Verdict per seed request (null, invalid, repeat, ok) and whether the id was ever fetched.

    A usable id is 1 to 20 ASCII digits with nothing trimmed; a repeat names
    the same id as an earlier request by requested_at, then request_id.
    """
    valid = idf.is_decimal_id(F.col("user_id"))
    firsts = (requests.where(valid).groupBy("user_id")
              .agg(F.min(F.struct("requested_at", "request_id")).getField("request_id").alias("first_request")))
    fetched = responses.select("user_id").distinct().withColumn("known", F.lit(True))
    verdict = (F.when(F.col("user_id").isNull(), F.lit("null"))
               .when(~valid, F.lit("invalid"))
               .when(F.col("request_id") != F.col("first_request"), F.lit("repeat"))
               .otherwise(F.lit("ok")))
    return (requests.join(firsts, "user_id", "left").join(fetched, "user_id", "left")
            .select("request_id", "user_id", verdict.alias("verdict"),
                    F.coalesce("known", F.lit(False)).alias("known")))
