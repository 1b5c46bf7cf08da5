"""Ingest jobs: load raw records and captures into clean tables, quarantining the rest.

Both jobs append only rows whose key is not in the target table yet, so a
rerun over the same input (or an overlapping one) adds nothing twice, and
nothing is ever deleted. Every rejected row is kept in a quarantine table
with the reason, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.functions import ids as idf
from friendwalk.functions import json_body as jb
from friendwalk.operators import responses as resp
from friendwalk.sources import topic


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``rows`` whose key is not yet in the table at ``path``."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path).select(*keys)
        rows = rows.join(existing, keys, "left_anti")
    rows.write.mode("append").parquet(path)


def split_messages(messages: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of unique records: plain decimal ids vs everything else.

    ``dedup=False`` skips collapsing records read twice, for input that is
    already unique per record key (a deduplicated stream's micro-batch).
    """
    records = messages.select(*topic.RECORD_KEYS, "msg_value", "msg_ts")
    if dedup:
        records = topic.unique_records(records)
    text = idf.value_text(F.col("msg_value"))
    valid = F.coalesce(idf.is_decimal_id(text), F.lit(False))
    clean = records.where(valid).select(*topic.RECORD_KEYS, text.alias("id"), "msg_ts")
    rejected = records.where(~valid).select(
        *topic.RECORD_KEYS, F.col("msg_value").alias("raw_value"),
        idf.value_kind(F.col("msg_value")).alias("reason"), "msg_ts")
    return clean, rejected


def ingest_messages(messages: DataFrame, ids_path: str, quarantine_path: str) -> DataFrame:
    """Append clean ids to ``ids_path`` and invalid records to ``quarantine_path``; return the id table."""
    clean, rejected = split_messages(messages)
    keys = list(topic.RECORD_KEYS)
    append_new(clean, ids_path, keys)
    append_new(rejected, quarantine_path, keys)
    return messages.sparkSession.read.schema(clean.schema).parquet(ids_path)


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(adjacency, quarantine) of unique fetches by outcome."""
    parsed = resp.with_items(resp.unique_fetches(responses))
    outcome = jb.fetch_outcome(F.col("status"), F.col("body"), F.col("valid"), F.col("items"))
    parsed = parsed.withColumn("outcome", outcome)
    lists = parsed.where(F.col("outcome") == "accepted").select("fetch_id", "user_id", "fetched_at", "items")
    rejected = parsed.where(F.col("outcome") != "accepted").select(
        "fetch_id", "user_id", "status", "outcome", "fetched_at")
    return lists, rejected


def ingest_responses(responses: DataFrame, lists_path: str, quarantine_path: str) -> DataFrame:
    """Append accepted lists to ``lists_path`` and other fetches to ``quarantine_path``."""
    lists, rejected = split_responses(responses)
    append_new(lists, lists_path, ["fetch_id"])
    append_new(rejected, quarantine_path, ["fetch_id"])
    return responses.sparkSession.read.schema(lists.schema).parquet(lists_path)
