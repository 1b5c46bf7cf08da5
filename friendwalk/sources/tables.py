"""Schemas and readers of the crawl's tables.

Every table is read with an explicit schema, so a file with a drifted type
fails at read time instead of producing silently different results, and no
job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Records of the id topic as a consumer sees them.
ID_MESSAGES = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

# Captured answers of the friend-list service, one row per fetch.
FRIEND_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("failure", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# Ids people or tools asked the crawl to start from.
SEED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

# The visited set saved by a crawl run.
VISITED_IDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("depth", T.IntegerType()),
])

SCHEMAS = {
    "id_messages": ID_MESSAGES,
    "friend_responses": FRIEND_RESPONSES,
    "seed_requests": SEED_REQUESTS,
    "visited_ids": VISITED_IDS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the crawl's tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    A table stored as a single Parquet file (rather than a folder of files)
    is turned into a one-file glob, which the stream source lists like a
    folder; folders are returned unchanged.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


# Age at which a file stream ignores files that turn up late; Spark's own limit of a week would lose them.
MAX_FILE_AGE = "36500d"


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the crawl's tables as a file stream with its explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(tables_dir, name)))
