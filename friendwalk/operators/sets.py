"""Set operations of the crawl: membership tests, first occurrences, pops and spreads.

The visited set is a table; inserting into it, testing membership and
counting successful inserts are joins and aggregations over that table
rather than one remote call per id.

First occurrences are found with a ``min`` over a struct of the ordering
columns grouped by id, not with a window partitioned by id: an id that holds
a large share of all records would otherwise be sorted in one task, while
the aggregation combines it map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.functions.times import utc_hour

from friendwalk.sources.topic import RECORD_KEYS


def filter_unseen(ids: DataFrame, visited: DataFrame, visited_id: str = "user_id") -> DataFrame:
    """Keep ids not equal, as exact text, to any visited id; repeats stay repeated."""
    seen = visited.select(F.col(visited_id).alias("id"))
    return ids.join(seen, "id", "left_anti")


def distinct_ids(ids: DataFrame) -> DataFrame:
    """Each id once."""
    return ids.select("id").distinct()


def first_records(records: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per id, the record key of its first record by ``order``.

    ``records`` has an ``id`` column, the ordering columns and the record key
    columns; the result has one row per id with the key columns of the first
    record (``order`` must break all ties).
    """
    ordering = F.struct(*[F.col(c) for c in order])
    firsts = records.groupBy("id").agg(F.min(ordering).alias("first"))
    return firsts.select("id", *[F.col(f"first.{c}").alias(c) for c in RECORD_KEYS])


def count_new(records: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per topic: n_records, and n_new, the records that first introduced their id.

    This is the number of successful inserts into an initially empty visited
    set when the records are inserted in ``order``.
    """
    totals = records.groupBy("topic_name").agg(F.count(F.lit(1)).alias("n_records"))
    news = first_records(records, order).groupBy("topic_name").agg(F.count(F.lit(1)).alias("n_new"))
    return (totals.join(news, "topic_name", "left")
            .select("topic_name", "n_records", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")))


def new_ids_by_hour(records: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per event-time hour (UTC) and topic: n_records, and n_new, the records that first introduced their id.

    ``order`` must start with ``msg_ts`` and break all ties. The first record
    of each id is found with a map-side combined ``min`` grouped by id, so a
    hot id is never gathered in one task.
    """
    hour = utc_hour(F.col("msg_ts")).alias("hour")
    totals = records.groupBy(hour, "topic_name").agg(F.count(F.lit(1)).alias("n_records"))
    firsts = (records.groupBy("id").agg(F.min(F.struct(*[F.col(c) for c in order])).alias("first"))
              .select(F.col("first.msg_ts").alias("msg_ts"), F.col("first.topic_name").alias("topic_name")))
    news = firsts.groupBy(hour, "topic_name").agg(F.count(F.lit(1)).alias("n_new"))
    return (totals.join(news, ["hour", "topic_name"], "left")
            .select("hour", "topic_name", "n_records",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")))


def flag_new(records: DataFrame, order: tuple[str, ...], visited: DataFrame | None = None,
             visited_id: str = "user_id") -> DataFrame:
    """Every record with ``added``: 1 for the first record of an id not yet visited, else 0.

    The first records (one per id) are joined back on the record key, which
    is unique and evenly spread, so a hot id never lands in one task.
    """
    firsts = first_records(records, order)
    if visited is not None:
        firsts = filter_unseen(firsts, visited, visited_id)
    marks = firsts.select(*RECORD_KEYS, F.lit(1).alias("added"))
    return (records.join(marks, list(RECORD_KEYS), "left")
            .select(*RECORD_KEYS, "id", F.coalesce("added", F.lit(0)).cast("int").alias("added")))


def partition_ids(ids: DataFrame, n: int) -> DataFrame:
    """The distinct ids hash-partitioned into exactly ``n`` partitions, each id in one.

    Bounds how many fetch tasks run at once when a fetch follows. Adaptive
    execution must not coalesce this shuffle, so the partition count is
    fixed with ``repartition`` on the id after the distinct.
    """
    return ids.select("id").distinct().repartition(n, "id")


def pop_ids(ids: DataFrame, n: int = 10) -> DataFrame:
    """Mark a reproducible batch of ``n`` members as popped: id, popped.

    Members are ordered by the lower-case hex MD5 of the id's UTF-8 bytes,
    then by the id; the first ``n`` are popped (all of them when fewer).
    The top-n is a distributed top-k, broadcast back as ``n`` rows.
    """
    members = ids.select("id").distinct()
    digest = F.md5(F.encode(F.col("id"), "UTF-8"))
    popped = (members.orderBy(digest, F.col("id")).limit(n)
              .select("id", F.lit(True).alias("popped")))
    return (members.join(F.broadcast(popped), "id", "left")
            .select("id", F.coalesce("popped", F.lit(False)).alias("popped")))
