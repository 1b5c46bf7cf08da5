"""Set operations, record publishing, request URLs, the fetcher and the visited set."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from friendwalk.functions import ids as idf
from friendwalk.operators import history, sets
from friendwalk.operators.fetch import fetch_responses
from friendwalk.sources import topic
from friendwalk.sources.tables import VISITED_IDS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
ORDER = ("msg_ts", "topic_name", "topic_partition", "msg_offset")


def records(spark, rows):
    """Decoded records: (topic, partition, offset, id, seconds)."""
    return spark.createDataFrame(
        [(t, p, o, i, T0 + dt.timedelta(seconds=s)) for t, p, o, i, s in rows],
        "topic_name string, topic_partition int, msg_offset bigint, id string, msg_ts timestamp")


def test_two_batches_give_two_inserts(spark):
    # Two batches, ["hi"] then ["bye"], into an empty set give two inserts.
    recs = records(spark, [("t", 0, 0, "hi", 0), ("t", 0, 1, "bye", 1)])
    assert [(r["n_records"], r["n_new"]) for r in sets.count_new(recs, ORDER).collect()] == [(2, 2)]
    # Adding an id again is not a new insert.
    again = records(spark, [("t", 0, 0, "hi", 0), ("t", 0, 1, "bye", 1), ("t", 0, 2, "hi", 2)])
    assert [(r["n_records"], r["n_new"]) for r in sets.count_new(again, ORDER).collect()] == [(3, 2)]


def test_flag_new_orders_by_time_then_key(spark):
    recs = records(spark, [("b", 0, 0, "x", 5), ("a", 0, 9, "x", 5), ("a", 0, 1, "y", 9), ("a", 1, 0, "z", 1)])
    visited = spark.createDataFrame([("z", 0, T0, 1)], VISITED_IDS)
    got = {(r["topic_name"], r["msg_offset"]): r["added"]
           for r in sets.flag_new(recs, ORDER, visited=visited).collect()}
    assert got == {("a", 9): 1, ("b", 0): 0, ("a", 1): 1, ("a", 0): 0}


def test_pop_ids_by_md5(spark):
    ids = spark.createDataFrame([(str(i),) for i in range(30)] + [("3",)], "id string")
    got = {r["id"]: r["popped"] for r in sets.pop_ids(ids, 10).collect()}
    expected = sorted((hashlib.md5(str(i).encode()).hexdigest(), str(i)) for i in range(30))[:10]
    assert {i for i, p in got.items() if p} == {i for _, i in expected}
    assert len(got) == 30
    few = spark.createDataFrame([("a",), ("b",)], "id string")
    assert all(r["popped"] for r in sets.pop_ids(few, 10).collect())


def test_partition_ids_exact_count(spark):
    ids = spark.createDataFrame([(str(i % 50),) for i in range(200)], "id string")
    spread = sets.partition_ids(ids, 64)
    assert spread.rdd.getNumPartitions() == 64
    per_part = spread.rdd.glom().map(lambda rows: [r["id"] for r in rows]).collect()
    flat = [i for part in per_part for i in part]
    assert sorted(flat) == sorted(str(i) for i in range(50))


def test_publish_round_trip_is_exact_and_idempotent(spark, workdir):
    # Made-up odd ids as a topic may carry them: padding, a line break, non-ASCII text, the empty id.
    odd = ["7", " 7", "7\n", "", "Zoë", "{\"id\":7}", "٣"]
    ids = spark.createDataFrame([(i,) for i in odd + odd], "id string")
    topic.publish_ids(ids, f"{workdir}/out")
    topic.publish_ids(ids, f"{workdir}/out")
    written = spark.read.parquet(f"{workdir}/out")
    assert written.where(F.col("key").isNotNull()).count() == 0
    back = [r["id"] for r in topic.read_records(spark, f"{workdir}/out").collect()]
    assert sorted(back) == sorted(odd)


@pytest.mark.parametrize("raw, encoded", [
    ("1000123", "1000123"),
    (" 7", "%207"),
    ("7\n", "7%0A"),
    ("a+b", "a%2Bb"),
    ("x*y~z", "x%2Ay~z"),
    ("-._~", "-._~"),
    ("é/?&=", "%C3%A9%2F%3F%26%3D"),
])
def test_percent_encode(spark, raw, encoded):
    got = spark.createDataFrame([(raw,)], "id string").select(idf.percent_encode(F.col("id"))).first()[0]
    assert got == encoded


def test_fetch_turns_failures_into_rows(spark):
    # A made-up service: ids ending in 3 always fail, ids ending in 5 fail once.
    def make_fetcher():
        calls = {}

        def fetch(url):
            user = url.rsplit("=", 1)[1]
            calls[user] = calls.get(user, 0) + 1
            if user.endswith("3") or (user.endswith("5") and calls[user] == 1):
                raise ConnectionError("reset")
            return 200, f'{{"response":{{"items":["{user}"]}}}}'
        return fetch

    requests = spark.createDataFrame([(str(i), f"https://example.invalid/?u={i}") for i in range(20)],
                                     "id string, url string").repartition(4)
    got = {r["id"]: r for r in fetch_responses(requests, make_fetcher, max_retries=1).collect()}
    assert len(got) == 20
    assert got["3"]["status"] is None and got["3"]["body"] is None and "reset" in got["3"]["failure"]
    assert got["5"]["status"] == 200 and got["5"]["failure"] is None
    assert got["7"]["body"] == '{"response":{"items":["7"]}}'


def visited_rows(spark, rows):
    return spark.createDataFrame([(u, b, T0 + dt.timedelta(seconds=s), d) for u, b, s, d in rows], VISITED_IDS)


def test_latest_list_upsert_never_goes_back(spark, workdir):
    schema = "fetch_id bigint, user_id string, items array<string>, fetched_at timestamp"
    newer = spark.createDataFrame([(5, "u", ["1"], T0 + dt.timedelta(hours=2))], schema)
    older = spark.createDataFrame([(9, "u", ["2"], T0)], schema)
    history.upsert_latest_lists(f"{workdir}/lists", newer)
    current = history.upsert_latest_lists(f"{workdir}/lists", older).collect()
    assert [(r["fetch_id"], list(r["items"])) for r in current] == [(5, ["1"])]


def test_read_and_write_ids_as_records(spark, workdir):
    ids = spark.createDataFrame([("1",), (" 2",), ("",)], "id string")
    topic.write_ids(ids, f"{workdir}/records")
    back = spark.read.parquet(f"{workdir}/records")
    assert sorted(r["value"].decode("utf-8") for r in back.collect()) == ["", " 2", "1"]
    assert back.where(F.col("key").isNotNull()).count() == 0
    captured = spark.createDataFrame(
        [("crawl-ids", 0, 0, None, b"7", T0, 0), ("crawl-ids", 0, 1, None, None, T0, 0)],
        "topic_name string, topic_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
        "msg_ts timestamp, ts_type int")
    captured.write.parquet(f"{workdir}/topic")
    assert [r["id"] for r in topic.read_ids(spark, f"{workdir}/topic").collect()] == ["7"]
    stream = topic.read_ids(spark, f"{workdir}/topic", streaming=True)
    query = topic.write_ids(stream, f"{workdir}/out", checkpoint=f"{workdir}/ck")
    query.processAllAvailable()
    query.stop()
    assert [r["value"] for r in spark.read.parquet(f"{workdir}/out").collect()] == [b"7"]


def test_from_kafka_columns(spark):
    kafka = spark.createDataFrame([(None, b"9", "crawl-ids", 3, 42, T0, 0)],
                                  "key binary, value binary, topic string, partition int, offset bigint, "
                                  "timestamp timestamp, timestampType int")
    row = topic.decode_ids(topic.from_kafka(kafka), keep=topic.RECORD_KEYS).first()
    assert (row["topic_name"], row["topic_partition"], row["msg_offset"], row["id"]) == ("crawl-ids", 3, 42, "9")
