"""Inputs that once lost or changed data: forked components, sparse buckets, late files, unusual JSON, other time zones."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from friendwalk.functions.times import utc_day, utc_hour
from friendwalk.operators.find_items import find_items
from friendwalk.operators.responses import (declared_count_mismatch, extract_items, filter_errors_field,
                                            response_outcomes)
from friendwalk.plans import components
from friendwalk.sources.tables import FRIEND_RESPONSES, read_table_stream
from friendwalk.streaming import crawl
from friendwalk.streaming import jobs as sj
from tests.test_streaming import message_stream, write_messages

T0 = dt.datetime(2026, 3, 2, 12)


def captures(spark, *bodies):
    return spark.createDataFrame([(k, f"u{k}", "url", 200, b, None, T0, 1, 5) for k, b in enumerate(bodies)],
                                 FRIEND_RESPONSES)


def test_components_of_forks_and_small_sparse_graphs(spark, workdir):
    rng = random.Random(1)
    # Many small graphs in one edge table, each under its own prefix.
    edges = [("x-c", "x-a"), ("x-c", "x-b")]
    for g in range(300):
        n = rng.randrange(3, 12)
        edges += [(f"{g:03}-{rng.randrange(n):02}", f"{g:03}-{rng.randrange(n):02}") for _ in range(n - 1)]
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    found = components.connected_components(spark.createDataFrame(edges, "src string, dst string"), workdir).collect()
    assert len(found) == len(root)
    assert {r["id"]: r["component"] for r in found} == {v: find(v) for v in root}


def test_restarted_crawl_keeps_its_buckets_and_may_find_nothing(spark, workdir):
    edges = spark.createDataFrame([(str(k), str(k + 1)) for k in range(1, 9)], "src string, dst string")
    saved = spark.createDataFrame([(str(k),) for k in range(1, 7)], "id string")
    topic, state = f"{workdir}/topic", f"{workdir}/crawl"
    write_messages(spark, topic, [("seed-ids", 0, 0, "1", 0)], "f1")
    sj.run_until_idle(crawl.start_crawl(message_stream(spark, topic), edges, state, visited_ids=saved, n_buckets=5))
    assert crawl.CrawlState(state).emitted(spark).count() == 0
    write_messages(spark, topic, [("seed-ids", 0, 1, "6", 1)], "f2")
    sj.run_until_idle(crawl.start_crawl(message_stream(spark, topic), edges, state, visited_ids=saved, n_buckets=64))
    assert {r["id"] for r in crawl.CrawlState(state).emitted(spark).collect()} == {"7", "8", "9"}


def test_streams_read_files_with_an_old_date(spark, workdir):
    folder = f"{workdir}/friend_responses.parquet"
    out = f"{workdir}/out"

    def run():
        query = (read_table_stream(spark, workdir, "friend_responses").select("fetch_id").writeStream.format("parquet")
                 .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start(out))
        query.awaitTermination()

    captures(spark, "a").coalesce(1).write.parquet(folder)
    run()
    before = set(os.listdir(folder))
    captures(spark, "b", "c").coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        os.utime(f"{folder}/{name}", (1_000_000_000, 1_000_000_000))
    run()
    assert spark.read.parquet(out).count() == 3


def test_numbers_keep_their_digits(spark, workdir):
    body = ('{"response":{"count":5e0,"items":[1.50, 1e3,12345678901234567890.5,-0.10,"7.0 \\"1.5",'
            '{"a":[2.50,"3.50"],"b 1.0":1E+2}]}}')
    expected = ["1.50", "1e3", "12345678901234567890.5", "-0.10", '7.0 "1.5', '{"a":[2.50,"3.50"],"b 1.0":1E+2}']
    rows = captures(spark, body, '{"response":{"count":2.0,"items":[1,2]}}')
    assert extract_items(rows).where("fetch_id = 0").first()["items"] == expected
    found = [r["dst"] for r in find_items(rows.where("fetch_id = 0"), workdir).collect()]
    assert sorted(found) == sorted(expected)
    assert [(r["fetch_id"], r["declared"]) for r in declared_count_mismatch(rows).collect()] == [(0, 5)]


def test_deep_bodies_keep_their_lists(spark, workdir):
    # Made-up nesting, deeper than Spark's parsers follow.
    nest = lambda n, inner="": "[" * n + inner + "]" * n
    deep = nest(1100, '{"items":[1.50,"a]\\"[",-0],"k":' + nest(900) + "}")
    body = ' {"response":{"count":3,"items":[7, ' + deep + ', "7"]},"mirror":[' + nest(3) + "]} "
    bad = [body[:-2], body.replace("1.50", "1.50,"), body + "1", body.replace('"k"', '"items"'), body.replace("]}]", "}]]"), nest(1500) + "]",
           "]" + nest(1500) + "["]
    rows = captures(spark, body, nest(5000), *bad)
    assert [r["outcome"] for r in response_outcomes(rows).orderBy("fetch_id").collect()] == (
        ["accepted", "no_list"] + ["bad_json"] * len(bad))
    assert extract_items(rows).where("fetch_id = 0").first()["items"] == ["7", deep, "7"]
    assert [r["fetch_id"] for r in filter_errors_field(rows).collect()] == [0]
    assert declared_count_mismatch(rows).count() == 0


def test_items_are_found_below_the_parsers_depth(spark, workdir):
    # Made-up nesting; the inner list lies in the third layer.
    deep = "[" * 850 + '{"items":{"a":[1.0],"b":null,"c":-0}}' + "]" * 850
    found = find_items(captures(spark, '{"x":1,"items":[' + deep + ',"s"]}'), workdir).collect()
    assert sorted(r["dst"] for r in found) == sorted([deep, "s", "[1.0]", "-0"])


def test_a_long_list_cut_short_is_bad_json(spark):
    # Made-up friends.
    friends = ",".join('{"id":%d,"note":"[{"}' % k for k in range(1000))
    whole = '{"response":{"items":[' + friends + "]}}"
    rows = captures(spark, whole, whole[:-3], whole[:-4], '{"response":{"items":[' + "9" * 1500 + "]}}")
    found = response_outcomes(rows).orderBy("fetch_id").collect()
    assert [(r["outcome"], r["n_items"]) for r in found] == [("accepted", 1000), ("bad_json", None), ("bad_json", None), ("accepted", 1)]


def test_a_body_of_many_megabytes_is_read_whole(spark):
    # Made-up ids.
    items = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_700_000)), lambda k: F.lit("1234567890")), ",")
    rows = captures(spark, "").withColumn("body", F.concat(F.lit('{"response":{"items":['), items, F.lit("]}}")))
    assert response_outcomes(rows).first()["n_items"] == 1_700_000


def test_negative_zero_keeps_its_text(spark):
    assert extract_items(captures(spark, '{"response":{"items":[-0,10]}}')).first()["items"] == ["-0", "10"]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_hours_and_days_are_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT timestamp_seconds(1772501400) AS at")  # 2026-03-03 01:30 UTC
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hour, day = rows.select(F.unix_seconds(utc_hour(F.col("at"))), utc_day(F.col("at")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == 1772499600 and day == "2026-03-03"


def test_status_filter_reaches_the_scan_and_bodies_cross_no_shuffle(spark, workdir):
    captures(spark, "{}").write.parquet(f"{workdir}/t")
    plan = extract_items(spark.read.parquet(f"{workdir}/t"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(status,200)" in plan
    exchange = next(line for line in plan.splitlines() if "Exchange" in line)
    above = plan[:plan.index(exchange)]
    assert "body" not in above and "body" not in exchange
