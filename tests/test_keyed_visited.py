"""The visited set of a continuous crawl is looked up by bucket, and gives the same answers as reading it whole."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from friendwalk.plans.traversal import frontier_buckets
from friendwalk.streaming import crawl
from friendwalk.streaming import jobs as sj
from friendwalk.streaming.keyed import FEW_IDS, KeyedEpochTable
from tests.test_streaming import message_stream, write_messages


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id string")


def read_buckets(df):
    """Buckets whose files a query reads."""
    files = df.select(F.input_file_name()).distinct().collect()
    return {int(m[1]) for r in files if (m := re.search(r"/bucket=(\d+)/", r[0]))}


def test_lookups_read_only_the_buckets_they_touch(spark, workdir):
    table = KeyedEpochTable(f"{workdir}/seen", crawl.ID_SCHEMA, n_buckets=32)
    table.start(ids(spark, map(str, range(5000))))
    asked = ids(spark, ["17", "4711", "new"])
    touched = frontier_buckets(asked, 32)
    assert len(touched) <= 3
    assert read_buckets(table.having(spark, touched, None, before=1)) == set(touched)
    known = table.having(spark, touched, ["17", "4711", "new"], before=1)
    assert sorted(r["id"] for r in known.collect()) == ["17", "4711"]
    assert "EqualTo(id,17)" in known._jdf.queryExecution().executedPlan().toString()
    assert [r["id"] for r in table.unseen(asked, before=1).collect()] == ["new"]


def test_a_crawl_goes_on_after_a_compaction(spark, workdir, monkeypatch):
    monkeypatch.setattr(crawl, "COMPACT_EVERY", 2)
    edges = spark.createDataFrame([(str(k), str((k + 1) % 12)) for k in range(12)], "src string, dst string")
    topic, state = f"{workdir}/topic", f"{workdir}/crawl"
    for part, start in enumerate(["0", "5"]):
        write_messages(spark, topic, [("seed-ids", 0, part, start, part)], f"f{part}")
        sj.run_until_idle(crawl.start_crawl(message_stream(spark, topic), edges, state, visited_ids=ids(spark, ["7"])))
    emitted = [r["id"] for r in crawl.CrawlState(state).emitted(spark).collect()]
    assert sorted(emitted) == sorted({str(k) for k in range(12)} - {"7"} - {str(k) for k in (8, 9, 10, 11, 0)})
