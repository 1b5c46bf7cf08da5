"""Streaming jobs: restarts, replayed micro-batches and the feedback crawl."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from friendwalk.sources.tables import ID_MESSAGES, FRIEND_RESPONSES
from friendwalk.streaming import crawl
from friendwalk.streaming import jobs as sj
from friendwalk.streaming.epochs import EpochTable

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def write_messages(spark, folder, rows, name):
    """Append one file of topic records: (topic, partition, offset, value text or None, seconds)."""
    data = [(t, p, o, None if v is None else v.encode("utf-8"), T0 + dt.timedelta(seconds=s), 0)
            for t, p, o, v, s in rows]
    (spark.createDataFrame([(t, p, o, None, v, ts, k) for t, p, o, v, ts, k in data], ID_MESSAGES)
     .coalesce(1).write.parquet(f"{folder}/{name}"))


def message_stream(spark, folder):
    return spark.readStream.schema(ID_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_dedup_stream_survives_restart(spark, workdir):
    src = f"{workdir}/topic"
    write_messages(spark, src, [("crawl-ids", 0, 0, "1", 0), ("crawl-ids", 0, 1, "2", 1),
                                ("crawl-ids", 0, 2, "1", 2), ("crawl-ids", 0, 3, None, 3)], "f1")
    sj.run_until_idle(sj.start_dedup_stream(message_stream(spark, src), f"{workdir}/out", f"{workdir}/ck"))
    write_messages(spark, src, [("seed-ids", 0, 0, "2", 4), ("seed-ids", 0, 1, " 2", 5),
                                ("seed-ids", 0, 2, "", 6)], "f2")
    sj.run_until_idle(sj.start_dedup_stream(message_stream(spark, src), f"{workdir}/out", f"{workdir}/ck"))
    got = sorted(r["id"] for r in spark.read.parquet(f"{workdir}/out").collect())
    assert got == ["", " 2", "1", "2"]


def test_ingest_stream_adds_no_record_twice(spark, workdir):
    src = f"{workdir}/topic"
    first = [("crawl-ids", 0, 0, "10", 0), ("crawl-ids", 0, 1, "x1", 1), ("crawl-ids", 0, 0, "10", 0)]
    write_messages(spark, src, first, "f1")
    args = (f"{workdir}/ids", f"{workdir}/quarantine", f"{workdir}/ck")
    sj.run_until_idle(sj.start_ingest_messages(message_stream(spark, src), *args))
    # The same records read again, one of them much later than the rest.
    write_messages(spark, src, first + [("crawl-ids", 0, 2, "012", -86400)], "f2")
    sj.run_until_idle(sj.start_ingest_messages(message_stream(spark, src), *args))
    ids = EpochTable(args[0], sj.INGESTED_IDS).read(spark)
    assert sorted((r["msg_offset"], r["id"]) for r in ids.collect()) == [(0, "10"), (2, "012")]
    quarantined = EpochTable(args[1], sj.QUARANTINED_RECORDS).read(spark).collect()
    assert [(r["msg_offset"], r["reason"]) for r in quarantined] == [(1, "other")]


def test_epoch_table_skips_committed_epochs(spark, workdir):
    table = EpochTable(f"{workdir}/t", sj.OUTCOMES)
    rows = spark.createDataFrame([(1, "a", 200, "accepted", 2)], sj.OUTCOMES)
    assert table.write(rows, 0)
    assert not table.write(rows, 0)
    assert table.write(rows, 1)
    assert table.read(spark).count() == 2
    assert table.read(spark, before=1).count() == 1
    assert table.read_latest(spark).count() == 1


def test_epoch_table_compaction_keeps_every_row(spark, workdir):
    table = EpochTable(f"{workdir}/t", crawl.ID_SCHEMA)
    for epoch in range(6):
        table.write(spark.createDataFrame([(f"id{epoch}",)], "id string"), epoch)
    table.compact(spark, 3)
    table.compact(spark, 3)

    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(table.read(spark)) == [f"id{e}" for e in range(6)]
    assert ids(table.read(spark, before=5)) == [f"id{e}" for e in range(5)]
    assert ids(table.read(spark, before=3)) == [f"id{e}" for e in range(3)]
    assert ids(table.read(spark, before=4)) == [f"id{e}" for e in range(4)]
    assert len(table.compactions(spark)) == 1


def closure(edges, start, saved):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    emitted, todo = set(), list(start)
    while todo:
        node = todo.pop()
        for nxt in adj.get(node, ()):
            if nxt not in saved and nxt not in emitted:
                emitted.add(nxt)
                todo.append(nxt)
    return emitted


EDGES = [("1", "2"), ("2", "3"), ("3", "4"), ("4", "1"), ("2", "5"), ("5", "6"), ("9", "10"),
         ("10", "11"), ("3", "7"), ("7", "8"), ("8", "2")]


def test_crawl_stream_emits_closure_once_across_restarts(spark, workdir):
    src, state = f"{workdir}/topic", f"{workdir}/crawl"
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    saved = spark.createDataFrame([("7",)], "id string")
    write_messages(spark, src, [("seed-ids", 0, 0, "1", 0), ("seed-ids", 0, 1, "1", 1)], "f1")
    sj.run_until_idle(crawl.start_crawl(message_stream(spark, src), edges, state, visited_ids=saved))
    first = sorted(r["id"] for r in crawl.CrawlState(state).emitted(spark).collect())
    assert first == sorted(closure(EDGES, ["1"], {"7"}))
    # A seed injected later, after a restart from the same state folder.
    write_messages(spark, src, [("seed-ids", 0, 2, "9", 2), ("seed-ids", 0, 3, "1", 3)], "f2")
    sj.run_until_idle(crawl.start_crawl(message_stream(spark, src), edges, state, visited_ids=saved))
    got = [r["id"] for r in crawl.CrawlState(state).emitted(spark).collect()]
    assert sorted(got) == sorted(closure(EDGES, ["1", "9"], {"7"}))
    assert len(got) == len(set(got))


def test_crawl_micro_batch_replay_changes_nothing(spark, workdir):
    state = crawl.CrawlState(f"{workdir}/crawl", n_buckets=4)
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    state.prepare(spark, edges, None)
    batch = spark.createDataFrame([("1",), ("1",)], "id string")
    crawl.crawl_micro_batch(state, batch, 0)
    crawl.crawl_micro_batch(state, batch, 0)
    assert sorted(r["id"] for r in state.emitted(spark).collect()) == ["2"]
    # A failure after the visited set was written but before publishing: the
    # replay publishes exactly what was marked visited.
    state.visited.write(spark.createDataFrame([("3",), ("5",)], "id string"), 2)
    crawl.crawl_micro_batch(state, spark.createDataFrame([("2",)], "id string"), 1)
    assert sorted(r["id"] for r in state.emitted(spark).collect()) == ["2", "3", "5"]
    assert sorted(r["id"] for r in state.visited.read(spark).collect()) == ["2", "3", "5"]


def test_response_outcome_stream_emits_each_fetch_once(spark, workdir):
    src = f"{workdir}/captures"
    rows = [(1, "a", "u", 200, '{"response":{"items":[1]}}', None, T0, 1, 5),
            (2, "b", "u", 500, "oops", None, T0, 1, 5)]
    spark.createDataFrame(rows, FRIEND_RESPONSES).coalesce(1).write.parquet(f"{src}/f1")
    stream = spark.readStream.schema(FRIEND_RESPONSES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    args = (f"{workdir}/outcomes", f"{workdir}/quarantine", f"{workdir}/ck")
    sj.run_until_idle(sj.start_response_outcomes(stream, *args))
    spark.createDataFrame(rows[:1] + [(3, "c", "u", None, None, "reset", T0, 1, None)],
                          FRIEND_RESPONSES).coalesce(1).write.parquet(f"{src}/f2")
    stream = spark.readStream.schema(FRIEND_RESPONSES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    sj.run_until_idle(sj.start_response_outcomes(stream, *args))
    got = sorted((r["fetch_id"], r["outcome"]) for r in EpochTable(args[0], sj.OUTCOMES).read(spark).collect())
    assert got == [(1, "accepted"), (2, "status"), (3, "transport")]
    quarantined = EpochTable(args[1], sj.OUTCOMES).read(spark)
    assert sorted(r["fetch_id"] for r in quarantined.collect()) == [2, 3]


def test_minute_counts_count_late_and_repeated_records(spark, workdir):
    src = f"{workdir}/topic"
    write_messages(spark, src, [("crawl-ids", 0, 0, "1", 0), ("crawl-ids", 0, 1, "1", 10),
                                ("crawl-ids", 0, 2, None, 20)], "f1")
    queries = sj.start_message_counts_by_minute(message_stream(spark, src), f"{workdir}/out", f"{workdir}/ck")
    sj.run_until_idle(*queries)
    write_messages(spark, src, [("crawl-ids", 0, 1, "1", 10), ("crawl-ids", 0, 3, "2", 30),
                                ("crawl-ids", 1, 0, "3", 65)], "f2")
    queries = sj.start_message_counts_by_minute(message_stream(spark, src), f"{workdir}/out", f"{workdir}/ck")
    sj.run_until_idle(*queries)
    got = sj.read_message_counts_by_minute(spark, f"{workdir}/out").orderBy("minute")
    assert [(r["minute"].minute, r["n_records"], r["n_ids"]) for r in
            got.select(F.col("minute"), "n_records", "n_ids").collect()] == [(0, 4, 2), (1, 1, 1)]
