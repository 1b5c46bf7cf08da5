"""The crawl through a service, and ranks, against plain Python."""

from __future__ import annotations

import contextlib
import io
import json
import random
from urllib.parse import unquote

import numpy as np
import pytest

from friendwalk.plans import jobs, live
from friendwalk.session import materialize
from friendwalk.sources.tables import read_table
from friendwalk.streaming import jobs as stream_jobs
from friendwalk.streaming.live import LiveCrawlState, start_live_crawl
from tests.conftest import tables
from tests.test_streaming import message_stream, write_messages


def test_crawl_asks_a_service_once_per_id(spark, workdir):
    rng = random.Random(4)
    friends = {str(k): [str(rng.randrange(60)) for _ in range(2)] for k in range(50)}

    def make_fetcher():
        # A made-up service: ids from 50 on are unknown, those ending in 7 fail in transport.
        def fetch(url):
            user = unquote(url.split("=")[1])
            if user.endswith("7"):
                raise ConnectionError("reset")
            if user not in friends:
                return 404, None
            return 200, json.dumps({"response": {"items": [*friends[user], "", None]}})
        return fetch

    depth, frontier = {"1": 0, "7": 0}, ["1", "7"]
    while frontier:
        found = {f for u in frontier if not u.endswith("7") for f in friends.get(u, [])} - depth.keys()
        depth |= {f: depth[frontier[0]] + 1 for f in found}
        frontier = sorted(found)
    seeds = spark.createDataFrame([("1",), ("7",), ("1",), (None,), ("",)], "id string")
    resolve = live.service_answers(make_fetcher, "http://friends.example/?user=", n_tasks=4)
    whole = live.crawl_with_service(seeds, resolve, f"{workdir}/all")
    rows = whole.collect()
    assert len(rows) == len(depth) and {r["id"]: r["depth"] for r in rows} == depth
    assert all(r["status"] == (None if r["id"].endswith("7") else 200 if r["id"] in friends else 404) for r in rows)
    near = live.crawl_with_service(seeds, resolve, f"{workdir}/near", max_depth=2)
    assert {r["id"] for r in near.collect()} == {k for k, d in depth.items() if d <= 2}

    def never(ids):
        assert ids.isEmpty()
        return ids.selectExpr("id", "0 AS status", "'' AS body", "'' AS failure")

    again = live.crawl_with_service(seeds, never, f"{workdir}/again", saved=whole.drop("depth"))
    assert {r["id"]: r["depth"] for r in again.collect()} == depth


@pytest.mark.parametrize(("mark_seeds", "max_depth"), [(True, None), (False, None), (False, 2), (False, 0)])
def test_crawl_with_service_past_visited_ids(spark, workdir, mark_seeds, max_depth):
    rng = random.Random(8)
    friends = {str(k): [str(rng.randrange(40)) for _ in range(2)] for k in range(40)}
    seeds, visited = {"1", "2"}, {"2", *map(str, range(30, 40))}
    depth, frontier, hop = dict.fromkeys(seeds, 0) if mark_seeds else {}, seeds, 0
    while frontier and hop != max_depth:
        hop += 1
        frontier = {f for u in frontier for f in friends[u]} - depth.keys() - (visited - seeds)
        depth |= dict.fromkeys(frontier, hop)

    answers = spark.createDataFrame(
        [(k, 200, json.dumps({"response": {"items": v}}), None) for k, v in friends.items()], live.ANSWER)
    asked = []

    def resolve(ids):
        asked.extend(r["id"] for r in ids.collect())
        return answers.join(ids, "id", "left_semi")

    table = spark.createDataFrame([(k,) for k in [*visited, None, "", "31"]], "id string")
    for name, saved in (("fresh", None), ("saved", answers.where("id in ('1', '5', '6')"))):
        asked.clear()
        rows = live.crawl_with_service(
            spark.createDataFrame([(k,) for k in seeds], "id string"), resolve, f"{workdir}/{name}", saved=saved,
            max_depth=max_depth, mark_seeds=mark_seeds, visited=table).collect()
        assert sorted((r["id"], r["depth"]) for r in rows) == sorted(depth.items())
        assert all(json.loads(r["body"])["response"]["items"] == friends[r["id"]] for r in rows)
        assert sorted(asked) == sorted((depth.keys() | seeds) - ({"1", "5", "6"} if saved is not None else set()))


def test_replayed_crawl_stays_within_the_graph(spark):
    folder = tables("sf0.001")
    rows = {r["id"]: r for r in jobs.crawl_seeds_live(spark, folder).collect()}
    graph = {r["id"]: r["depth"] for r in jobs.crawl_bfs(spark, folder).collect()}
    assert all(graph[k] <= r["depth"] for k, r in rows.items())
    assert {k for k, d in graph.items() if d == 0 and k} == {k for k, r in rows.items() if r["depth"] == 0}


def test_continuous_crawl_reaches_what_the_bounded_one_does(spark, workdir):
    folder = tables("sf0.001")
    resolve = live.captured_answers(read_table(spark, folder, "friend_responses"), f"{workdir}/captures")
    bounded = live.crawl_with_service(jobs.consumed_ids(spark, folder), resolve, f"{workdir}/bounded").collect()
    rows = stream_jobs.crawl_live(spark, folder).collect()
    assert len(rows) == len(bounded)
    assert {(r["id"], r["status"]) for r in rows} == {(r["id"], r["status"]) for r in bounded}


@pytest.mark.parametrize("mark_seeds", [True, False])
def test_continuous_crawl_resumes_without_asking_again(spark, workdir, mark_seeds):
    # Made-up answers: each id lists the next one, 5 closes the circle to 1, and 9 is unknown.
    def resolve(ids):
        return ids.selectExpr(
            "id", "if(id = '9', 404, 200) AS status",
            """concat('{"response":{"items":[', int(id) % 5 + 1, ']}}') AS body""", "string(null) AS failure")

    src, state = f"{workdir}/topic", LiveCrawlState(f"{workdir}/state")
    for name, ids in (("a", ["3", "3", None, ""]), ("b", ["1", "9"])):
        write_messages(spark, src, [("seed-ids", 0, k, v, k) for k, v in enumerate(ids)], name)
        stream_jobs.run_until_idle(start_live_crawl(message_stream(spark, src), resolve, state.root, mark_seeds=mark_seeds))
    assert sorted(tuple(r) for r in state.reached(spark).collect()) == [
        *((str(k), 200, True) for k in range(1, 6)), ("9", 404, False)]
    emitted = sorted(r["id"] for r in state.emitted(spark).collect())
    assert emitted == (["1", "2", "4", "5"] if mark_seeds else ["1", "2", "3", "4", "5"])


def test_a_hop_of_few_ids_moves_no_saved_bodies(spark, workdir):
    # Made-up bodies of random digits, too many to be broadcast.
    rng = random.Random(1)
    saved = [(n, str(n), 200, f"{rng.getrandbits(9000)}", None, n) for n in range(200)]
    resolve = live.captured_answers(spark.createDataFrame(
        saved, "fetch_id long, user_id string, status int, body string, failure string, fetched_at long"), f"{workdir}/saved", 4)
    ids = materialize(spark.createDataFrame([("7",), ("nobody",)], "id string"), f"{workdir}/ids")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        answers, plan = resolve(ids), io.StringIO()
        assert {tuple(r) for r in answers.collect()} == {("7", 200, saved[7][3], None), ("nobody", 404, None, None)}
        with contextlib.redirect_stdout(plan):
            answers.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    used = plan.getvalue().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in used and "SortMergeJoin" not in used
