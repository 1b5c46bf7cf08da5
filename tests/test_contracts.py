"""Jobs without an exact SQL statement, checked against their stated bounds on real tables."""

from __future__ import annotations

import json
from collections import Counter
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from friendwalk.operators import edges as edge_ops
from friendwalk.plans import jobs
from tests.conftest import tables

SF = tables("sf0.01")


@pytest.fixture(scope="module")
def exact(spark):
    """Exact in-degrees, out-degrees and listed-id count to bound the estimates."""
    accepted = jobs.accepted(spark, SF)
    graph = edge_ops.build_edges(accepted)
    return {
        "in_degree": {r["id"]: r["in_degree"] for r in edge_ops.in_degree(graph).collect()},
        "n_edges": graph.count(),
        "out_degrees": sorted(r["out_degree"] for r in edge_ops.out_degree(accepted).collect()),
        "n_listed": graph.select("dst").distinct().count(),
    }


def test_approx_distinct_listed(spark, exact):
    estimate = jobs.approx_distinct_listed(spark, SF).first()["n_approx"]
    assert abs(estimate - exact["n_listed"]) <= 0.02 * exact["n_listed"]


def test_approx_distinct_ids_per_hour(spark):
    messages = jobs.messages(spark, SF).where(F.col("msg_value").isNotNull())
    truth = {r["hour"]: r["n"] for r in messages.groupBy(F.date_trunc("hour", "msg_ts").alias("hour"))
             .agg(F.count_distinct("msg_value").alias("n")).collect()}
    got = {r["hour"]: r["n_approx"] for r in jobs.approx_distinct_ids_per_hour(spark, SF).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[h] - truth[h]) <= 0.05 * truth[h] for h in truth)


def test_approx_out_degree_quantiles(spark, exact):
    values = exact["out_degrees"]
    n = len(values)
    got = {r["p"]: r["out_degree"] for r in jobs.approx_out_degree_quantiles(spark, SF).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, v in got.items():
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n


def test_approx_hot_listed_ids(spark, exact):
    n_edges, degree = exact["n_edges"], exact["in_degree"]
    got = {r["id"]: r["est_in_degree"] for r in jobs.approx_hot_listed_ids(spark, SF).collect()}
    must = {i for i, d in degree.items() if d >= 0.002 * n_edges}
    assert must <= got.keys()
    assert all(degree[i] >= 0.001 * n_edges for i in got)
    assert all(abs(got[i] - degree[i]) <= 0.0005 * n_edges for i in got)


def test_build_requests(spark):
    rows = jobs.build_requests(spark, SF).collect()
    ids = {r["id"] for r in jobs.decode_ids(spark, SF).collect() if r["id"] != ""}
    assert {r["id"] for r in rows} == ids and len(rows) == len(ids)
    for r in rows:
        assert r["url"] == jobs.FRIEND_LIST_URL + quote(r["id"].encode("utf-8"), safe="-._~")


def test_merge_visited_rules(spark):
    saved = jobs.visited_ids(spark, SF)
    merged = {r["user_id"]: r for r in jobs.merge_visited(spark, SF).collect()}
    found = {r["id"]: r["depth"] for r in jobs.crawl_bfs(spark, SF).collect()}
    old = {}
    for r in saved.collect():
        old.setdefault(r["user_id"], []).append(r)
    next_batch = max(r["batch_id"] for rows in old.values() for r in rows) + 1
    assert merged.keys() == old.keys() | found.keys()
    for uid, row in merged.items():
        depths = [r["depth"] for r in old.get(uid, []) if r["depth"] is not None]
        if uid in found:
            depths.append(found[uid])
        assert row["depth"] == (min(depths) if depths else None)
        if uid in old:
            assert row["batch_id"] == min(r["batch_id"] for r in old[uid])
        else:
            assert row["batch_id"] == next_batch


def test_partition_ids_job(spark):
    spread = jobs.partition_ids(spark, SF)
    assert spread.rdd.getNumPartitions() == 64
    assert spread.count() == spread.distinct().count()


def test_fetch_latency_quantiles(spark):
    fetches = jobs.responses(spark, SF).dropDuplicates(["fetch_id"]).where(
        F.col("status").isNotNull() & F.col("elapsed_ms").isNotNull())
    groups = {}
    for r in fetches.select(F.date_trunc("hour", "fetched_at").alias("hour"), "status", "elapsed_ms").collect():
        groups.setdefault((r["hour"], f"{r['status'] // 100}xx"), []).append(r["elapsed_ms"])
    got = jobs.fetch_latency_quantiles(spark, SF).collect()
    assert {(r["hour"], r["status_class"]) for r in got} == groups.keys()
    for r in got:
        values = sorted(groups[(r["hour"], r["status_class"])])
        n = len(values)
        assert r["n_fetches"] == n
        for p, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos - p * n) for pos in positions) <= max(1.0, 0.01 * n)


def _strict_json(text):
    """Parse strict JSON (no repeated keys, no NaN or Infinity); None when invalid."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
    except ValueError:
        return None


def _as_text(value):
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def _walk(node, under_items, found):
    children = node.items() if isinstance(node, dict) else enumerate(node) if isinstance(node, list) else ()
    for key, child in children:
        if under_items and child is not None:
            found.append(_as_text(child))
        if isinstance(child, (dict, list)):
            _walk(child, isinstance(node, dict) and key == "items", found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_find_items_matches_a_plain_walk(spark, folder):
    tables_dir = tables(folder)
    fetches = (jobs.responses(spark, tables_dir).dropDuplicates(["fetch_id"])
               .where(F.col("status").between(200, 399) & F.col("body").isNotNull()
                      & ~F.col("body").contains("error")).collect())
    expected = []
    for r in fetches:
        parsed = _strict_json(r["body"])
        if parsed is None:
            continue
        found = []
        _walk(parsed, False, found)
        expected += [(r["fetch_id"], r["user_id"], text) for text in found]
    got = [(r["fetch_id"], r["src"], r["dst"]) for r in jobs.find_items(spark, tables_dir).collect()]
    assert Counter(got) == Counter(expected)
