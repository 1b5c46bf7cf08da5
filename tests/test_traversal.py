"""Searches over the graph checked against plain Python on small random graphs."""

from __future__ import annotations

import random
from collections import deque

import pytest

from friendwalk.plans import components, traversal


def random_graph(seed: int, n: int = 40, m: int = 70):
    rng = random.Random(seed)
    names = [str(1000 + i) for i in range(n)] + ["007", " 7", "é"]
    edges = {(rng.choice(names), rng.choice(names)) for _ in range(m)}
    # A long thin chain hanging off the graph.
    chain = [f"c{i:02d}" for i in range(12)]
    edges |= {(names[0], chain[0])} | {(a, b) for a, b in zip(chain, chain[1:])}
    seeds = rng.sample(names, 4) + ["never-fetched", names[1]]
    return sorted(edges), seeds


def python_bfs(edges, seeds, mark_seeds=True, visited=(), max_depth=None):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    seeds = set(seeds)
    blocked = set(visited) - seeds
    depth = {s: 0 for s in seeds} if mark_seeds else {}
    queue = deque((s, 0) for s in sorted(seeds))
    expanded = set()
    while queue:
        node, d = queue.popleft()
        if (node, d) in expanded or (max_depth is not None and d >= max_depth):
            continue
        expanded.add((node, d))
        for nxt in adj.get(node, ()):
            if nxt in blocked or nxt in depth:
                continue
            depth[nxt] = d + 1
            queue.append((nxt, d + 1))
    return depth


def edge_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def seed_df(spark, seeds):
    return spark.createDataFrame([(s,) for s in seeds] + [(None,)], "id string")


@pytest.mark.parametrize("graph_seed", [1, 2, 3])
@pytest.mark.parametrize("bucketed, few_ids", [(False, traversal.FEW_IDS), (True, 4)])
def test_bfs_matches_python(spark, workdir, monkeypatch, graph_seed, bucketed, few_ids):
    monkeypatch.setattr(traversal, "FEW_IDS", few_ids)
    edges, seeds = random_graph(graph_seed)
    links = edge_df(spark, edges)
    if bucketed:
        links = traversal.bucket_edges(links, f"{workdir}/edges", n_buckets=70)
    got = traversal.bfs(seed_df(spark, seeds), links, f"{workdir}/bfs", n_buckets=70 if bucketed else None)
    assert {r["id"]: r["depth"] for r in got.collect()} == python_bfs(edges, seeds)

    unmarked = traversal.bfs(seed_df(spark, seeds), links, f"{workdir}/ref", mark_seeds=False)
    assert {r["id"]: r["depth"] for r in unmarked.collect()} == python_bfs(edges, seeds, mark_seeds=False)

    bounded = traversal.bfs(seed_df(spark, seeds), links, f"{workdir}/bounded", max_depth=2)
    assert {r["id"]: r["depth"] for r in bounded.collect()} == python_bfs(edges, seeds, max_depth=2)

    visited = sorted({d for _, d in edges})[::3]
    resumed = traversal.bfs(seed_df(spark, seeds), links, f"{workdir}/resume",
                            visited=spark.createDataFrame([(v,) for v in visited], "id string"))
    assert {r["id"]: r["depth"] for r in resumed.collect()} == python_bfs(edges, seeds, visited=visited)


def test_bfs_origins(spark, workdir):
    edges, seeds = random_graph(7)
    got = traversal.bfs(seed_df(spark, seeds), edge_df(spark, edges), f"{workdir}/bfs", track_origin=True)
    depth = python_bfs(edges, seeds)
    seed_set = set(seeds)
    for row in got.collect():
        if row["depth"] == 0:
            assert row["parent"] is None and row["seed"] == row["id"]
            continue
        parents = sorted(s for s, d in edges if d == row["id"] and depth.get(s) == row["depth"] - 1)
        assert row["parent"] == parents[0]
        nearest = sorted(s for s in seed_set if python_bfs(edges, [s]).get(row["id"]) == row["depth"])
        assert row["seed"] == nearest[0]


def test_bfs_without_seeds(spark, workdir):
    edges, _ = random_graph(1)
    empty = spark.createDataFrame([], "id string")
    assert traversal.bfs(empty, edge_df(spark, edges), f"{workdir}/a").count() == 0
    assert traversal.bfs(empty, edge_df(spark, edges), f"{workdir}/b", mark_seeds=False).count() == 0


def test_connected_components(spark, workdir):
    edges, _ = random_graph(4)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    vertices = {v for e in edges for v in e}
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    got = components.connected_components(edge_df(spark, edges), f"{workdir}/cc")
    assert {r["id"]: r["component"] for r in got.collect()} == expected


def test_resume_crawl_appends_new_ids(spark, workdir):
    import datetime as dt

    edges, seeds = random_graph(2)
    saved_ids = sorted({d for _, d in edges})[::4]
    when = dt.datetime(2026, 3, 9)
    saved = spark.createDataFrame([(v, 3, when, 1) for v in saved_ids],
                                  "user_id string, batch_id bigint, added_at timestamp, depth int")
    saved.write.parquet(f"{workdir}/visited")
    found = traversal.resume_crawl(seed_df(spark, seeds), edge_df(spark, edges), f"{workdir}/visited",
                                   f"{workdir}/bfs", when)
    expected = python_bfs(edges, seeds, visited=saved_ids)
    assert {r["id"]: r["depth"] for r in found.collect()} == expected
    rows = spark.read.parquet(f"{workdir}/visited").collect()
    appended = {r["user_id"]: r["depth"] for r in rows if r["batch_id"] == 4}
    assert appended == {i: d for i, d in expected.items() if d > 0}
    assert len(rows) == len(saved_ids) + len(appended)
