"""Graph jobs that shrink their input as they go, against plain Python on random graphs."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from friendwalk.plans import components, traversal


def random_edges(seed, n=60, m=140):
    """Made-up edges: a dense part, a long chain and self edges."""
    rng = random.Random(seed)
    edges = {(f"{rng.randrange(n)}", f"{rng.randrange(n)}") for _ in range(m)}
    return sorted(edges | {("0", "c0")} | {(f"c{k}", f"c{k + 1}") for k in range(8)})


def linked_ids(edges):
    linked = defaultdict(set)
    for a, b in edges:
        linked[a], linked[b]
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    return linked


def searched(edges, seeds, mark_seeds=True, visited=()):
    """Depth, parent and seed per id, level by level."""
    level = {s: (None, s) for s in seeds}
    found = {s: (0, *level[s]) for s in seeds} if mark_seeds else {}
    depth = 0
    while level:
        depth += 1
        steps = defaultdict(list)
        for a, b in edges:
            if a in level and b not in found and (b not in visited or b in seeds):
                steps[b].append((a, level[a][1]))
        level = {b: (min(a for a, _ in s), min(o for _, o in s)) for b, s in steps.items()}
        found |= {b: (depth, *v) for b, v in level.items()}
    return found


CRAWLS = {
    "crawl": {},
    "tree": {"track_origin": True},
    "unmarked seeds": {"mark_seeds": False},
    "resumed": {"visited": ("3", "c5", "1")},
}


@pytest.mark.parametrize("options", CRAWLS.values(), ids=CRAWLS.keys())
def test_search_goes_on_over_the_edges_to_new_ids_only(spark, workdir, monkeypatch, options):
    monkeypatch.setattr(traversal, "FEW_IDS", 5)
    monkeypatch.setattr(traversal, "EBB", 2)
    edges, seeds = random_edges(3), ["1", "2", "nobody"]
    graph = traversal.bucket_edges(spark.createDataFrame(edges, "src string, dst string"), f"{workdir}/edges", 8)
    given = dict(options)
    if "visited" in given:
        given["visited"] = spark.createDataFrame([(v,) for v in given["visited"]], "id string")
    found = traversal.bfs(spark.createDataFrame([(s,) for s in seeds], "id string"), graph, f"{workdir}/bfs",
                          n_buckets=8, **given).collect()
    expected = searched(edges, seeds, options.get("mark_seeds", True), options.get("visited", ()))
    assert {r["id"]: r["depth"] for r in found} == {i: e[0] for i, e in expected.items()}
    assert len(found) == len(expected)
    if options.get("track_origin"):
        assert {r["id"]: (r["depth"], r["parent"], r["seed"]) for r in found} == expected
    left = spark.read.option("recursiveFileLookup", "true").parquet(f"{workdir}/bfs-links")
    assert 0 < left.count() < len(edges) / 2


@pytest.mark.parametrize("options", CRAWLS.values(), ids=CRAWLS.keys())
def test_search_takes_whole_friend_lists(spark, workdir, monkeypatch, options):
    monkeypatch.setattr(traversal, "FEW_IDS", 5)
    monkeypatch.setattr(traversal, "EBB", 2)
    edges, seeds = random_edges(3), ["1", "2", "nobody"]
    lists = defaultdict(list)
    for a, b in edges:
        lists[a] += [b, None, b]
    # Lists fetched twice, the second time cut short, and an empty one.
    rows = [*lists.items(), *((a, listed[:1]) for a, listed in lists.items()), ("2", [])]
    graph = traversal.bucket_edges(spark.createDataFrame(rows, "src string, listed array<string>"), f"{workdir}/lists", 8)
    assert graph.count() == len(rows)
    given = dict(options)
    if "visited" in given:
        given["visited"] = spark.createDataFrame([(v,) for v in given["visited"]], "id string")
    found = traversal.bfs(spark.createDataFrame([(s,) for s in seeds], "id string"), graph, f"{workdir}/bfs",
                          n_buckets=8, **given).collect()
    expected = searched(edges, seeds, options.get("mark_seeds", True), options.get("visited", ()))
    assert sorted((r["id"], r["depth"]) for r in found) == sorted((i, e[0]) for i, e in expected.items())
    if options.get("track_origin"):
        assert {r["id"]: (r["depth"], r["parent"], r["seed"]) for r in found} == expected


def test_components_look_at_few_edges_more_than_once(spark, workdir):
    edges = random_edges(5, m=400) + [(f"p{k}", f"q{k % 3}") for k in range(12)] + [("alone", "alone")]
    linked = linked_ids(edges)
    expected = {}
    for start in sorted(linked):
        todo = [start] if start not in expected else []
        while todo:
            i = todo.pop()
            if i not in expected:
                expected[i] = start
                todo += linked[i]
    found = components.connected_components(spark.createDataFrame(edges, "src string, dst string"), workdir)
    assert {r["id"]: r["component"] for r in found.collect()} == expected
    for part in ("groups", "between"):
        assert spark.read.parquet(f"{workdir}/{part}/round=0").count() < len(linked)
