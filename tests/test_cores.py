"""Core numbers against peeling one id at a time."""

from __future__ import annotations

import random
from collections import defaultdict

from friendwalk.plans import jobs
from tests.conftest import tables


def peeled(edges):
    """Core numbers by removing the id with the fewest links left, over and over."""
    linked = defaultdict(set)
    for a, b in edges:
        linked[a], linked[b]
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    left, core, k = {v: len(n) for v, n in linked.items()}, {}, 0
    while left:
        v = min(left, key=left.get)
        k = max(k, left.pop(v))
        core[v] = k
        for w in linked[v] & set(left):
            left[w] -= 1
    return core


def test_crawled_graph(spark):
    edges = [(r["src"], r["dst"]) for r in jobs.build_edges(spark, tables("odd")).collect()]
    assert {r["id"]: r["core"] for r in jobs.core_numbers(spark, tables("odd")).collect()} == peeled(edges)
