"""Reports on friend edges against plain Python on a small random graph."""

from __future__ import annotations

import random
from datetime import datetime

from friendwalk.operators import edges as edge_ops


def test_mutual_and_one_way_edges(spark):
    rng = random.Random(8)
    edges = {(str(rng.randrange(30)), str(rng.randrange(30))) for _ in range(250)}
    crawled = {str(k) for k in range(0, 30, 2)}
    links = spark.createDataFrame(sorted(edges), "src string, dst string")
    users = spark.createDataFrame([(u,) for u in sorted(crawled)] * 2, "user_id string")

    pairs = [tuple(r) for r in edge_ops.mutual_pairs(links).collect()]
    assert sorted(pairs) == sorted((a, b) for a, b in edges if a < b and (b, a) in edges)
    one_way = [tuple(r) for r in edge_ops.one_way_edges(links, users).collect()]
    assert sorted(one_way) == sorted((a, b) for a, b in edges if a != b and b in crawled and (b, a) not in edges)


def test_dangling_ids_name_the_latest_outcome(spark):
    at = datetime(2026, 3, 2)
    listed = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    outcomes = spark.createDataFrame(
        [(1, "1", at, "status"), (2, "1", at, "transport"), (2, "1", at, "transport"), (3, "2", at, "accepted"),
         (4, "2", at, "status"), (5, "9", at, "status")],
        "fetch_id long, user_id string, fetched_at timestamp, outcome string")
    assert [tuple(r) for r in edge_ops.dangling_ids(listed, outcomes).collect()] == [("1", 2, "transport")]
