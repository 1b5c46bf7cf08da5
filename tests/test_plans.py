"""Physical plans: pruned scans, pushed filters, no Python on the hot path, no pair explosions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from friendwalk.operators import responses as resp
from friendwalk.plans import jobs, traversal
from tests.conftest import tables

SF = tables("sf0.001")
NO_GO = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "extract_items", "response_outcomes", "in_degree", "mutual_pairs", "one_way_edges",
    "count_new", "flag_new", "new_ids_by_hour", "friend_list_history", "late_messages", "offset_gaps", "lookup_responses",
])
def test_no_python_or_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, SF))
    assert not any(op in text for op in NO_GO), text


def test_lookup_reads_no_bodies(spark):
    text = plan(jobs.lookup_responses(spark, SF))
    scans = [line for line in text.splitlines() if "friend_responses" in line and "ReadSchema" in line]
    assert scans and all("body" not in line for line in scans)


def test_status_filter_reaches_the_scan(spark):
    text = plan(resp.filter_status(jobs.responses(spark, SF)))
    assert "PushedFilters: [IsNotNull(status), GreaterThanOrEqual(status,200), LessThanOrEqual(status,399)]" in text


def test_frontier_reads_only_its_edge_buckets(spark, workdir):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(200)], "src string, dst string")
    laid_out = traversal.bucket_edges(edges, f"{workdir}/edges", n_buckets=16)
    frontier = spark.createDataFrame([("5",), ("77",)], "id string")
    buckets = traversal.frontier_buckets(frontier, 16)
    assert 1 <= len(buckets) <= 2
    pruned = laid_out.where(F.col("bucket").isin(buckets))
    step = frontier.join(pruned, frontier["id"] == pruned["src"])
    assert sorted(r["dst"] for r in step.collect()) == ["6", "78"]
    text = plan(step)
    assert re.search(r"PartitionFilters: \[bucket#\d+ IN \(", text), text
