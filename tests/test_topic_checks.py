"""Topic and seed checks against plain Python on small made-up records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from friendwalk.operators import topic_checks

SCHEMA = "topic_name string, topic_partition int, msg_offset long, msg_ts timestamp"
START = datetime(2026, 3, 2, 12)


@pytest.fixture(scope="module")
def records():
    """Three partitions with gaps, some late and some repeated records, in no order."""
    rng = random.Random(4)
    rows = []
    for partition in range(3):
        for offset in range(100 * partition, 100 * partition + 80):
            if rng.random() < 0.7:
                late = rng.choice([0, 0, 0, 30, 61, 4000])
                rows.append(("ids", partition, offset, START + timedelta(seconds=offset - late)))
    rows += rows[::9]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket", [7, 1000])
def test_offset_gaps_across_buckets(spark, records, bucket):
    expected = set()
    for partition in range(3):
        offsets = sorted({r[2] for r in records if r[1] == partition})
        expected |= {(partition, a + 1, b - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1}
    got = topic_checks.offset_gaps(spark.createDataFrame(records, SCHEMA), bucket).collect()
    assert len(got) == len(expected)
    assert {(r["topic_partition"], r["gap_start"], r["gap_end"]) for r in got} == expected


@pytest.mark.parametrize("bucket", [7, 1000])
def test_late_messages_across_buckets(spark, records, bucket):
    expected = {}
    for partition in range(3):
        newest = None
        for offset, at in sorted({r[2:] for r in records if r[1] == partition}):
            if newest and newest - at > timedelta(seconds=60):
                expected[partition, offset] = (newest - at) // timedelta(microseconds=1)
            newest = max(newest or at, at)
    got = topic_checks.late_messages(spark.createDataFrame(records, SCHEMA), 60, bucket).collect()
    assert expected and len(got) == len(expected)
    assert {(r["topic_partition"], r["msg_offset"]): r["lateness_us"] for r in got} == expected


def test_seed_verdicts(spark):
    requests = spark.createDataFrame(
        [(1, "7", START), (2, "7", START - timedelta(hours=1)), (3, None, START), (4, " 7", START), (5, "8", START)],
        "request_id long, user_id string, requested_at timestamp")
    fetched = spark.createDataFrame([("7",), ("7",), (" 7",)], "user_id string")
    got = topic_checks.seed_validation(requests, fetched).collect()
    assert sorted((r["request_id"], r["verdict"], r["known"]) for r in got) == [
        (1, "repeat", True), (2, "ok", True), (3, "null", False), (4, "invalid", True), (5, "ok", False)]
