"""Jobs over fetches whose tasks stay small however many fetches there are."""

from __future__ import annotations

import datetime as dt
import json

from friendwalk.operators.responses import lookup_responses
from friendwalk.plans import jobs
from friendwalk.sources.tables import FRIEND_RESPONSES


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_deals_fetches_out_once_by_size(spark, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "FETCHES_PER_TASK", 2)
    at = [dt.datetime(2026, 3, 2, hour) for hour in range(4)]
    # Made-up fetches: "b" leaves the list of "u" and comes back; one fetch was captured twice.
    lists = [["a", "b"], ["a"], ["a", "b"], ["b"]]
    rows = [(k, "u", "url", 200, json.dumps({"response": {"items": lists[k]}}), None, at[k], k + 1, 5) for k in range(4)]
    rows += [rows[1]] + [(k, f"u{k}", "url", 500, None, None, at[0], 1, 5) for k in range(10, 40)]
    spark.createDataFrame(rows, FRIEND_RESPONSES).write.parquet(f"{workdir}/friend_responses.parquet")
    found = jobs.friend_list_history(spark, workdir)
    assert plan_of(found).count("Exchange hashpartitioning") == 1
    assert ", 18)" in plan_of(found)  # 35 captures, two to a task
    assert sorted(tuple(r) for r in found.collect()) == [
        ("u", "a", 0, at[0], at[3]), ("u", "b", 0, at[0], at[1]), ("u", "b", 2, at[2], None)]


def test_lookup_sorts_no_records(spark):
    fetches = spark.createDataFrame([(1, "hot", 200), (2, "hot", 500), (2, "hot", 500), (3, "x", 200)],
                                    "fetch_id long, user_id string, status int")
    records = spark.createDataFrame([(k, "hot" if k % 2 else "none") for k in range(10)], "n int, id string")
    found = lookup_responses(records, fetches)
    assert "ShuffledHashJoin" in plan_of(found)
    assert sorted(tuple(r) for r in found.collect()) == [
        (k, "hot", f, s) for k in range(1, 10, 2) for f, s in ((1, 200), (2, 500))]
