"""Friend-list payloads: filters, list extraction, outcomes and the any-depth search.

Bodies here are written by hand to cover the shapes a friend-list service
answers with, including broken ones; they are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from friendwalk.operators import edges as edge_ops
from friendwalk.operators import responses as resp
from friendwalk.operators.find_items import find_items
from friendwalk.sources.tables import FRIEND_RESPONSES

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def captures(spark, rows):
    """friend_responses rows from (fetch_id, user_id, status, body) tuples."""
    full = [(fid, uid, f"https://example.invalid/?user={uid}", status, body,
             None if status is not None else "reset", T0 + dt.timedelta(seconds=fid), 1,
             None if status is None else 10)
            for fid, uid, status, body in rows]
    return spark.createDataFrame(full, FRIEND_RESPONSES)


def items_by_fetch(df):
    return {r["fetch_id"]: (None if r["items"] is None else list(r["items"])) for r in df.collect()}


def test_count_and_three_numeric_items(spark):
    # A declared count of 136 with three numeric items: the list is the three ids.
    body = '{"response":{"count":136,"items":[11,22,33]}}'
    lists = resp.accepted_lists(captures(spark, [(1, "u", 200, body)]))
    assert items_by_fetch(lists) == {1: ["11", "22", "33"]}
    numeric = edge_ops.explode_numeric_items(lists)
    assert sorted(r["dst"] for r in numeric.collect()) == [11, 22, 33]
    mismatch = resp.declared_count_mismatch(captures(spark, [(1, "u", 200, body)])).collect()
    assert [(r["declared"], r["n_items"]) for r in mismatch] == [(136, 3)]


ELEMENT_BODY = ('{"response":{"count":5,"items":["7", 7, {"id":5,"first_name":"Zoë","hidden":1},'
                ' null, 123456789012345678901234567890, "007"]}}')


@pytest.mark.parametrize("body, expected", [
    (ELEMENT_BODY, ["7", "7", '{"id":5,"first_name":"Zoë","hidden":1}', None,
                    "123456789012345678901234567890", "007"]),
    (' \n\t{"response":{"items":[1, 2]}}\r\n ', ["1", "2"]),
    ('{"response":{"items":[]}}', []),
    ('{"response":{"items":[1],"items":[2]}}', None),
    ('{"response":{"items":[1]}} trailing', None),
    ("{'response':{'items':[1]}}", None),
    ('{"response":{"items":[1,2', None),
    ('{"response":{"items":{"a":1}}}', None),
    ('{"response":{"count":3}}', None),
    ('{"items":[1,2]}', None),
    ('[{"response":{"items":[1]}}]', None),
    ('{"note":"Error in mirror","response":{"items":[4]}}', ["4"]),
])
def test_extract_items(spark, body, expected):
    got = items_by_fetch(resp.extract_items(captures(spark, [(1, "u", 200, body)])))
    assert got == {1: expected}


def test_extract_items_drops_rejected_and_copies(spark):
    rows = [
        (1, "a", 200, '{"response":{"items":[1]}}'),
        (1, "a", 200, '{"response":{"items":[1]}}'),
        (2, "b", 500, '{"response":{"items":[2]}}'),
        (3, "c", None, None),
        (4, "d", 200, '{"error":{"error_code":6}}'),
        (5, "e", 200, '{"note":"terror","response":{"items":[5]}}'),
        (6, "f", 302, '{"response":{"items":[6]}}'),
        (7, "g", 200, None),
    ]
    got = items_by_fetch(resp.extract_items(captures(spark, rows)))
    assert got == {1: ["1"], 6: ["6"]}


def test_filters_keep_bags(spark):
    rows = [
        (1, "a", 200, '{"response":{"items":[1]}}'),
        (1, "a", 200, '{"response":{"items":[1]}}'),
        (2, "b", 404, "<html>Not found</html>"),
        (3, "c", None, None),
        (4, "d", 200, '{"error":{"msg":"x"}}'),
        (5, "e", 200, '{"note":"terror","response":{"items":[5]}}'),
        (6, "f", 200, '{"note":"Error","response":{"items":[6]}}'),
        (7, "g", 200, '[1, 2]'),
        (8, "h", 200, ""),
        (9, "i", 399, '{"response":{"items":[9]}}'),
    ]
    df = captures(spark, rows)
    assert sorted(r["fetch_id"] for r in resp.filter_status(df).collect()) == [1, 1, 4, 5, 6, 7, 8, 9]
    assert sorted(r["fetch_id"] for r in resp.filter_errors(df).collect()) == [1, 1, 2, 6, 7, 8, 9]
    assert sorted(r["fetch_id"] for r in resp.filter_errors_field(df).collect()) == [1, 1, 5, 6, 9]
    assert resp.filter_status(df).columns == df.columns


def test_response_outcomes_first_reason(spark):
    rows = [
        (1, "a", None, None),
        (2, "b", 503, "Service Unavailable"),
        (3, "c", 200, None),
        (4, "d", 200, ""),
        (5, "e", 200, '{"error":{"error_code":6}}'),
        (6, "f", 200, '{"response":{"items":[1,'),
        (7, "g", 200, '{"response":{"count":2}}'),
        (8, "h", 200, '{"response":{"items":[1, null, "x"]}}'),
        (8, "h", 200, '{"response":{"items":[1, null, "x"]}}'),
    ]
    got = {r["fetch_id"]: (r["outcome"], r["n_items"])
           for r in resp.response_outcomes(captures(spark, rows)).collect()}
    assert got == {1: ("transport", None), 2: ("status", None), 3: ("no_body", None),
                   4: ("no_body", None), 5: ("service_error", None), 6: ("bad_json", None),
                   7: ("no_list", None), 8: ("accepted", 3)}


def test_numeric_items_drop_non_numbers(spark):
    body = '{"response":{"items":[1, "-2", "03", 9223372036854775808, "1.5", {"id":1}, null, "x", 1]}}'
    lists = resp.accepted_lists(captures(spark, [(1, "u", 200, body)]))
    got = sorted(r["dst"] for r in edge_ops.explode_numeric_items(lists).collect())
    assert got == [-2, 1, 1, 3]


def test_declared_count(spark):
    rows = [
        (1, "a", 200, '{"response":{"count":2,"items":[1,2]}}'),
        (2, "b", 200, '{"response":{"count":5,"items":[1,null]}}'),
        (3, "c", 200, '{"response":{"items":[1]}}'),
        (4, "d", 200, '{"response":{"count":"2","items":[1,2]}}'),
        (5, "e", 200, '{"response":{"count":99999999999999999999,"items":[1]}}'),
    ]
    got = {r["fetch_id"]: (r["declared"], r["n_items"])
           for r in resp.declared_count_mismatch(captures(spark, rows)).collect()}
    assert got == {2: (5, 2), 3: (None, 1), 4: (None, 2), 5: (None, 1)}


def test_find_items_any_depth(spark, workdir):
    rows = [
        (1, "a", 200, '{"response":{"items":[1, 2]}}'),
        (2, "b", 200, '{"items":[3], "data":{"items":{"x":4, "y":[5, null]}}}'),
        (3, "c", 200, '{"items":[{"items":[6]}, "7"]}'),
        (4, "d", 200, '[{"deep":[{"items":[8, 8]}]}]'),
        (5, "e", 200, '{"note":"\\"items\\":[9]", "items":7}'),
        (6, "f", 200, '{"items":[1],"items":[2]}'),
        (7, "g", 200, "not json"),
    ]
    bodies = resp.filter_errors(resp.filter_status(captures(spark, rows))).select("fetch_id", "user_id", "body")
    got = sorted((r["fetch_id"], r["dst"]) for r in find_items(bodies, f"{workdir}/walk").collect())
    assert got == sorted([
        (1, "1"), (1, "2"),
        (2, "3"), (2, "4"), (2, "[5,null]"),
        (3, '{"items":[6]}'), (3, "7"), (3, "6"),
        (4, "8"), (4, "8"),
    ])


@pytest.mark.parametrize("body, strict", [
    ('{"a":1} {"b":2}', False),
    ('{"a":1}}', False),
    ('[1] [2]', False),
    ('{"a":1}]', False),
    ("12 13", False),
    ('"a" "b"', False),
    (' {"a":1} ', True),
    ('{"a":"}"}', True),
    ('{"a":"\\"}{"}', True),
    ('"x"', True),
    ("-0.5e3", True),
    ("true", True),
    ('{"a":"' + "x" * 20000 + '"}', True),
])
def test_strict_json_rejects_text_after_the_first_value(spark, body, strict):
    from pyspark.sql import functions as F

    from friendwalk.functions import json_body as jb

    got = spark.createDataFrame([(body,)], "body string").select(jb.is_strict_json(F.col("body"))).first()[0]
    assert got is strict


def test_bodies_are_parsed_once_however_often_lists_are_filtered(spark):
    fetches = captures(spark, [(1, "7", 200, '{"response":{"items":[8,9]}}')])

    def parsers(df):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            df.explain()
        return plan.getvalue().count("from_json(StructField(response")

    once = parsers(resp.with_items(fetches).select("items"))
    assert once and parsers(edge_ops.build_edges(resp.accepted_lists(fetches, unique=False))) == once
