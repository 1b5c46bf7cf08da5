"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from friendwalk.plans import jobs
from friendwalk.plans.reference_sql import all_reference_sql
from friendwalk.streaming import jobs as stream_jobs
from tests.compare import differences, duckdb_rows, spark_rows
from tests.conftest import tables

SQL = all_reference_sql()
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(tables(f))]


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    tables_dir = tables(folder)
    spark_cols, got = spark_rows(job(name)(spark, tables_dir))
    sql_cols, want = duckdb_rows(tables_dir, SQL[name])
    assert spark_cols == sql_cols
    assert differences(want, got) == ""
