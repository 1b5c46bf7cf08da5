"""Row comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("id_messages", "friend_responses", "seed_requests", "visited_ids")
_EPOCH = dt.datetime(1970, 1, 1)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    rows = df.select(*cols).collect()
    return list(df.columns), [tuple(_norm(v) for v in row) for row in rows]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = value - _EPOCH
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def differences(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when both bags are equal, else a short report."""
    want, got = Counter(expected), Counter(actual)
    if want == got:
        return ""
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return (f"expected {len(expected)} rows, got {len(actual)}; "
            f"missing {sum((want - got).values())} e.g. {missing}; "
            f"unexpected {sum((got - want).values())} e.g. {extra}")
