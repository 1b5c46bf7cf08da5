"""Fetching friend lists from the outside service, one call per request row.

The fetch runs in ``mapInPandas``: each task builds one client with the
user's factory (which owns authentication and connection settings), calls it
once per request, and closes it when the partition is done. Transport
exceptions become rows with a null status and a ``failure`` text instead of
failing the job; they are retried up to ``max_retries`` times first.

The number of partitions of the input bounds how many calls run at once;
spread the requests with ``operators.sets.partition_ids`` first. The output
calls the service again whenever it is recomputed, so write it to a table
before using it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "id string, url string, status int, body string, failure string"

# A fetcher takes a URL and returns (status, body); it raises on transport errors.
Fetcher = Callable[[str], tuple]


def fetch_responses(requests: DataFrame, make_fetcher: Callable[[], Fetcher],
                    max_retries: int = 2, close: Callable[[Fetcher], None] | None = None) -> DataFrame:
    """Call the service once per request row: id, url, status, body, failure.

    The task function is defined here so that it travels to executors by
    value; ``make_fetcher`` must be importable there or picklable by value.
    """

    def call(fetcher: Fetcher, url: str):
        failure = None
        for _ in range(max_retries + 1):
            try:
                status, body = fetcher(url)
                return int(status), body, None
            except Exception as exc:
                failure = f"{type(exc).__name__}: {exc}"
        return None, None, failure

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetcher = make_fetcher()
        try:
            for batch in batches:
                results = [call(fetcher, url) for url in batch["url"]]
                yield pd.DataFrame({
                    "id": batch["id"],
                    "url": batch["url"],
                    "status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                    "failure": [r[2] for r in results],
                })
        finally:
            if close is not None:
                close(fetcher)

    return requests.select("id", "url").mapInPandas(run, RESPONSE_SCHEMA)
