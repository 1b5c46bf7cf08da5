"""Approximate reports for sizing and monitoring a crawl.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary of ``percentile_approx``; both are mergeable
partial aggregates, so each task keeps a fixed-size sketch and no id is
shuffled. Hub detection needs no sketch: edges are distinct pairs, so the
in-degree is a per-id count that map-side combining already shrinks to one
row per id and task, the same traffic a heavy-hitter sketch would send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.functions.times import utc_hour

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(ids: DataFrame, column: str = "id", rsd: float = 0.005) -> DataFrame:
    """One row: n_approx, the estimated number of distinct values of ``column``."""
    return ids.agg(F.approx_count_distinct(column, rsd).cast("double").alias("n_approx"))


def approx_distinct_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null record values per event-time hour (UTC)."""
    records = messages.where(F.col("msg_value").isNotNull())
    return (records.groupBy(utc_hour(F.col("msg_ts")).alias("hour"))
            .agg(F.approx_count_distinct("msg_value", rsd).cast("double").alias("n_approx")))


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column``: one row per p, the value and p.

    ``accuracy`` bounds the rank error to about n / accuracy.
    """
    q = values.agg(F.percentile_approx(column, list(quantiles), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in quantiles]).alias("p"), F.col("q").alias("v"))
    return (q.select(F.explode(pairs).alias("pv"))
            .select(F.col("pv.p").cast("double").alias("p"), F.col("pv.v").cast("bigint").alias(column)))


def hot_listed_ids(degrees: DataFrame, n_edges: int, share: float = 0.0015) -> DataFrame:
    """Ids whose in-degree is at least ``share`` of all edges, with their in-degree."""
    return (degrees.where(F.col("in_degree") >= F.lit(share * n_edges))
            .select("id", F.col("in_degree").cast("bigint").alias("est_in_degree")))


LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def latency_quantiles_by_hour(fetches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate request-duration percentiles per fetch hour (UTC) and HTTP status class.

    ``fetches`` has one row per fetch with status, elapsed_ms and fetched_at.
    Transport failures (no status, no duration) are left out. The status
    class is the hundreds digit followed by ``xx`` (``2xx``, ``5xx``). The
    percentile sketches are partial aggregates, so no group's durations are
    ever gathered in one task.
    """
    timed = fetches.where(F.col("status").isNotNull() & F.col("elapsed_ms").isNotNull())
    status_class = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    q = F.percentile_approx("elapsed_ms", list(LATENCY_QUANTILES), accuracy)
    return (timed.groupBy(utc_hour(F.col("fetched_at")).alias("hour"), status_class.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("n_fetches"), q.alias("q"))
            .select("hour", "status_class", "n_fetches",
                    *[F.col("q")[i].cast("int").alias(f"p{int(p * 100)}_ms") for i, p in enumerate(LATENCY_QUANTILES)]))
