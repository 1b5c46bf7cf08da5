"""Breadth-first crawl that asks a service for each id's friends, hop by hop.

The service is any function from ids to answers (``Resolve``): a live
fetcher (``service_answers``), or the captures of an earlier crawl
(``captured_answers``). Each hop's answers are written before their friends
are used, so no id is asked twice, also when a later step fails and is run
again by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.operators.edges import list_elements
from friendwalk.operators.fetch import Fetcher, fetch_responses
from friendwalk.operators.responses import accepted_lists, build_requests
from friendwalk.plans.traversal import DEFAULT_BUCKETS, frontier_buckets, id_bucket
from friendwalk.session import materialize

ANSWER = "id string, status int, body string, failure string"
ANSWER_COLUMNS = ("id", "status", "body", "failure")

# Takes distinct ids (``id``), returns one row of ANSWER for each.
Resolve = Callable[[DataFrame], DataFrame]


def service_answers(make_fetcher: Callable[[], Fetcher], url_prefix: str, n_tasks: int = 64,
                    max_retries: int = 2) -> Resolve:
    """Ask a service over URLs, at most ``n_tasks`` calls at a time; transport errors become answers."""
    def resolve(ids: DataFrame) -> DataFrame:
        requests = build_requests(ids, url_prefix).repartition(n_tasks, "id")
        return fetch_responses(requests, make_fetcher, max_retries).select(*ANSWER_COLUMNS)

    return resolve


def captured_answers(responses: DataFrame, work_path: str, n_buckets: int = DEFAULT_BUCKETS) -> Resolve:
    """Answer with the latest captured fetch of each id, or status 404 without one.

    The latest fetches are written once, by hash bucket of the id, so a hop
    reads only the buckets of its ids. Known and unknown ids are told apart
    first: Spark then sends a hop's few ids to the saved bodies, where an outer
    join would shuffle all of these bodies.
    """
    latest = (responses.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("asked"))
              .agg(F.max_by(F.struct("status", "body", "failure"), F.struct("fetched_at", "fetch_id")).alias("a"))
              .select("asked", "a.*", id_bucket(F.col("asked"), n_buckets).alias("bucket")))
    latest.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(work_path)
    saved = responses.sparkSession.read.schema(
        "asked string, status int, body string, failure string, bucket int").parquet(work_path)

    def resolve(ids: DataFrame) -> DataFrame:
        touched = saved.where(F.col("bucket").isin(frontier_buckets(ids, n_buckets)))
        known = touched.withColumnRenamed("asked", "id").join(ids.select("id"), "id", "left_semi").select(*ANSWER_COLUMNS)
        unknown = ids.select("id").join(known.select("id"), "id", "left_anti")
        return known.unionByName(unknown.select("id", F.lit(404).alias("status")), allowMissingColumns=True)

    return resolve


def friends_of(answers: DataFrame) -> DataFrame:
    """Distinct non-empty ids (``id``) that the accepted answers list."""
    lists = accepted_lists(answers.select(F.col("id").alias("fetch_id"), F.col("id").alias("user_id"), "status", "body"),
                           unique=False)
    return list_elements(lists).where(F.col("dst") != "").select(F.col("dst").alias("id")).distinct()


def crawl_with_service(seeds: DataFrame, resolve: Resolve, work_path: str, *, max_depth: int | None = None,
                       saved: DataFrame | None = None, mark_seeds: bool = True,
                       visited: DataFrame | None = None) -> DataFrame:
    """Every id reachable from ``seeds`` (``id``) through the service's answers: ANSWER and ``depth``.

    Null and empty seeds are ignored. Each returned id is asked once, those of
    the last hop included; ids in ``saved``, answers of an earlier crawl with
    one row per id, are not asked again. The crawl ends when a hop finds no new
    id, or at ``max_depth``.

    mark_seeds: when false, only ids that some answer lists are returned, at
             depth 1 or more. That includes seeds to which a path leads back;
             they keep the answer they got as seeds.
    visited: ``id`` set of an earlier crawl. Its ids are neither returned nor
             asked, except for seeds.
    """
    spark = seeds.sparkSession
    answers_path = f"{work_path}/answers"
    frontier = materialize(seeds.select("id").where(F.col("id") != "").distinct(), f"{work_path}/found/0")
    if visited is not None:
        visited = materialize(visited.select("id").where(F.col("id") != "").distinct()
                              .join(frontier, "id", "left_anti"), f"{work_path}/visited")
    depth = 0
    while True:
        if saved is None:
            answers = resolve(frontier)
        else:
            answers = (resolve(frontier.join(saved, "id", "left_anti")).select(*ANSWER_COLUMNS)
                       .unionByName(saved.select(*ANSWER_COLUMNS).join(frontier, "id", "left_semi")))
        answers = answers.select(*ANSWER_COLUMNS)
        if depth or mark_seeds:
            answers = materialize(answers, f"{answers_path}/depth={depth}")
        else:
            answers = materialize(answers, f"{work_path}/seed-answers")
            materialize(answers.limit(0), f"{answers_path}/depth=0")
            saved = answers if saved is None else answers.unionByName(
                saved.select(*ANSWER_COLUMNS).join(frontier, "id", "left_anti"))
        asked = spark.read.schema(f"{ANSWER}, depth int").parquet(answers_path)
        if depth == max_depth:
            return asked
        depth += 1
        listed = materialize(friends_of(answers), f"{work_path}/listed/{depth}")
        # Few listed ids are sent to the many asked ones, not the other way round.
        found = listed.join(asked.select("id").join(listed, "id", "left_semi"), "id", "left_anti")
        if visited is not None:
            found = found.join(visited, "id", "left_anti")
        frontier = materialize(found, f"{work_path}/found/{depth}")
        if frontier.isEmpty():
            return asked
