"""Per-user history of fetches and friend lists.

Users are fetched more than once and their lists change between fetches.
These operators order each user's accepted fetches by fetched_at, then
fetch_id (late captures compete by fetch time, not capture order), and
report the current list, the changes between consecutive lists, and the
validity intervals of every edge. Windows are partitioned by user (a user
has a handful of fetches), never by a listed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendwalk.functions.times import utc_day, utc_hour

from friendwalk.functions import json_body as jb
from friendwalk.sources import snapshots


def latest_friend_lists(lists: DataFrame) -> DataFrame:
    """Per user, the list of its latest accepted fetch: user_id, fetch_id, fetched_at, items, n_items."""
    latest = (lists.groupBy("user_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id", "items")).alias("last")))
    return latest.select("user_id", F.col("last.fetch_id").alias("fetch_id"),
                         F.col("last.fetched_at").alias("fetched_at"),
                         F.col("last.items").alias("items"),
                         F.size("last.items").alias("n_items"))


def upsert_latest_lists(table_path: str, lists: DataFrame) -> DataFrame:
    """Upsert accepted lists into the current-list snapshot table keyed by user_id.

    The newer fetch wins by (fetched_at, fetch_id), so an older fetch never
    replaces a newer one, whatever order the updates arrive in.
    """
    spark = lists.sparkSession
    incoming = latest_friend_lists(lists)
    current = snapshots.read_latest(spark, table_path, incoming.schema)
    combined = incoming if current is None else current.unionByName(incoming)
    return snapshots.write_next(latest_friend_lists(combined.drop("n_items")), table_path)


def _ordered_sets(lists: DataFrame) -> DataFrame:
    """Accepted lists with the distinct non-null element set and the previous fetch of the user."""
    by_user = Window.partitionBy("user_id").orderBy("fetched_at", "fetch_id")
    elements = F.array_distinct(F.filter("items", lambda x: x.isNotNull()))
    return (lists.select("user_id", "fetch_id", "fetched_at", elements.alias("ids"))
            .withColumn("prev_fetch_id", F.lag("fetch_id").over(by_user))
            .withColumn("prev_ids", F.lag("ids").over(by_user)))


def friend_list_changes(lists: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Ids added to and removed from each user's list between consecutive accepted fetches."""
    pairs = _ordered_sets(lists).where(F.col("prev_fetch_id").isNotNull())
    extra = ("fetched_at",) if keep_fetched_at else ()
    added = pairs.select("user_id", "fetch_id", "prev_fetch_id", *extra,
                         F.explode(F.array_except("ids", "prev_ids")).alias("id"),
                         F.lit("added").alias("change"))
    removed = pairs.select("user_id", "fetch_id", "prev_fetch_id", *extra,
                           F.explode(F.array_except("prev_ids", "ids")).alias("id"),
                           F.lit("removed").alias("change"))
    return added.unionByName(removed)


def edge_churn_by_day(lists: DataFrame) -> DataFrame:
    """Daily counts of added and removed edges, dated by the newer fetch (UTC)."""
    changes = friend_list_changes(lists, keep_fetched_at=True)
    return (changes.groupBy(utc_day(F.col("fetched_at")).alias("day"), "change")
            .agg(F.count(F.lit(1)).alias("n_changes")))


def friend_list_history(lists: DataFrame) -> DataFrame:
    """Validity intervals of each (user, friend) edge across the user's accepted fetches.

    A run is a maximal sequence of consecutive fetches whose lists contain
    the id (gaps and islands: position minus rank within the id). valid_to is
    the fetched_at of the first fetch after the run, null when the run
    reaches the user's last fetch. Every step is grouped by user, so lists
    that are already dealt out by user_id are not shuffled again.
    """
    by_user = Window.partitionBy("user_id").orderBy("fetched_at", "fetch_id")
    fetches = lists.select("user_id", "fetch_id", "fetched_at",
                           F.array_distinct(F.filter("items", lambda x: x.isNotNull())).alias("ids"),
                           F.row_number().over(by_user).alias("k"),
                           F.lead("fetched_at").over(by_user).alias("until"))
    members = fetches.select("user_id", "fetch_id", "fetched_at", "k", "until", F.explode("ids").alias("id"))
    by_member = Window.partitionBy("user_id", "id").orderBy("k")
    runs = (members.withColumn("run", F.col("k") - F.row_number().over(by_member))
            .groupBy("user_id", "id", "run")
            .agg(F.min(F.struct("k", "fetch_id", "fetched_at")).alias("first"),
                 F.max(F.struct("k", "until")).alias("last")))
    return runs.select("user_id", "id", F.col("first.fetch_id").alias("from_fetch_id"),
                       F.col("first.fetched_at").alias("valid_from"), F.col("last.until").alias("valid_to"))


def fetch_attempt_summary(outcomes: DataFrame) -> DataFrame:
    """Per user: fetch counts, first and last fetch time, and the latest outcome."""
    return (outcomes.groupBy("user_id")
            .agg(F.count_distinct("fetch_id").alias("n_fetches"),
                 F.count(F.when(F.col("outcome") == "accepted", F.col("fetch_id"))).alias("n_accepted"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.max(F.struct("fetched_at", "fetch_id", "outcome")).alias("last"))
            .select("user_id", "n_fetches", "n_accepted", "first_fetched_at", "last_fetched_at",
                    F.col("last.outcome").alias("last_outcome")))


def retry_candidates(outcomes: DataFrame) -> DataFrame:
    """Users all of whose fetches failed in a retryable way, with attempts and last attempt time."""
    retryable = jb.is_retryable(F.col("status"), F.col("outcome"))
    return (outcomes.groupBy("user_id")
            .agg(F.count_distinct("fetch_id").alias("n_attempts"),
                 F.max("fetched_at").alias("last_attempt_at"),
                 F.min(F.coalesce(retryable, F.lit(False)).cast("int")).alias("all_retryable"))
            .where(F.col("all_retryable") == 1)
            .select("user_id", "n_attempts", "last_attempt_at"))


def duplicate_captures(responses: DataFrame) -> DataFrame:
    """Fetch ids captured more than once: n_rows, and n_distinct rows (nulls equal).

    Repeated fetch ids are found on the id column alone first, so only their
    rows, bodies included, take part in the distinct count.
    """
    repeated = (responses.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1))
    rows = responses.join(repeated.select("fetch_id"), "fetch_id", "left_semi")
    distinct_rows = (rows.groupBy("fetch_id")
                     .agg(F.count_distinct(F.struct(*responses.columns)).alias("n_distinct")))
    return repeated.join(distinct_rows, "fetch_id").select("fetch_id", "n_rows", "n_distinct")


def outcome_counts_by_hour(outcomes: DataFrame) -> DataFrame:
    """Per fetch hour (UTC) and outcome: number of fetches and of distinct users."""
    return (outcomes.groupBy(utc_hour(F.col("fetched_at")).alias("hour"), "outcome")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_distinct("user_id").alias("n_users")))


def seed_turnaround(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Each seed request with the first accepted fetch of its id at or after the request.

    Returns request_id, user_id, fetch_id, answered_at, wait_us, the last
    three null without an answer. ``lists`` holds accepted fetches with
    fetched_at; an id is fetched a few times at most, so the join stays small.
    """
    answers = lists.select(F.col("user_id").alias("answered"), "fetched_at", "fetch_id")
    after = (F.col("user_id") == F.col("answered")) & (F.col("fetched_at") >= F.col("requested_at"))
    first = (requests.select("request_id", "user_id", "requested_at").distinct().join(answers, after, "left")
             .groupBy("request_id", "user_id", "requested_at")
             .agg(F.min(F.when(F.col("fetch_id").isNotNull(), F.struct("fetched_at", "fetch_id"))).alias("first")))
    return first.select("request_id", "user_id", "first.fetch_id", F.col("first.fetched_at").alias("answered_at"),
                        (F.unix_micros("first.fetched_at") - F.unix_micros("requested_at")).alias("wait_us"))
