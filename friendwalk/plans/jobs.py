"""Table jobs: each function reads the crawl's tables from a folder and returns a result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet``. Jobs that write tables (edges, the visited
set, quarantines, published records) write them under a fresh folder in the
shared folder named by ``spark.checkpoint.dir`` and return the written data
read back. Streaming jobs live in ``friendwalk.streaming``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendwalk.operators import approx, edges as edge_ops, history, responses as resp
from friendwalk.operators import sets, topic_checks, visited as visited_ops
from friendwalk.operators.find_items import find_items as find_items_walk
from friendwalk.plans import components, cores, live, reach, standing, traversal
from friendwalk.session import materialize, scratch_path
from friendwalk.sources import topic
from friendwalk.sources.tables import read_table

# Endpoint of the friend-list service; the id is appended percent-encoded.
FRIEND_LIST_URL = "https://graph.friends.example/v2/friends?user="
# Order in which records are inserted into the visited set.
RECORD_ORDER = ("msg_ts", "topic_name", "topic_partition", "msg_offset")
# Parallel fetch tasks when spreading ids before a fetch.
FETCH_TASKS = 64
# Fetches whose friend lists one task sorts at a time.
FETCHES_PER_TASK = 10_000
# Fewest hash buckets of the edge table's layout by source id.
MIN_EDGE_BUCKETS = 64
# Depth limit of the bounded crawl.
BOUNDED_DEPTH = 2


# ---------------------------------------------------------------- inputs

def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_messages")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_responses")


def seed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_requests")


def visited_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visited_ids")


def consumed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """decode_ids over both topics (a bag)."""
    return topic.decode_ids(messages(spark, tables_dir).select("msg_value"))


def unique_decoded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read twice collapsed, with a valid UTF-8 value decoded to ``id``."""
    records = topic.unique_records(messages(spark, tables_dir).select(
        *topic.RECORD_KEYS, "msg_value", "msg_ts"))
    return topic.decode_ids(records, keep=(*topic.RECORD_KEYS, "msg_ts"))


def accepted(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return resp.accepted_lists(responses(spark, tables_dir), keep_columns=tuple(keep))


def edges_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawled graph written to the shared folder and read back (src, dst, bucket).

    The edges are laid out by a hash bucket of ``src``, so searches that
    join a small frontier read only the buckets it touches.
    """
    # Copies of a fetch list the same ids, so only the edges need to be made distinct.
    built = edge_ops.build_edges(resp.accepted_lists(responses(spark, tables_dir), unique=False))
    return traversal.bucket_edges(built, scratch_path(spark, "edges"), edge_buckets(spark))


def friend_lists_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawled graph for searches: accepted friend lists as they are (src, listed, bucket), laid out like ``edges_table``.

    Repeated edges change no search, so lists are neither unfolded nor made distinct.
    """
    lists = resp.accepted_lists(responses(spark, tables_dir), unique=False).where(F.size("items") > 0)
    return traversal.bucket_edges(lists.select(F.col("user_id").alias("src"), F.col("items").alias("listed")),
                                  scratch_path(spark, "friend-lists"), edge_buckets(spark))


def edge_buckets(spark: SparkSession) -> int:
    """Buckets of the edge layout: at least 64, and one per shuffle partition on larger clusters,
    so writing the layout uses the whole cluster and a bucket stays a modest file."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", str(MIN_EDGE_BUCKETS))
    return max(MIN_EDGE_BUCKETS, int(setting)) if setting.isdigit() else MIN_EDGE_BUCKETS


def seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traversal.seeds_of(seed_requests(spark, tables_dir))


# ---------------------------------------------------------------- records and ids

def decode_ids(spark, tables_dir):
    return consumed_ids(spark, tables_dir)


def filter_unseen(spark, tables_dir):
    return sets.filter_unseen(consumed_ids(spark, tables_dir), visited_ids(spark, tables_dir))


def union_id_streams(spark, tables_dir):
    return topic.union_id_streams(messages(spark, tables_dir), seed_requests(spark, tables_dir))


def count_new(spark, tables_dir):
    return sets.count_new(unique_decoded_records(spark, tables_dir), RECORD_ORDER)


def new_ids_by_hour(spark, tables_dir):
    """Records and first occurrences of ids per event-time hour and topic: the crawl's discovery rate."""
    return sets.new_ids_by_hour(unique_decoded_records(spark, tables_dir), RECORD_ORDER)


def flag_new(spark, tables_dir):
    return sets.flag_new(unique_decoded_records(spark, tables_dir), RECORD_ORDER,
                         visited=visited_ids(spark, tables_dir))


def partition_ids(spark, tables_dir):
    return sets.partition_ids(consumed_ids(spark, tables_dir), FETCH_TASKS)


def pop_ids(spark, tables_dir):
    return sets.pop_ids(consumed_ids(spark, tables_dir), 10)


def build_requests(spark, tables_dir):
    ids = consumed_ids(spark, tables_dir).where(F.length("id") > 0)
    return resp.build_requests(ids, FRIEND_LIST_URL)


def publish_frontier(spark, tables_dir):
    """Write the distinct consumed ids as keyless records and read them back."""
    path = scratch_path(spark, "frontier-records")
    topic.publish_ids(consumed_ids(spark, tables_dir), path)
    return topic.read_records(spark, path).select("id")


def seed_validation(spark, tables_dir):
    """Verdicts per request; requests that are not ok are set aside in their own table."""
    verdicts = topic_checks.seed_validation(seed_requests(spark, tables_dir), responses(spark, tables_dir))
    verdicts = materialize(verdicts, scratch_path(spark, "seed-verdicts"))
    verdicts.where(F.col("verdict") != "ok").write.parquet(scratch_path(spark, "seeds-set-aside"))
    return verdicts


def publish_seeds(spark, tables_dir):
    """Publish the usable seed ids (verdict ok or repeat) once each, and read them back."""
    verdicts = topic_checks.seed_validation(seed_requests(spark, tables_dir), responses(spark, tables_dir))
    usable = verdicts.where(F.col("verdict").isin("ok", "repeat")).select(F.col("user_id").alias("id"))
    path = scratch_path(spark, "seed-records")
    topic.publish_ids(usable, path)
    return topic.read_records(spark, path).select("id")


def ingest_messages(spark, tables_dir):
    """Clean id table of records with plain decimal ids; the rest go to quarantine once."""
    from friendwalk.plans import ingest
    out = scratch_path(spark, "ingest-messages")
    return ingest.ingest_messages(messages(spark, tables_dir), f"{out}/ids", f"{out}/quarantine")


def ingest_responses(spark, tables_dir):
    """Adjacency table of accepted fetches; every other fetch goes to quarantine once."""
    from friendwalk.plans import ingest
    out = scratch_path(spark, "ingest-responses")
    return ingest.ingest_responses(responses(spark, tables_dir), f"{out}/lists", f"{out}/quarantine")


# ---------------------------------------------------------------- topic checks

def message_value_quality(spark, tables_dir):
    return topic_checks.message_value_quality(messages(spark, tables_dir))


def top_message_ids(spark, tables_dir):
    return topic_checks.top_message_ids(messages(spark, tables_dir), 20)


def partition_offset_summary(spark, tables_dir):
    return topic_checks.partition_offset_summary(messages(spark, tables_dir))


def offset_gaps(spark, tables_dir):
    return topic_checks.offset_gaps(messages(spark, tables_dir))


def late_messages(spark, tables_dir):
    return topic_checks.late_messages(messages(spark, tables_dir), 60)


def approx_distinct_ids_per_hour(spark, tables_dir):
    return approx.approx_distinct_per_hour(messages(spark, tables_dir))


# ---------------------------------------------------------------- captured fetches

def filter_status(spark, tables_dir):
    return resp.filter_status(responses(spark, tables_dir))


def filter_errors(spark, tables_dir):
    return resp.filter_errors(responses(spark, tables_dir))


def filter_errors_field(spark, tables_dir):
    return resp.filter_errors_field(responses(spark, tables_dir))


def extract_items(spark, tables_dir):
    return resp.extract_items(responses(spark, tables_dir))


def find_items(spark, tables_dir):
    bodies = resp.unique_fetches(resp.filter_errors(resp.filter_status(responses(spark, tables_dir))))
    return find_items_walk(bodies.select("fetch_id", "user_id", "body"), scratch_path(spark, "find-items"))


def explode_numeric_items(spark, tables_dir):
    return edge_ops.explode_numeric_items(accepted(spark, tables_dir))


def lookup_responses(spark, tables_dir):
    records = topic.decode_ids(messages(spark, tables_dir), keep=topic.RECORD_KEYS)
    return resp.lookup_responses(records, responses(spark, tables_dir)).select(
        *topic.RECORD_KEYS, "id", "fetch_id", "status")


def response_outcomes(spark, tables_dir):
    return resp.response_outcomes(responses(spark, tables_dir))


def outcomes_with_time(spark, tables_dir):
    return resp.response_outcomes(responses(spark, tables_dir), keep_columns=("fetched_at",))


def outcome_counts_by_hour(spark, tables_dir):
    return history.outcome_counts_by_hour(outcomes_with_time(spark, tables_dir))


def fetch_attempt_summary(spark, tables_dir):
    return history.fetch_attempt_summary(outcomes_with_time(spark, tables_dir))


def retry_candidates(spark, tables_dir):
    return history.retry_candidates(outcomes_with_time(spark, tables_dir))


def fetch_latency_quantiles(spark, tables_dir):
    """Approximate p50/p90/p99 request durations per fetch hour and status class."""
    fetches = resp.unique_fetches(responses(spark, tables_dir).select("fetch_id", "status", "elapsed_ms", "fetched_at"))
    return approx.latency_quantiles_by_hour(fetches)


def duplicate_captures(spark, tables_dir):
    return history.duplicate_captures(responses(spark, tables_dir))


def declared_count_mismatch(spark, tables_dir):
    return resp.declared_count_mismatch(responses(spark, tables_dir))


def latest_friend_lists(spark, tables_dir):
    """Latest accepted list per user, upserted into a current-list snapshot table."""
    lists = accepted(spark, tables_dir, keep=("fetched_at",))
    return history.upsert_latest_lists(scratch_path(spark, "latest-lists"), lists)


def friend_list_changes(spark, tables_dir):
    return history.friend_list_changes(accepted(spark, tables_dir, keep=("fetched_at",)))


def friend_list_history(spark, tables_dir):
    """Validity intervals of every edge; a task gets a bounded number of fetches, however many there are."""
    fetches = responses(spark, tables_dir)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    n_tasks = max(int(setting) if setting.isdigit() else 1, -(-fetches.count() // FETCHES_PER_TASK))
    lists = resp.accepted_lists(fetches, keep_columns=("fetched_at",), unique=False)
    return history.friend_list_history(lists.repartition(n_tasks, "user_id").dropDuplicates(["user_id", "fetch_id"]))


def edge_churn_by_day(spark, tables_dir):
    return history.edge_churn_by_day(accepted(spark, tables_dir, keep=("fetched_at",)))


# ---------------------------------------------------------------- the graph

def build_edges(spark, tables_dir):
    """Write the edge table (laid out by source bucket) and return its edges."""
    return edges_table(spark, tables_dir).select("src", "dst")


def distinct_listed_ids(spark, tables_dir):
    return edge_ops.distinct_listed_ids(edge_ops.build_edges(accepted(spark, tables_dir)))


def out_degree(spark, tables_dir):
    return edge_ops.out_degree(accepted(spark, tables_dir))


def in_degree(spark, tables_dir):
    return edge_ops.in_degree(edge_ops.build_edges(accepted(spark, tables_dir)))


def top_listed_ids(spark, tables_dir):
    return edge_ops.top_listed_ids(in_degree(spark, tables_dir), 100)


def mutual_pairs(spark, tables_dir):
    return edge_ops.mutual_pairs(edges_table(spark, tables_dir))


def one_way_edges(spark, tables_dir):
    return edge_ops.one_way_edges(edges_table(spark, tables_dir), accepted(spark, tables_dir))


def self_listed(spark, tables_dir):
    return edge_ops.self_listed(edge_ops.build_edges(accepted(spark, tables_dir)))


def unfetched_discovered(spark, tables_dir):
    listed = edge_ops.distinct_listed_ids(edge_ops.build_edges(accepted(spark, tables_dir)))
    return edge_ops.unfetched_discovered(listed, responses(spark, tables_dir))


def dangling_ids(spark, tables_dir):
    listed = edge_ops.distinct_listed_ids(edge_ops.build_edges(accepted(spark, tables_dir)))
    return edge_ops.dangling_ids(listed, outcomes_with_time(spark, tables_dir))


def approx_distinct_listed(spark, tables_dir):
    listed = edge_ops.list_elements(accepted(spark, tables_dir)).select(F.col("dst").alias("id"))
    return approx.approx_distinct(listed)


def approx_out_degree_quantiles(spark, tables_dir):
    return approx.approx_quantiles(out_degree(spark, tables_dir), "out_degree")


def approx_hot_listed_ids(spark, tables_dir):
    graph = edges_table(spark, tables_dir)
    n_edges = graph.count()
    return approx.hot_listed_ids(edge_ops.in_degree(graph), n_edges)


def connected_components(spark, tables_dir):
    return components.connected_components(edges_table(spark, tables_dir),
                                           scratch_path(spark, "components"))


# ---------------------------------------------------------------- crawls

def _bfs(spark, tables_dir, **options) -> DataFrame:
    return traversal.bfs(seeds(spark, tables_dir), friend_lists_table(spark, tables_dir),
                         scratch_path(spark, "bfs"), n_buckets=edge_buckets(spark), **options)


def crawl_bfs(spark, tables_dir):
    return _bfs(spark, tables_dir).select("id", "depth")


def crawl_bfs_reference(spark, tables_dir):
    return _bfs(spark, tables_dir, mark_seeds=False).select("id", "depth")


def crawl_bfs_max_depth(spark, tables_dir):
    return _bfs(spark, tables_dir, max_depth=BOUNDED_DEPTH).select("id", "depth")


def crawl_bfs_resume(spark, tables_dir):
    """Resume from the saved visited set; the newly returned ids are appended to a copy of it."""
    saved = visited_ids(spark, tables_dir)
    visited_path = scratch_path(spark, "visited")
    saved.write.parquet(visited_path)
    return traversal.resume_crawl(seeds(spark, tables_dir), friend_lists_table(spark, tables_dir), visited_path,
                                  scratch_path(spark, "bfs"), _dt.datetime.now(_dt.timezone.utc),
                                  n_buckets=edge_buckets(spark))


def level_sizes(spark, tables_dir):
    return traversal.level_sizes(crawl_bfs(spark, tables_dir))


def bfs_tree(spark, tables_dir):
    return _bfs(spark, tables_dir, track_origin=True).select("id", "depth", "parent")


def nearest_seed(spark, tables_dir):
    return _bfs(spark, tables_dir, track_origin=True).select("id", "seed", "depth")


def reach_per_seed(spark, tables_dir):
    return reach.reach_per_seed(seeds(spark, tables_dir), edges_table(spark, tables_dir),
                                scratch_path(spark, "reach"), n_buckets=edge_buckets(spark))


def pending_fetches(spark, tables_dir):
    return traversal.pending_fetches(crawl_bfs(spark, tables_dir), responses(spark, tables_dir))


def crawl_one_batch(spark, tables_dir):
    """One hop with every consumed id as the batch: listed ids not yet visited."""
    batch = consumed_ids(spark, tables_dir).distinct()
    graph = edge_ops.build_edges(accepted(spark, tables_dir))
    listed = graph.join(batch, graph["src"] == batch["id"], "left_semi").select(F.col("dst").alias("id"))
    return sets.filter_unseen(listed.distinct(), visited_ids(spark, tables_dir))


# ---------------------------------------------------------------- the visited set

def compact_visited(spark, tables_dir):
    """Compact the saved visited set and write the compacted table."""
    return materialize(visited_ops.compact_visited(visited_ids(spark, tables_dir)),
                       scratch_path(spark, "visited-compact"))


def visited_conflicts(spark, tables_dir):
    return visited_ops.visited_conflicts(visited_ids(spark, tables_dir))


def new_ids_per_batch(spark, tables_dir):
    return visited_ops.new_ids_per_batch(visited_ops.compact_visited(visited_ids(spark, tables_dir)))


def merge_visited(spark, tables_dir):
    """Upsert the crawl_bfs result into a snapshot copy of the visited table."""
    from friendwalk.sources import snapshots
    table = scratch_path(spark, "visited-table")
    snapshots.write_next(visited_ids(spark, tables_dir), table)
    found = crawl_bfs(spark, tables_dir)
    return visited_ops.merge_into_visited(table, found, _dt.datetime.now(_dt.timezone.utc))


# ---------------------------------------------------------------- live crawl, standing, follow-up

def crawl_seeds_live(spark, tables_dir):
    """Crawl outward from the seeds by asking the friend-list service, here replayed from its captured answers."""
    resolve = live.captured_answers(responses(spark, tables_dir), scratch_path(spark, "captured-answers"))
    return live.crawl_with_service(seeds(spark, tables_dir), resolve,
                                   scratch_path(spark, "live-crawl")).select("id", "depth", "status")


def rank_ids(spark, tables_dir):
    """PageRank of all crawled and listed ids, to fetch influential users first."""
    return standing.rank_ids(edges_table(spark, tables_dir), scratch_path(spark, "ranks"))


def triangle_counts(spark, tables_dir):
    """How many of each id's friends are friends with each other."""
    return standing.triangle_counts(edges_table(spark, tables_dir), scratch_path(spark, "triangles"))


def core_numbers(spark, tables_dir):
    """How deep each id lies in the densely linked core of the friend graph."""
    return cores.core_numbers(edges_table(spark, tables_dir), scratch_path(spark, "cores"))


def seed_turnaround(spark, tables_dir):
    """The first accepted friend list fetched after each seed request, and the wait for it."""
    return history.seed_turnaround(seed_requests(spark, tables_dir), accepted(spark, tables_dir, keep=("fetched_at",)))


def reconcile_crawl(spark, tables_dir):
    """Where the earlier crawl left each visited id; ids that it lost are published again."""
    stages = visited_ops.crawl_stages(visited_ids(spark, tables_dir), resp.response_outcomes(responses(spark, tables_dir)),
                                      consumed_ids(spark, tables_dir))
    stages = materialize(stages, scratch_path(spark, "crawl-stages"))
    lost = stages.where(F.col("stage") == "lost").select(F.col("user_id").alias("id"))
    topic.publish_ids(lost, scratch_path(spark, "republished"))
    return stages
