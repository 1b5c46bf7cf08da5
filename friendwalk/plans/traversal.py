"""Breadth-first discovery over the crawled graph.

The continuous crawl discovers ids hop by hop; this is the same computation
as a bounded batch plan. Each hop is:

    step  = frontier JOIN edges ON frontier.id = edges.src
    found = step GROUP BY dst                      -- map-side combined
    new   = found ANTI JOIN discovered ANTI JOIN excluded
    write new as level d+1

Every level is written as a partition ``depth=<d>`` of a result table in the
shared folder, so the lineage never grows. The search stops when a hop finds
no id, or at ``max_depth``.

Edges may be given as friend lists, one array of ids to a row. These are a
fraction of the rows: a hop joins whole lists and unfolds only those of its
frontier, so every list is unfolded once in a search.

The edge table is laid out by a hash bucket of ``src`` (see
``bucket_edges``), and every level is sorted by the same bucket of its ids.
While a hop's ids are written, their number and their buckets (at most the
bucket count) are observed, without a job of their own. The next hop reads
only these buckets of the edges: long thin chains, which make up most levels
of a deep search, touch a handful of edge files instead of the whole graph. A
large frontier meets the edges in a shuffle join, where adaptive skew
handling splits hub partitions.

While few ids are discovered, by count, they are broadcast to each hop.
Beyond that a hop's ids are written first; only their buckets of the
discovered ids are read, and few ids are broadcast, so that the discovered
set is not shuffled for them.

Most levels of a deep search come after its widest ones and follow a few long
chains. Once many ids are discovered and a level is a tenth of the widest, the
edges that still lead to new ids are written anew; those of ids whose turn has
passed are left out first. They are few, and the hops after that read only them
and the levels found since.

On request (``track_origin``) every level also carries a ``parent`` (the
smallest id one hop closer with an edge to it) and a ``seed`` (the smallest
seed from which the id is reached in exactly ``depth`` edges), since both
follow from the previous level by the same ``min`` aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from friendwalk.session import materialize

DEFAULT_BUCKETS = 64
FEW_IDS = 100_000  # as many ids may be broadcast
EBB = 10  # edges are trimmed when a level has this many times fewer ids than the widest one

ORIGIN_FIELDS = [T.StructField("parent", T.StringType()), T.StructField("seed", T.StringType())]


def id_bucket(id_col: F.Column, n_buckets: int) -> F.Column:
    """Hash bucket of an id, used to lay out edges by source."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_buckets)).cast("int")


def bucket_edges(edges: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Write edges partitioned by the bucket of ``src`` and return them read back.

    They are ``src, dst``, or friend lists ``src, listed``. Rows of a bucket meet before they are written, so a bucket has few files;
    adaptive execution splits a large bucket over several tasks.
    """
    target, kind = ("listed", "array<string>") if "listed" in edges.columns else ("dst", "string")
    (edges.select("src", target, id_bucket(F.col("src"), n_buckets).alias("bucket"))
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path))
    schema = f"src string, {target} {kind}, bucket int"
    return edges.sparkSession.read.schema(schema).parquet(path)


def frontier_buckets(ids: DataFrame, n_buckets: int) -> list[int]:
    """The distinct buckets of the ``id`` column; at most ``n_buckets`` values reach the driver.

    An empty list means the frontier is empty.
    """
    rows = ids.select(id_bucket(F.col("id"), n_buckets).alias("bucket")).distinct().collect()
    return sorted(r["bucket"] for r in rows)


def write_observed(df: DataFrame, path: str, n_buckets: int) -> tuple[int, list[int]]:
    """Write ``df``, sorted by its column ``bucket``; return its number of rows and the distinct buckets.

    Both are observed while writing. The buckets travel as bits, 64 to a number.
    """
    seen = Observation()
    bit = F.expr("shiftleft(1L, bucket % 64)")
    words = [F.bit_or(F.when(F.floor(F.col("bucket") / 64) == w, bit)).alias(f"w{w}") for w in range(-(-n_buckets // 64))]
    (df.sortWithinPartitions("bucket").observe(seen, F.count(F.lit(1)).alias("n"), *words)
     .write.parquet(path))
    found = seen.get
    return found["n"], [b for b in range(n_buckets) if (found.get(f"w{b // 64}") or 0) >> (b % 64) & 1]


def seeds_of(requests: DataFrame) -> DataFrame:
    """The distinct non-null seed ids of the seed requests, as exact text."""
    return requests.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()


def _level_schema(track_origin: bool) -> T.StructType:
    fields = [T.StructField("id", T.StringType()), T.StructField("bucket", T.IntegerType())]
    return T.StructType(fields + (ORIGIN_FIELDS if track_origin else []))


def _unfolded(links: DataFrame) -> DataFrame:
    """``links`` with a row for each edge: friend lists in ``listed`` become rows of ``dst``."""
    if "listed" not in links.columns:
        return links
    return links.withColumn("dst", F.explode("listed")).drop("listed").where(F.col("dst").isNotNull())


def _trim(links: DataFrame, discovered: DataFrame, depth: int, excluded: DataFrame | None, path: str,
          n_buckets: int | None) -> DataFrame:
    """The edges to ids that are neither discovered nor excluded, written to ``path``.

    Ids discovered before ``depth`` are expanded already, so their edges go first, as whole lists.
    """
    expanded = discovered.where(F.col("depth") < depth).select(F.col("id").alias("src"))
    links = _unfolded(links.join(expanded, "src", "left_anti"))
    for known in (discovered, excluded):
        if known is not None:
            links = links.join(known.select(F.col("id").alias("dst")), "dst", "left_anti")
    if n_buckets is None:
        return materialize(links.select("src", "dst"), path)
    return bucket_edges(links, path, n_buckets).withColumnRenamed("bucket", "src_bucket")


def _read_levels(spark, path: str, track_origin: bool) -> DataFrame:
    schema = T.StructType(_level_schema(track_origin).fields + [T.StructField("depth", T.IntegerType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def bfs(seeds: DataFrame, edges: DataFrame, work_path: str, *, max_depth: int | None = None,
        mark_seeds: bool = True, visited: DataFrame | None = None,
        track_origin: bool = False, n_buckets: int | None = None) -> DataFrame:
    """Every id reachable from ``seeds`` with its fewest-edge depth.

    seeds:   ``id``; repeats and nulls are ignored.
    edges:   ``src, dst``, or friend lists ``src, listed`` (an array of ids),
             optionally with the ``bucket`` of ``src`` written by
             ``bucket_edges``; repeats and null elements change nothing.
    visited: optional ``id`` set from an earlier run. A visited id that is not
             a seed is neither returned nor expanded; seeds always are.
    mark_seeds: when false, seeds are expanded but not marked discovered, so
             only ids reached by at least one edge are returned (depth >= 1),
             seeds included when some path leads back to them.
    max_depth: ids beyond this many edges are not searched.
    track_origin: also return ``parent`` and ``seed`` per id.
    n_buckets: the bucket count the edges were written with, when they
             carry ``bucket``; without it every hop reads all edges.

    Returns ``id, depth`` (and ``parent, seed``) read from the table at
    ``work_path`` (one partition per depth).
    """
    spark = seeds.sparkSession
    if "bucket" not in edges.columns:
        n_buckets = None
    start = seeds.where(F.col("id").isNotNull()).select("id").distinct()
    if track_origin:
        start = start.select("id", F.lit(None).cast("string").alias("parent"), F.col("id").alias("seed"))
    excluded = None
    if visited is not None:
        excluded = materialize(visited.where(F.col("id").isNotNull()).select("id").distinct()
                               .join(start.select("id"), "id", "left_anti"), f"{work_path}-excluded")
    target = "listed" if "listed" in edges.columns else "dst"
    links = edges.select("src", target, *([F.col("bucket").alias("src_bucket")] if n_buckets else []))
    layout = n_buckets or DEFAULT_BUCKETS
    schema = _level_schema(track_origin)

    def write(ids: DataFrame, path: str) -> tuple[DataFrame, int, list[int]]:
        n, buckets = write_observed(ids.select(*schema.names), path, layout)
        return spark.read.schema(schema).parquet(path), n, buckets

    levels_path = work_path if mark_seeds else f"{work_path}-start"
    frontier, n_new, buckets = write(start.withColumn("bucket", id_bucket(F.col("id"), layout)), f"{levels_path}/depth=0")
    n_discovered = n_new if mark_seeds else 0
    depth, widest, trimmed = 0, n_new, -1
    while n_new and (max_depth is None or depth < max_depth):
        # Static partition pruning: only the edge buckets the frontier touches are read.
        hop = links.where(F.col("src_bucket").isin(buckets)) if n_buckets else links
        step = _unfolded(frontier.join(hop, frontier["id"] == hop["src"]))
        if track_origin:
            found = (step.groupBy(F.col("dst").alias("id"))
                     .agg(F.min("src").alias("parent"), F.min("seed").alias("seed")))
        else:
            found = step.select(F.col("dst").alias("id")).distinct()
        found = found.withColumn("bucket", id_bucket(F.col("id"), layout))
        if n_discovered:
            discovered = _read_levels(spark, work_path, track_origin).where(F.col("depth") > trimmed)
            if n_discovered <= FEW_IDS:
                discovered = F.broadcast(discovered.select("id"))
            else:
                found, n_found, touched = write(found, f"{work_path}-found/{depth + 1}")
                discovered = discovered.where(F.col("bucket").isin(touched)).select("id")
                if n_found <= FEW_IDS:
                    discovered = discovered.join(F.broadcast(found.select("id")), "id", "left_semi")
            found = found.join(discovered, "id", "left_anti")
        if excluded is not None:
            found = found.join(excluded, "id", "left_anti")
        depth += 1
        frontier, n_new, buckets = write(found, f"{work_path}/depth={depth}")
        n_discovered += n_new
        widest = max(widest, n_new)
        if n_new and n_discovered > FEW_IDS and n_new * EBB <= widest:
            discovered = _read_levels(spark, work_path, track_origin).where(F.col("depth") > trimmed)
            links = _trim(links, discovered, depth, excluded, f"{work_path}-links/{depth}", n_buckets)
            # No edge leads to these ids any more, so later hops need not look them up.
            n_discovered, widest, trimmed, excluded = 0, n_new, depth, None
    if not mark_seeds and depth == 0:
        return spark.createDataFrame([], _read_levels(spark, levels_path, track_origin).schema).drop("bucket")
    return _read_levels(spark, work_path, track_origin).drop("bucket")


def resume_crawl(seeds: DataFrame, edges: DataFrame, visited_path: str, work_path: str,
                 added_at, n_buckets: int | None = None) -> DataFrame:
    """Search from ``seeds`` past the visited table at ``visited_path``, then append to it.

    The visited table has user_id, batch_id, added_at and depth. Visited ids
    that are not seeds are neither returned nor expanded. Every returned id
    that is not a seed is appended as one row of batch ``max(batch_id) + 1``
    (0 for an empty table) with its depth and ``added_at``. Returns ``id, depth``.
    """
    spark = seeds.sparkSession
    schema = "user_id string, batch_id bigint, added_at timestamp, depth int"
    current = spark.read.schema(schema).parquet(visited_path)
    found = bfs(seeds, edges, work_path, n_buckets=n_buckets,
                visited=current.select(F.col("user_id").alias("id"))).select("id", "depth")
    # One scalar: the last batch saved so far.
    last_batch = current.agg(F.max("batch_id")).first()[0]
    batch = 0 if last_batch is None else last_batch + 1
    (found.where(F.col("depth") > 0)
     .select(F.col("id").alias("user_id"), F.lit(batch).cast("bigint").alias("batch_id"),
             F.lit(added_at).cast("timestamp").alias("added_at"), F.col("depth").cast("int"))
     .write.mode("append").parquet(visited_path))
    return found


def level_sizes(reached: DataFrame) -> DataFrame:
    """Number of ids discovered at each depth."""
    return reached.groupBy("depth").agg(F.count(F.lit(1)).alias("n_ids"))


def pending_fetches(reached: DataFrame, responses: DataFrame) -> DataFrame:
    """Reached ids never requested by any fetch: the queue for the next fetch round."""
    fetched = responses.select(F.col("user_id").alias("id"))
    return reached.join(fetched, "id", "left_anti").select("id", "depth")
