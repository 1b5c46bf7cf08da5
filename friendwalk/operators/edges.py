"""The crawled graph as edges, and the reports over it.

Edges point from a user to each id its accepted friend lists name. Hub ids
may be listed by a large share of all users, so every aggregation over
``dst`` relies on partial (map-side) aggregation before the shuffle, and no
report collects a hub's edges into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A whole signed 64-bit number: optional minus sign and 1 to 19 ASCII digits.
INT64_TEXT_PATTERN = r"\A-?[0-9]{1,19}\z"


def list_elements(lists: DataFrame) -> DataFrame:
    """One row per non-null element of each list: fetch_id, src, dst (repeats kept)."""
    return (lists.select("fetch_id", F.col("user_id").alias("src"),
                         F.explode("items").alias("dst"))
            .where(F.col("dst").isNotNull()))


def build_edges(lists: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) over all accepted lists; self edges are kept."""
    return list_elements(lists).select("src", "dst").distinct()


def explode_numeric_items(lists: DataFrame) -> DataFrame:
    """Numeric edges (fetch_id, src, dst bigint) for elements that are whole 64-bit numbers.

    Elements that are objects, longer numbers or other text give no row;
    repeats give repeated rows. ``try_cast`` rejects values past 64 bits.
    """
    elements = list_elements(lists).where(F.col("dst").rlike(INT64_TEXT_PATTERN))
    return (elements.select("fetch_id", "src", F.col("dst").try_cast("bigint").alias("dst"))
            .where(F.col("dst").isNotNull()))


def distinct_listed_ids(edges: DataFrame) -> DataFrame:
    """Every distinct id named in any accepted list."""
    return edges.select(F.col("dst").alias("id")).distinct()


def out_degree(lists: DataFrame) -> DataFrame:
    """Distinct non-null friends per user across all its accepted lists (0 when none)."""
    elements = lists.select("user_id", F.explode_outer("items").alias("dst"))
    return elements.groupBy("user_id").agg(F.count_distinct("dst").alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Number of distinct users listing each id; edges are already distinct pairs."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def top_listed_ids(degrees: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ids with the highest in-degree, ties broken by id; rank 1..k without gaps.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps its
    best k), so only k rows per task reach the final ranking.
    """
    top = degrees.orderBy(F.col("in_degree").desc(), F.col("id").asc()).limit(k)
    ranking = Window.orderBy(F.col("in_degree").desc(), F.col("id").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "id", "in_degree")


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, that list each other; self edges never form a pair."""
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def one_way_edges(edges: DataFrame, crawled_users: DataFrame) -> DataFrame:
    """Edges src -> dst (src != dst) where dst's own list was crawled but does not list src."""
    crawled = crawled_users.select(F.col("user_id").alias("dst")).distinct()
    candidates = edges.where(F.col("src") != F.col("dst")).join(crawled, "dst", "left_semi")
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return candidates.join(reverse, ["src", "dst"], "left_anti").select("src", "dst")


def self_listed(edges: DataFrame) -> DataFrame:
    """Users whose own accepted list names them."""
    return edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("user_id")).distinct()


def unfetched_discovered(listed: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed ids that no fetch ever requested, whatever its status."""
    fetched = responses.select(F.col("user_id").alias("id"))
    return listed.join(fetched, "id", "left_anti")


def dangling_ids(listed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Listed ids that were fetched but never accepted: id, n_fetches, last_outcome.

    last_outcome is the outcome of the fetch with the largest fetched_at, ties
    going to the larger fetch_id; ``outcomes`` carries fetched_at.
    """
    per_user = (outcomes.groupBy(F.col("user_id").alias("id"))
                .agg(F.count_distinct("fetch_id").alias("n_fetches"),
                     F.max(F.when(F.col("outcome") == "accepted", 1).otherwise(0)).alias("any_accepted"),
                     F.max(F.struct("fetched_at", "fetch_id", "outcome")).alias("last")))
    return (listed.join(per_user.where(F.col("any_accepted") == 0), "id", "inner")
            .select("id", "n_fetches", F.col("last.outcome").alias("last_outcome")))
