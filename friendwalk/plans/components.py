"""Connected components of the friend graph, ignoring edge direction.

Label propagation needs as many rounds as the graph's diameter, and the
crawled graph has long thin chains. This plan uses the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converge in a logarithmic number of
rounds. Both steps are a ``min`` aggregation per node and a join back onto
the edges, so a hub with a huge degree is combined map-side and split by
adaptive skew handling, never collected into one group.

Edges are kept as (node, parent) pairs with parent < node. The rounds end
when every node has exactly one parent and no parent is itself a node: every
component is then a star around its smallest id. Ids may be of any ordered
type.

The rounds never see all edges. They first run over one edge per id, to its
smallest neighbour, which already joins most ids into a few groups. Then the
edges are looked up once, and the rounds run again over those that lead from
one group to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.session import materialize


def _pairs(edges: DataFrame) -> DataFrame:
    """Edges ``src, dst`` between different ids as (node, parent) pairs; repeats stay."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent")))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id of that node's neighbourhood."""
    both = pairs.unionByName(pairs.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("smallest"))
    return (both.join(smallest, "node")
            .where(F.col("parent") > F.col("node"))
            .select(F.col("parent").alias("node"),
                    F.least("smallest", "node").alias("parent"))
            .distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = pairs.join(smallest, "node")
    moved = joined.where(F.col("parent") != F.col("smallest")).select(
        F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    kept = smallest.select("node", F.col("smallest").alias("parent"))
    return moved.unionByName(kept).distinct()


def _converged(pairs: DataFrame) -> bool:
    forks = pairs.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not forks.isEmpty():
        return False
    parents = pairs.select(F.col("parent").alias("node")).distinct()
    return parents.join(pairs.select("node"), "node", "left_semi").isEmpty()


def _stars(pairs: DataFrame, path: str) -> DataFrame:
    """Alternate both steps until every node has one pair, with the smallest id of its component as parent."""
    pairs = materialize(pairs, f"{path}/round=0")
    round_no = 0
    while not _converged(pairs):
        round_no += 1
        pairs = materialize(_small_star(_large_star(pairs)), f"{path}/round={round_no}")
    return pairs


def connected_components(edges: DataFrame, work_path: str) -> DataFrame:
    """One row per vertex (every src and dst): id and component, the smallest id of its component."""
    vertices = (edges.select(F.col("src").alias("id"))
                .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    pairs = _pairs(edges)
    groups = _stars(pairs.groupBy("node").agg(F.min("parent").alias("parent")), f"{work_path}/groups")
    group = groups.select("node", F.col("parent").alias("src"))
    other = groups.select(F.col("node").alias("parent"), F.col("parent").alias("dst"))
    between = (pairs.join(group, "node").join(other, "parent", "left")
               .select("src", F.coalesce("dst", "parent").alias("dst")))
    merged = _stars(_pairs(between).distinct(), f"{work_path}/between")
    labels = groups.select(F.col("node").alias("id"), F.col("parent").alias("label"))
    merged = merged.select(F.col("node").alias("label"), F.col("parent").alias("component"))
    return (vertices.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
            .join(merged, "label", "left")
            .select("id", F.coalesce("component", "label").alias("component")))
