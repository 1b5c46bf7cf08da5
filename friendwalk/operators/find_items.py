"""Find friend lists under an ``items`` member at any depth of a JSON body.

Payload layouts vary: a list may sit at the top level, under another key, or
inside an array. This operator walks every parsed body level by level, as a
Spark plan per level:

* object nodes are read as ``map<string,string>`` (member text, body order)
  and ``map<string,variant>`` (member types);
* array nodes as ``array<string>`` and ``array<variant>``;
* each child of a node that is the value of a member named ``items`` gives
  one edge, with the child's text by the rules of list extraction;
* child objects and arrays form the next level.

Only children that can hold a match go on to the next level. The walk ends
when there are none, or after ``WALKED_LEVELS``: what is nested deeper is then
searched within one expression, so there is no depth limit. Text inside string values is never searched, since only children the
variant reports as objects or arrays are descended. Each level is written to
the shared folder before the next one is planned, which keeps plans small
and makes the walk restartable per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.functions import json_body as jb
from friendwalk.session import materialize

WALKED_LEVELS = 8


def _kind(variant_type: F.Column) -> F.Column:
    return (F.when(variant_type.startswith("OBJECT"), F.lit("object"))
            .when(variant_type.startswith("ARRAY"), F.lit("array"))
            .when(variant_type == "VOID", F.lit("null"))
            .otherwise(F.lit("scalar")))


def _children(nodes: DataFrame) -> DataFrame:
    """Children of object and array nodes: fetch_id, src, under_items, key, text, kind.

    Each node is parsed twice (member texts, member variants) and the two
    are zipped before a single explode, so a list of n elements costs O(n):
    carrying the parsed array next to an exploded column would copy it into
    every output row.
    """
    objects = (nodes.where(F.col("kind") == "object")
               .select("fetch_id", "src", "under_items",
                       F.explode(F.map_zip_with(
                           F.from_json("text", "map<string,string>"),
                           F.from_json("text", "map<string,variant>"),
                           lambda _, text, value: F.struct(text.alias("text"), value.alias("value")),
                       )).alias("key", "child"))
               .select("fetch_id", "src", "under_items", "key", F.col("child.text").alias("text"),
                       _kind(F.schema_of_variant("child.value")).alias("kind")))
    arrays = (nodes.where(F.col("kind") == "array")
              .select("fetch_id", "src", "under_items",
                      F.explode(F.arrays_zip(F.from_json("text", "array<string>").alias("text"),
                                             F.from_json("text", "array<variant>").alias("value")))
                      .alias("child"))
              .select("fetch_id", "src", "under_items", F.lit(None).cast("string").alias("key"),
                      F.col("child.text").alias("text"),
                      _kind(F.schema_of_variant("child.value")).alias("kind")))
    return objects.unionByName(arrays)


def find_items(bodies: DataFrame, work_path: str) -> DataFrame:
    """Edges (fetch_id, src, dst) for every child of every ``items`` member at any depth.

    ``bodies`` has fetch_id, user_id and body; invalid bodies give no rows.
    Rows repeat when children repeat; null children give no row. Matches
    nested inside other matches count too. ``work_path`` is a fresh folder in
    the shared file system for the per-level tables.
    """
    read = materialize(
        bodies.select("fetch_id", F.col("user_id").alias("src"), jb.read_json(F.col("body")).alias("read"))
        .where(F.col("read").isNotNull())
        .select("fetch_id", "src", F.when(F.col("read.cut").isNull(), jb.mark_numbers(F.col("read.text"))).alias("text"),
                F.when(F.col("read.cut").isNotNull(), jb.whole_text(F.col("read.text"), F.col("read.cut"))).alias("deep")),
        f"{work_path}/bodies")
    first = F.substring(jb.trimmed(F.col("text")), 1, 1)
    nodes = read.select("fetch_id", "src", "text",
                        F.when(first == "{", F.lit("object")).when(first == "[", F.lit("array")).alias("kind"),
                        F.lit(False).alias("under_items")).where(F.col("kind").isNotNull())

    found = []
    for level in range(WALKED_LEVELS):
        children = materialize(_children(nodes), f"{work_path}/children/level={level}")
        found.append(children.where(F.col("under_items") & F.col("text").isNotNull())
                     .select("fetch_id", "src", jb.unmark_numbers(F.col("text")).alias("dst")))
        under = F.coalesce(F.col("key") == "items", F.lit(False))
        nodes = children.where(F.col("kind").isin("object", "array") & (under | F.col("text").contains('"items":'))).select(
            "fetch_id", "src", "text", "kind", under.alias("under_items"))
        if nodes.isEmpty():
            break
    # A value of items is put under that name again, so that it counts as one.
    rest = nodes.select("fetch_id", "src", F.when(F.col("under_items"), F.concat(F.lit('{"items":'), "text", F.lit("}")))
                        .otherwise(F.col("text")).alias("deep")).withColumn("deep", jb.unmark_numbers(F.col("deep")))
    deep = read.where(F.col("deep").isNotNull()).select("fetch_id", "src", "deep").unionByName(rest)
    found.append(deep.select("fetch_id", "src", F.explode(jb.member_children(F.col("deep"), "items")).alias("dst"))
                 .where(F.col("dst").isNotNull()))
    return reduce(DataFrame.unionByName, found)
