"""Operators over captured fetches of the friend-list service.

A captured fetch is a row of ``friend_responses``. A fetch id captured twice
appears as exact copies; operators that work per fetch collapse the copies
with ``unique_fetches``, the filters keep bag semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.functions import ids as idf
from friendwalk.functions import json_body as jb


def unique_fetches(responses: DataFrame) -> DataFrame:
    """One row per fetch_id; copies of one fetch are identical, so any row will do."""
    return responses.dropDuplicates(["fetch_id"])


def filter_status(responses: DataFrame) -> DataFrame:
    """Keep fetches whose HTTP status is 200 to 399; a null status is dropped."""
    return responses.where(F.col("status").between(200, 399))


def filter_errors(responses: DataFrame) -> DataFrame:
    """Drop fetches whose body contains ``error`` anywhere, case-sensitive, and null bodies.

    This is the crawl's historical rule: a body holding ``terror`` is dropped,
    one holding ``Error`` or ``mirror`` is kept. The status is not looked at.
    """
    return responses.where(F.col("body").isNotNull() & ~F.col("body").contains("error"))


def filter_errors_field(responses: DataFrame) -> DataFrame:
    """Keep fetches whose body is a strict JSON object with no top-level ``error`` member.

    Unlike ``filter_errors``, the word error inside list data does no harm;
    unparsable bodies and bodies that are not objects are dropped.
    """
    keep = jb.bound(jb.read_json(F.col("body"))["text"], lambda text: (
        jb.is_object_text(text) & ~jb.has_top_level_member(jb.strict_variant(text), "error")))
    return responses.where(keep)


def with_items(responses: DataFrame) -> DataFrame:
    """Add ``valid`` (strict JSON) and ``items`` (the list at response.items) columns.

    Both come out of an explode of one element. Later filters on them stay
    behind it; else Spark would parse every body again for each filter.
    """
    parsed = F.struct(F.col("_read").isNotNull().alias("valid"), jb.response_items(F.col("_read")).alias("items"))
    return (responses.withColumn("_read", jb.read_json(F.col("body")))
            .select("*", F.explode(F.array(parsed)).alias("_parsed"))
            .withColumn("valid", F.col("_parsed.valid"))
            .withColumn("items", F.col("_parsed.items")).drop("_read", "_parsed"))


def extract_items(responses: DataFrame, keep_columns: tuple[str, ...] = (), unique: bool = True) -> DataFrame:
    """Accepted-looking fetches with their friend list: fetch_id, user_id, items.

    Input fetches are collapsed per fetch_id and filtered by status and by the
    error substring; ``items`` is null when the body is not strict JSON or has
    no array at response.items. ``keep_columns`` carries extra input columns.
    Bodies are filtered and parsed before copies are collapsed, so they cross
    no shuffle; ``unique=False`` keeps the copies.
    """
    lists = with_items(filter_errors(filter_status(responses))).select("fetch_id", "user_id", "items", *keep_columns)
    return unique_fetches(lists) if unique else lists


def accepted_lists(responses: DataFrame, keep_columns: tuple[str, ...] = (), unique: bool = True) -> DataFrame:
    """The rows of ``extract_items`` whose items is not null."""
    return extract_items(responses, keep_columns, unique).where(F.col("items").isNotNull())


def response_outcomes(responses: DataFrame, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Classify every fetch: fetch_id, user_id, status, outcome, n_items.

    The outcome is accepted or the first reason of rejection (see
    ``functions.json_body.fetch_outcome``); n_items is the list length, null
    elements included, for accepted fetches only.
    """
    outcome = jb.fetch_outcome(F.col("status"), F.col("body"), F.col("valid"), F.col("items"))
    return unique_fetches(
        with_items(responses).withColumn("outcome", outcome)
        .select("fetch_id", "user_id", "status", "outcome",
                F.when(F.col("outcome") == "accepted", F.size("items")).alias("n_items"),
                *keep_columns))


def declared_count_mismatch(responses: DataFrame) -> DataFrame:
    """Accepted lists whose declared count is missing or differs from the list length."""
    lists = accepted_lists(responses, keep_columns=("body",), unique=False)
    declared = jb.bound(jb.strict_variant(jb.read_json(F.col("body"))["text"]), jb.declared_count)
    return (unique_fetches(lists.select("fetch_id", "user_id", declared.alias("declared"),
                                        F.size("items").alias("n_items")))
            .where(F.col("declared").isNull() | (F.col("declared") != F.col("n_items"))))


def lookup_responses(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach to every record the captured fetches of its id (stands in for a live fetch).

    ``records`` carries an ``id`` column and is kept as a bag: a record with no
    fetch gives no row, an id fetched three times gives three rows per record.
    The fetch side is projected to (user_id, fetch_id, status) before the join,
    so bodies never cross the shuffle. An id has few fetches but may have very
    many records, so the fetches are hashed and the records stream past them unsorted.
    """
    fetches = unique_fetches(responses.select("fetch_id", "user_id", "status"))
    return (records.join(fetches.hint("shuffle_hash"), records["id"] == fetches["user_id"], "inner")
            .drop("user_id"))


def build_requests(ids: DataFrame, url_prefix: str) -> DataFrame:
    """One request URL per distinct id: ``url_prefix`` followed by the percent-encoded id."""
    return (ids.select("id").distinct()
            .select("id", F.concat(F.lit(url_prefix), idf.percent_encode(F.col("id"))).alias("url")))
