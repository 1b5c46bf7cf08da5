"""The continuous crawl that asks a service for the friends of every consumed id.

It closes its loop through published records like ``streaming.crawl``, and
keeps three more tables per micro-batch in its state folder: ``answers/``, the
service's answers, written before their friends are used, so that no id is
asked again after a stop or a replay; ``asked/``, their ids; and ``visited/``, the ids that became
known, with a mark on those to publish. A replayed micro-batch finds them and
publishes the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from friendwalk.plans.live import ANSWER, ANSWER_COLUMNS, Resolve, friends_of
from friendwalk.sources import topic
from friendwalk.streaming.crawl import COMPACT_EVERY, ID_SCHEMA, CrawlState, publish
from friendwalk.streaming.epochs import EpochTable, ensure_dir, hadoop_fs
from friendwalk.streaming.keyed import KeyedEpochTable


class LiveCrawlState(CrawlState):
    """Folders of one continuous crawl with a service."""

    def __init__(self, root: str):
        super().__init__(root)
        self.visited = KeyedEpochTable(f"{self.root}/visited", T.StructType.fromDDL("id string, found boolean"))
        self.asked = KeyedEpochTable(f"{self.root}/asked", ID_SCHEMA)
        self.answers = EpochTable(f"{self.root}/answers", T.StructType.fromDDL(ANSWER))

    def reached(self, spark: SparkSession) -> DataFrame:
        """Every id asked so far: id, status of its answer, and whether some asked id lists it (``discovered``)."""
        answers = self.answers.read(spark)
        listed = friends_of(answers).withColumn("listed", F.lit(True))
        return answers.join(listed, "id", "left").select(
            "id", "status", F.coalesce("listed", F.lit(False)).alias("discovered"))


def live_micro_batch(state: LiveCrawlState, resolve: Resolve, batch: DataFrame, epoch: int, mark_seeds: bool) -> None:
    """Ask for the ids of ``batch`` without an answer, and publish the friends not visited yet."""
    spark = batch.sparkSession
    fs, published = hadoop_fs(spark, f"{state.frontier}/batch-{epoch:012d}")
    if fs.exists(published):
        return
    ids = batch.select("id").where(F.col("id") != "").distinct()
    if epoch not in state.answers.committed(spark):
        state.answers.write(resolve(state.asked.unseen(ids, before=epoch)).select(*ANSWER_COLUMNS), epoch)
    answers = spark.read.schema(ANSWER).parquet(state.answers.committed(spark)[epoch])
    state.asked.write(answers.select("id"), epoch)
    known = friends_of(answers).withColumn("found", F.lit(True))
    if mark_seeds:
        known = known.join(ids, "id", "left_anti").unionByName(ids.withColumn("found", F.lit(False)))
    if epoch not in state.visited.committed(spark):
        state.visited.write(state.visited.unseen(known, before=epoch), epoch)
    new = (spark.read.schema(state.visited.schema).parquet(state.visited.committed(spark)[epoch])
           .where("found").select("id"))
    if not new.isEmpty():
        publish(spark, state, new, epoch)
    if (epoch + 1) % COMPACT_EVERY == 0:
        state.visited.compact(spark, epoch)
        state.asked.compact(spark, epoch)


def start_live_crawl(messages: DataFrame, resolve: Resolve, state_dir: str, *, mark_seeds: bool = True,
                     trigger: str | None = None) -> StreamingQuery:
    """Start the crawl over streaming topic records (``msg_value``); restart with the same folder to resume.

    ``resolve`` answers ids (see ``plans.live``). With ``mark_seeds``, consumed
    ids count as visited; without it, they are published like any other id once
    some friend list names them. No id is asked twice either way.
    """
    spark = messages.sparkSession
    state = LiveCrawlState(state_dir)
    ensure_dir(spark, state.frontier)
    ensure_dir(spark, state.staging)
    ids = topic.decode_ids(messages).select("id").unionByName(state.frontier_stream(spark))
    writer = (ids.writeStream
              .foreachBatch(lambda batch, epoch: live_micro_batch(state, resolve, batch, epoch, mark_seeds))
              .option("checkpointLocation", state.checkpoint))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
